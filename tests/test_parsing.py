"""Test strict parsing of raw JSON lines. All malformed lines here are synthetic."""

import json
import random

from pyspark.sql import functions as F

from postlake.analytics.raw_health import profile_json_fields
from postlake.operators.parsing import parse_lines, select_records
from postlake.schemas import RAW_LINE, RAW_POST
from tests.rows import day, make_df, line, get_physical_plan, raw_post, values

_PYTHON_TYPES = {
    "string": {str},
    "bigint": {int},
    "double": {int, float},
    "boolean": {bool},
}


def parse(spark, payloads):
    lines_df = make_df(spark, RAW_LINE, map(line, payloads))
    return parse_lines(lines_df).select("record", "reason").toArrow().to_pylist()


def refuse(constant):
    raise ValueError(constant)


def reference_parse(payload):
    if not payload.strip(" \t"):
        return {"record": None, "reason": None}
    try:
        parsed = json.loads(payload, parse_constant=refuse)
    except ValueError:
        return {"record": None, "reason": "not_json"}
    if not isinstance(parsed, dict):
        return {"record": None, "reason": "not_object"}
    for field in RAW_POST:
        value = parsed.get(field.name)
        data_type = field.dataType.simpleString()
        if value is None:
            continue
        type_matches = type(value) in _PYTHON_TYPES[data_type]
        if not type_matches or (
            data_type == "bigint" and not -(2**63) <= value < 2**63
        ):
            return {"record": None, "reason": "wrong_type"}
    return {
        "record": {name: parsed.get(name) for name in RAW_POST.names},
        "reason": None,
    }


def test_assigns_expected_rejection_reasons(spark):
    cases = {
        None: [
            "",
            " \t",
            "{}",
            ' {"id": "a"}\t',
            '{"ID": 1, "extra": {"score": "x"}, "damage": 1}',
            '{"id": "007", "title": "[1]", "author": "[deleted]", "url": "true", "selftext": "{}"}',
            '{"score": -9223372036854775808, "created_utc": 7, "title": null}',
        ],
        "not_json": [
            "{oops",
            "<html>",
            "{'id': 'a'}",
            '{"id": "a",}',
            '{"id": "a"} junk',
            '{"id": "a"}{"id": "b"}',
            '{"id": "a"},{"id": "b"}',
            '{"id": "a"}]}',
            '{"upvote_ratio": NaN}',
            '{"score": 01}',
            '{"extra": "a\tb"}',
            " ",
        ],
        "not_object": ["null", "7", '""', '"text"', "true", "[]", '[{"id": "a"}]'],
        "wrong_type": [
            '{"id": 7}',
            '{"\\u0069d": -1.5e3}',
            '{"title": false}',
            '{"title": [ "a" ]}',
            '{"url": { }}',
            '{"score": "7"}',
            '{"score": ""}',
            '{"score": 7.0}',
            '{"score": 9223372036854775808}',
            '{"upvote_ratio": "NaN"}',
            '{"is_video": 0}',
        ],
    }
    expected = {
        payload: reason for reason, payloads in cases.items() for payload in payloads
    }

    actual = parse(spark, expected)

    assert {
        payload: row["reason"] for payload, row in zip(expected, actual)
    } == expected
    assert actual == [reference_parse(payload) for payload in expected]


def test_fuzzed_lines_match_python_reference_parser(spark):
    rng = random.Random(2)
    valid_json = json.dumps(
        raw_post("a1", title='é "x"\n', created_utc=1.5, extra=[1, {"a": None}])
    )
    fragments = ["", *'"{}[],: 1-.\\', "null", "true"]
    payloads = []
    for _ in range(3000):
        start = rng.randrange(len(valid_json))
        end = start + rng.randrange(6)
        payloads.append(valid_json[:start] + rng.choice(fragments) + valid_json[end:])

    for payload, actual in zip(payloads, parse(spark, payloads)):
        assert actual == reference_parse(payload), payload


def test_community_field_name_is_configurable(spark):
    lines_df = make_df(
        spark, RAW_LINE, [line({"id": "a", "forum": "007"}), line({"forum": 7})]
    )
    assert values(
        select_records(parse_lines(lines_df, "forum")), "id", "community"
    ) == [("a", "007")]


def test_filters_do_not_duplicate_json_parsing(medium):
    posts_df = select_records(parse_lines(medium.raw_lines)).filter(
        (F.col("score") > 0) & (F.col("id") > "a")
    )
    assert get_physical_plan(posts_df).count("from_json") == 1


def test_field_profile_lists_only_top_level_object_fields(spark):
    lines = [
        line('{"a": 1, "b": {"inner": 1}, "c": null}'),
        line('{"\\u0061": 2.5, "b": [], "c": "7", "d": true}', ds=day(3)),
        line('{"a": 1} junk'),
        line('[{"a": 1}]'),
    ]

    assert values(profile_json_fields(make_df(spark, RAW_LINE, lines))) == [
        ("a", "number", 2, day(1), day(3), 2),
        ("b", "array", 1, day(3), day(3), 1),
        ("b", "object", 1, day(1), day(1), 1),
        ("c", "null", 1, day(1), day(1), 1),
        ("c", "string", 1, day(3), day(3), 1),
        ("d", "boolean", 1, day(3), day(3), 1),
    ]

"""Test the built-in queries against their reference SQL and on empty tables."""

import re
from pathlib import Path

import pytest

from postlake.plans.directory import all_queries
from postlake.plans.expected import load_expected_sql, list_sql_queries
from tests.comparison import assert_matches_sql
from tests.exports import EdgeCaseRowGenerator, write_export
from tests.rows import get_physical_plan

_FORBIDDEN_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("export"), EdgeCaseRowGenerator(seed=0).tables()
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, small_dir, name):
    result_df = all_queries()[name](spark, small_dir)

    assert_matches_sql(result_df, load_expected_sql(name), small_dir)
    assert [
        op for op in _FORBIDDEN_OPERATORS if op in get_physical_plan(result_df)
    ] == []


@pytest.mark.parametrize("name", list_sql_queries())
def test_large_input_plan_matches_sql_on_edge_cases(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(
        all_queries()[name](spark, awkward_dir), load_expected_sql(name), awkward_dir
    )


@pytest.mark.parametrize("name", all_queries())
def test_query_handles_empty_tables(spark, tmp_path, name):
    result_df = all_queries()[name](spark, write_export(tmp_path, {}))
    assert result_df.count() == (2 if name == "analytics_report" else 0)


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")

    assert re.findall(r"^- \*\*`(\w+)`", docs, re.MULTILINE) == list(all_queries())
    assert [name for name, query in all_queries().items() if not query.__doc__] == []

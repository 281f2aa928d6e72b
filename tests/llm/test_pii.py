"""Tests for PII pseudonymization. All names, numbers, addresses and credentials are synthetic."""

import ipaddress
import re

import pytest
import regex

from postlake.llm import names, pii
from postlake.llm.pii import find_mentions, replace_entities
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    generate_text,
)

PII_MENTIONS = [
    ("email", "", "Jo.doe-7@mail.example.org"),
    ("email", "", "почта@пример.рф"),
    ("phone", "+1 ", "(702) 555-0147"),
    ("phone", "+49 ", "30 5550 1234"),
    ("card", "", "4111 1111 1111 1112"),
    ("card", "", "378282246310005"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("national_id", "", "078-05-1120"),
    ("ipv4", "", "192.0.2.17"),
    ("hex_address", "", "00:1b:44:11:3a:b7"),
    ("hex_address", "", "2001:db8::8a2e:370:7334"),
    ("secret", "glpat-", "EXAMPLE0example1EXAMPLE2"),
    ("secret", "eyJ", "madeUpHeader.madeUpClaims0.madeUp-Signature"),
    ("secret", "Bearer ", "madeUp.token0madeUp/token1"),
    ("secret", "PRIVATE KEY-----\n", "MadeUp0Key+" * 5 + "\n" + "MadeUp1Key" * 2),
    ("secret", "AKIA", "EXAMPLE0EXAMPLE1"),
    ("secret", 'token = "', "0123456789abcdef0123"),
]
PERSON_NAME_TEXTS = [
    "Anna Schmidt met Mr. John Miller; SCHMIDT paid, said Anna",
    "Mrs. Zoraide Schmidt",
    "Ольга Иванова и Иван Петров",
    "Ελένη Παπαδάκη",
]
PII_FREE_TEXT = (
    "Version 1.2.3.4.5 of 2024-03-01 cost 1,299.00 @home. The token is Miller time."
)


def run_entity_replacement(spark, texts, secret="first secret"):
    return [
        row.text
        for row in collect_sorted_by_id(
            replace_entities(documents(spark, texts), secret)
        )
    ]


def shape(text):
    for pattern, symbol in (
        (r"[a-z]", "a"),
        (r"[A-Z]", "A"),
        (r"\p{Cyrillic}", "я"),
        (r"\d", "9"),
    ):
        text = regex.sub(pattern, symbol, text)
    return text


@pytest.fixture(scope="module")
def stand_ins(spark):
    texts = [f"see {prefix}{mention}. Bye" for _, prefix, mention in PII_MENTIONS]
    replaced = run_entity_replacement(
        spark, [*texts, *PERSON_NAME_TEXTS, PII_FREE_TEXT]
    )
    surrogates = [
        text[4 + len(prefix) : -5]
        for text, (_, prefix, _) in zip(replaced, PII_MENTIONS)
    ]
    assert replaced[: len(surrogates)] == [
        f"see {m[1]}{surrogate}. Bye" for m, surrogate in zip(PII_MENTIONS, surrogates)
    ]
    return surrogates + replaced[len(surrogates) :]


def test_detects_each_pii_type(spark):
    text = " and ".join(prefix + mention for _, prefix, mention in PII_MENTIONS)
    mentions_df = find_mentions(documents(spark, [text, PII_FREE_TEXT]))
    assert (
        mentions_df.orderBy("place").select("kind", "lead", "mention").collect()
        == PII_MENTIONS
    )
    assert_no_python_udfs(mentions_df)


def test_surrogates_preserve_format_and_script(stand_ins):
    for (_, _, mention), surrogate in zip(PII_MENTIONS, stand_ins):
        assert surrogate != mention and shape(surrogate) == shape(mention)
    assert stand_ins[-1] == PII_FREE_TEXT


def test_card_iban_and_ipv4_surrogates_are_valid(stand_ins):
    for (kind, _, _), surrogate in zip(PII_MENTIONS, stand_ins):
        compact = surrogate.replace(" ", "")
        if kind == "card":
            luhn_terms = (
                int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(compact))
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        elif kind == "iban":
            assert (
                int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
                == 1
            )
        elif kind == "ipv4":
            assert ipaddress.ip_address(surrogate)


def test_name_surrogates_preserve_gender_script_and_coreference(stand_ins):
    english, with_honorific, russian, greek = stand_ins[len(PII_MENTIONS) : -1]
    cyrillic_parts, greek_parts, latin_parts = names.NAME_PARTS

    def is_name_with_suffix(word, suffixes):
        return word.istitle() and word.endswith(tuple(suffixes.split()))

    pattern = r"(\w+) (\w+) met Mr\. (\w+) (\w+); (\w+) paid, said (\w+)"
    anna, schmidt, john, miller, schmidt_upper, anna_repeated = re.fullmatch(
        pattern, english
    ).groups()
    assert (schmidt_upper, anna_repeated) == (
        schmidt.upper(),
        anna,
    ) and schmidt != miller
    assert not {anna, schmidt, john, miller} & set(
        PERSON_NAME_TEXTS[0].replace(";", "").split()
    )
    assert is_name_with_suffix(
        anna, latin_parts.female_endings
    ) and is_name_with_suffix(john, latin_parts.male_endings)
    assert with_honorific.split()[2] == schmidt and is_name_with_suffix(
        with_honorific.split()[1], latin_parts.female_endings
    )

    olga, ivanova, _, ivan, petrov = russian.split()
    assert is_name_with_suffix(olga, cyrillic_parts.female_endings)
    assert is_name_with_suffix(ivanova, cyrillic_parts.female_surname_endings)
    assert is_name_with_suffix(
        ivan, cyrillic_parts.male_endings
    ) and is_name_with_suffix(petrov, cyrillic_parts.surname_endings)
    assert is_name_with_suffix(greek.split()[1], greek_parts.female_surname_endings)


def test_detects_unknown_names_from_introduction_phrases(spark):
    texts = [
        "My name is Zoraida Quill. Ask Quill.",
        "Меня зовут Ярополк",
        "The name is Face::add",
    ]
    mentions = (
        find_mentions(documents(spark, texts)).select("mention", "kind").collect()
    )
    assert sorted(mentions) == [
        ("Quill", "surname"),
        ("Quill", "surname"),
        ("Zoraida", "female_name"),
        ("Ярополк", "male_name"),
    ]


def test_secret_resolves_to_same_entity_regardless_of_preceding_context(spark):
    key = "EXAMPLE0example1EXAMPLE2"
    texts = [
        f"ghp_{key}",
        f'token="ghp_{key}"',
        f"Bearer ghp_{key}.",
        f"token=ghp_{key}!more",
    ]
    values = sorted(
        row.value for row in find_mentions(documents(spark, texts)).collect()
    )
    assert values == [key, key, key, f"ghp_{key}!more"]


def test_surrogates_are_consistent_across_formats_and_depend_on_secret_key(spark):
    texts = ["702-555-0147 JO@EXAMPLE.ORG", "(702) 555.0147 jo@example.org"]
    first, second = run_entity_replacement(spark, texts)

    assert re.sub(r"[-(). ]", "", first.lower()) == re.sub(r"[-(). ]", "", second)
    assert (
        run_entity_replacement(spark, texts[:1])
        == [first]
        != run_entity_replacement(spark, texts[:1], "second secret")
    )


def test_surrogates_do_not_collide_in_small_value_space(spark, as_if_large):
    addresses = [
        f"{a}.{b}.{c}.{d}"
        for a in "1234"
        for b in "123456789"
        for c in "123456789"
        for d in "123456789"
    ]
    texts = [" ".join(addresses[start::10]) for start in range(10)] + [
        addresses[0]
    ] * 20
    replaced = run_entity_replacement(spark, texts)

    surrogates = " ".join(replaced[:10]).split()
    assert len(set(surrogates) - set(addresses)) == len(addresses)
    assert set(replaced[10:]) == {surrogates[0]}


def test_raises_when_max_attempts_exhausted(spark, monkeypatch):
    monkeypatch.setattr(pii, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="no free stand-in"):
        run_entity_replacement(
            spark,
            [" ".join(f"1.{n // 100}.{n // 10 % 10}.{n % 10}" for n in range(1_000))],
        )


def test_replaces_pii_at_end_of_long_text(spark):
    long_text = generate_text("long", 200_000) + " " + "x" * 100_000
    (replaced,) = run_entity_replacement(
        spark, [f"{long_text} jo@example.org password={'k7' * 5_000}"]
    )
    assert (
        replaced.startswith(long_text)
        and "jo@example" not in replaced
        and "k7k7k7k7k7" not in replaced
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "jo@example.org")
    result_df = replace_entities(docs, "secret")
    rows = assert_extra_columns_preserved(result_df)

    assert [row.text for row in rows if not row.n_replaced] == [None, None, "", " \n\t"]
    assert len({row.text for row in rows if row.replaced_kinds == ["email"]}) == 1
    assert replace_entities(docs.limit(0), "secret").isEmpty()
    assert_no_python_udfs(result_df)

"""PII entity kinds: detection patterns, mention normalization and surrogate generation.

Everything is implemented as Spark expressions. Surrogates are generated from a ``seed``. A positive
``spare`` lets one be that much longer than the original, for when a format has no unused values.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.llm import names
from postlake.llm.columns import let

# Caseless scripts are assumed not to use spaces, so their letters count as word boundaries.
WORD_CHARS = r"\p{LC}0-9"

# (pattern, alphabet) pairs. A character is replaced from the first alphabet whose pattern matches.
_ALPHABETS = (
    ("[0-9]", string.digits),
    ("[а-яё]", "абвгдежзиклмнопрстуфхцчшэюя"),
    ("[А-ЯЁ]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    ("[ά-ώ]", "αβγδεζηθικλμνξοπρστυφχψω"),
    ("[Α-Ω]", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
    (r"\p{Lu}", string.ascii_uppercase),
    (r"\p{L}", string.ascii_lowercase),
)
_HEX_ALPHABETS = (("[0-9]", string.digits), ("[a-f]", "abcdef"), ("[A-F]", "ABCDEF"))

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_DOMAIN = rf"(?:[{WORD_CHARS}-]{{1,63}}\.){{1,8}}\p{{LC}}{{2,24}}"
_HEX = "[0-9A-Fa-f]"

# First group of a global, private or link-local IPv6 address. Avoids matching identifiers in code.
_IPV6_START = rf"(?:[23]{_HEX}{{3}}|(?i:fd\d{_HEX}|fe80))"


def _split_chars(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("(?s)."), 0)


def _seeded_randint(seed: Column, salt: Column | str, upper_bound: Column) -> Column:
    """Return a pseudorandom integer in ``[0, upper_bound)``, independent for each ``salt``."""
    return F.pmod(F.xxhash64(seed, F.lit(salt)), upper_bound).cast("int")


def _seeded_choice(seed: Column, salt: Column | str, words: str) -> Column:
    return F.split(F.lit(words), " ")[
        _seeded_randint(seed, salt, F.lit(len(words.split())))
    ]


def _scramble(
    value: Column,
    seed: Column,
    spare: Column,
    alphabets: Sequence[tuple[str, str]] = _ALPHABETS,
) -> Column:
    """Randomize each letter and digit, preserving script, case and punctuation."""

    def replace_char(char: Column, pos: Column) -> Column:
        def random_char(alphabet: str) -> Column:
            return F.substr(
                F.lit(alphabet),
                _seeded_randint(seed, pos, F.lit(len(alphabet))) + 1,
                F.lit(1),
            )

        replacements = [
            F.when(char.rlike(pattern), random_char(alphabet))
            for pattern, alphabet in alphabets
        ]
        return F.coalesce(*replacements, char)

    padded = F.concat(F.repeat(F.lit("0"), spare), value)
    return F.array_join(F.transform(_split_chars(padded), replace_char), "")


def _fake_secret(value: Column, seed: Column, spare: Column) -> Column:
    as_hex = _scramble(value, seed, spare, _HEX_ALPHABETS)
    return F.when(value.rlike(f"^{_HEX}+$"), as_hex).otherwise(
        _scramble(value, seed, spare)
    )


def _fake_email(value: Column, seed: Column, spare: Column) -> Column:
    """Generate an email address with the same top-level domain."""
    without_tld = F.regexp_replace(value, r"[^.]+$", "")
    return F.concat(
        _scramble(without_tld, seed, spare), F.substring_index(value, ".", -1)
    )


def _fake_number(value: Column, seed: Column, spare: Column) -> Column:
    """Randomize all but the first digit, which identifies the card network or phone zone."""
    return F.concat(
        F.left(value, F.lit(1)), _scramble(F.substr(value, F.lit(2)), seed, spare)
    )


def _fake_card(value: Column, seed: Column, spare: Column) -> Column:
    """Generate a card number with a valid Luhn check digit."""

    def luhn_term(digit: Column, pos: Column) -> Column:
        doubled = F.translate(digit, string.digits, "0246813579")
        return F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(_split_chars(F.reverse(payload)), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    return let(
        _fake_number(F.left(value, F.length(value) - 1), seed, spare),
        append_check_digit,
    )


def _fake_iban(value: Column, seed: Column, spare: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.left(value, F.lit(2))

    def mod97_step(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    def build_iban(account: Column) -> Column:
        rotated = _split_chars(F.concat(account, country, F.lit("00")))
        check_digits = 98 - F.aggregate(rotated, F.lit(0), mod97_step)
        return F.format_string("%s%02d%s", country, check_digits, account)

    return let(_scramble(F.substr(value, F.lit(5)), seed, spare), build_iban)


def _fake_ipv4(value: Column, seed: Column, spare: Column) -> Column:
    """Generate an IPv4 address, keeping each octet's digit count unless ``spare`` is positive."""

    def replace_octet(octet: Column, pos: Column) -> Column:
        digits = F.when(spare > 0, 0).otherwise(F.length(octet))
        min_value = F.lit([1, 1, 10, 100])[digits]
        range_size = F.lit([254, 9, 90, 124])[digits]
        return (min_value + _seeded_randint(seed, pos, range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _fake_name(
    value: Column, seed: Column, spare: Column, female: bool | None
) -> Column:
    """Generate a gendered given name or, for ``female=None``, a surname inflected like ``value``."""

    def name_for_script(parts: names.NameParts) -> Column:
        infixes = F.transform(
            F.array_repeat(seed, spare),
            lambda _, pos: _seeded_choice(seed, pos, parts.middles),
        )
        if female is None:
            stems = parts.surname_stems
            ending = _seeded_choice(seed, "end", parts.surname_endings)
            inflected = _seeded_choice(seed, "end", parts.female_surname_endings)
            ending = F.when(
                value.rlike(names.FEMALE_SURNAME_ENDING), inflected
            ).otherwise(ending)
        else:
            endings = parts.female_endings if female else parts.male_endings
            stems = parts.given_stems
            ending = _seeded_choice(seed, "end", endings)
        name = F.concat(
            _seeded_choice(seed, "stem", stems), F.array_join(infixes, ""), ending
        )
        return F.when(value.rlike(parts.letters), name)

    return F.coalesce(*map(name_for_script, names.NAME_PARTS))


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _restore_separators(mention: Column, value: Column) -> Column:
    segments = F.zip_with(
        F.split(mention, "[0-9A-Z]"),
        _split_chars(value),
        lambda sep, char: F.concat_ws("", sep, char),
    )
    return F.array_join(segments, "")


def _restore_case(mention: Column, value: Column) -> Column:
    cased = F.when(mention.rlike(r"^\p{Lu}"), F.initcap(value)).otherwise(value)
    return F.when(mention.rlike(r"\p{Ll}"), cased).otherwise(F.upper(value))


@dataclass(frozen=True)
class MentionFormat:
    """Functions to normalize a mention and to apply a mention's formatting to a value."""

    value_of: Callable[[Column], Column]
    spell_like: Callable[[Column, Column], Column]


_EXACT_FORMAT = MentionFormat(lambda mention: mention, lambda _, value: value)
_CASE_INSENSITIVE_FORMAT = MentionFormat(F.lower, _restore_case)
_SEPARATOR_INSENSITIVE_FORMAT = MentionFormat(_strip_separators, _restore_separators)


@dataclass(frozen=True)
class EntityKind:
    """A kind of PII. ``patterns`` holds (prefix, mention) regex pairs; the prefix is preserved."""

    name: str
    fake: Callable[[Column, Column, Column], Column]
    spelling: MentionFormat
    patterns: Sequence[tuple[str, str]] = ()


# Secrets identified by their issuer's prefix. They are matched by that prefix in any context, so a
# secret resolves to the same entity whether or not a config key precedes it.
_PREFIXED_SECRETS = (
    ("A[KS]IA", "[A-Z0-9]{16}"),
    ("(?:gh[pousr]_|github_pat_|glpat-|sk-|[rs]k_live_|xox[abp]-|AIza)", r"[\w-]{20,}"),
    ("eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
)
_UNPREFIXED = (
    rf"""(?!(?:{'|'.join(map(''.join, _PREFIXED_SECRETS))})[,;.]?(?![^\s"']))"""
)
_SECRET_NAME = "(?i:pass(?:word|wd)|secret(?:_access_key)?|token|api[_-]?key)"

# If two patterns match at the same position, the first takes precedence. Numbers are matched by
# format only: a mistyped card number fails its checksum but is still PII.
ENTITY_KINDS = (
    EntityKind(
        "secret",
        _fake_secret,
        _EXACT_FORMAT,
        [
            *_PREFIXED_SECRETS,
            (f"Bearer {_UNPREFIXED}", r"[\w.~+/-]{19,}\w"),
            (r"PRIVATE KEY-----\r?\n", r"[A-Za-z0-9+/\r\n]{40,}[A-Za-z0-9+/]"),
            (
                f"{_SECRET_NAME}[\"']? ?[=:] ?[\"']?{_UNPREFIXED}",
                r"""[^\s"']{5,}[^\s"',;.]""",
            ),
        ],
    ),
    EntityKind(
        "email",
        _fake_email,
        _CASE_INSENSITIVE_FORMAT,
        [("", rf"[{WORD_CHARS}][{WORD_CHARS}._%+-]{{0,63}}+@{_DOMAIN}")],
    ),
    EntityKind(
        "iban",
        _fake_iban,
        _SEPARATOR_INSENSITIVE_FORMAT,
        [("", r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d{1,3})?")],
    ),
    EntityKind(
        "card",
        _fake_card,
        _SEPARATOR_INSENSITIVE_FORMAT,
        [
            ("", r"(?:[3-6]\d|2[2-7])\d\d(?:[ -]?\d{4}){3}"),
            ("", r"3\d{3}[ -]?\d{6}[ -]?\d{4,5}"),
        ],
    ),
    EntityKind(
        "national_id",
        _fake_number,
        _SEPARATOR_INSENSITIVE_FORMAT,
        [("", r"\d{3}-\d\d-\d{4}")],
    ),
    EntityKind(
        "ipv4",
        _fake_ipv4,
        _EXACT_FORMAT,
        [("", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)")],
    ),
    EntityKind(
        "hex_address",
        partial(_scramble, alphabets=_HEX_ALPHABETS),
        _CASE_INSENSITIVE_FORMAT,
        [
            ("", rf"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}"),
            ("", rf"{_IPV6_START}:(?:{_HEX}{{1,4}}:){{0,5}}(?::{_HEX}{{1,4}}){{1,6}}"),
            ("", rf"(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}"),
        ],
    ),
    EntityKind(
        "phone",
        _fake_number,
        _SEPARATOR_INSENSITIVE_FORMAT,
        [
            (r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"),
            (r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?", r"\d(?:[ .-]?\d){6,11}"),
        ],
    ),
    EntityKind(
        "female_name", partial(_fake_name, female=True), _CASE_INSENSITIVE_FORMAT
    ),
    EntityKind(
        "male_name", partial(_fake_name, female=False), _CASE_INSENSITIVE_FORMAT
    ),
    EntityKind("surname", partial(_fake_name, female=None), _CASE_INSENSITIVE_FORMAT),
)


def dispatch_by_kind(build_expr: Callable[[EntityKind], Column]) -> Column:
    """Return the ``build_expr`` result for the entity kind named in each row's ``kind`` column."""
    return F.coalesce(
        *(F.when(F.col("kind") == kind.name, build_expr(kind)) for kind in ENTITY_KINDS)
    )

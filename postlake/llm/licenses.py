"""License detection using an ordered list of signature rules.

A rule's regex runs only on texts that contain its keyword, so most texts skip all of the several
hundred rules. Overlapping detections are resolved in two passes:

1. *Containment.* A detection contained in a longer one is suppressed, e.g. "General Public
   License" in "GNU Lesser General Public License, version 2.1".
2. *Priority.* Among the remaining detections, any that overlaps one of higher priority is
   suppressed. Ties are broken by longest match, then by rule order.

The rules are stored in a single map literal, so the query plan does not grow with the rule count.
The scan uses only native Spark expressions and requires no shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.columns import (
    nested_literal,
    let,
    matching_indexes,
    with_struct_fields,
)
from postlake.llm.license_rules import SIGNATURES, Signature

# After ASCII lowercasing, a word is a run of a-z, digits and non-ASCII characters. The ASCII ones
# are enumerated because Java checks listed characters with one lookup, but ranges sequentially.
_WORD_PATTERN = rf"[{string.digits}{string.ascii_lowercase}\x80-\x{{10FFFF}}]+"

_RULES_BY_KEYWORD_SCHEMA = (
    "map<string, array<struct<rule: int, label: string, priority: int, regex: string>>>"
)


def _select_candidate_rules(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the rules whose keyword appears in ``words``."""
    rules_by_keyword = defaultdict(list)
    for rule_index, (label, keyword, pattern, priority) in enumerate(signatures):
        regex = f"(?<![^ ])(?:{pattern})(?![^ ])"
        rule = {
            "rule": rule_index,
            "label": label,
            "priority": priority,
            "regex": regex,
        }
        rules_by_keyword[keyword].append(rule)
    rule_map = nested_literal(rules_by_keyword, _RULES_BY_KEYWORD_SCHEMA)
    matched_keywords = F.array_intersect(
        words, nested_literal(list(rules_by_keyword), "array<string>")
    )
    return F.flatten(F.transform(matched_keywords, lambda keyword: rule_map[keyword]))


def _find_rule_matches(joined: Column, rule: Column) -> Column:
    """Locate a rule's matches by wrapping them in delimiters that cannot occur in a word."""

    def build_detection(first_word: Column, last_word: Column) -> Column:
        rule_fields = (rule[name].alias(name) for name in ("rule", "label", "priority"))
        return F.struct(
            first_word.alias("first_word"), last_word.alias("last_word"), *rule_fields
        )

    def extract_detections(marked_words: Column) -> Column:
        first_indexes = matching_indexes(
            marked_words, lambda word: word.startswith("<")
        )
        last_indexes = matching_indexes(marked_words, lambda word: word.endswith(">"))
        return F.zip_with(first_indexes, last_indexes, build_detection)

    return let(
        F.split(F.regexp_replace(joined, rule["regex"], F.lit("<$0>")), " "),
        extract_detections,
    )


def _length(detection: Column) -> Column:
    return detection["last_word"] - detection["first_word"] + 1


def _contains(other: Column, own: Column) -> Column:
    encloses = (other["first_word"] <= own["first_word"]) & (
        own["last_word"] <= other["last_word"]
    )
    return encloses & (_length(other) > _length(own))


def _outranks(other: Column, own: Column) -> Column:
    def rank(detection: Column) -> Column:
        return F.array(detection["priority"], _length(detection), -detection["rule"])

    overlaps = (other["first_word"] <= own["last_word"]) & (
        own["first_word"] <= other["last_word"]
    )
    return overlaps & ~other["suppressed"] & (rank(other) > rank(own))


def _suppress(
    sorted_detections: Column,
    radius: Column,
    suppresses: Callable[[Column, Column], Column],
) -> Column:
    """Flag each detection that a neighbor within ``radius`` array positions ``suppresses``."""

    def flag_suppressed(own: Column, index: Column) -> Column:
        neighbors = F.slice(
            sorted_detections, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
        )
        is_suppressed = own["suppressed"] | F.exists(
            neighbors, lambda other: suppresses(other, own)
        )
        return own.withField("suppressed", is_suppressed)

    return F.transform(sorted_detections, flag_suppressed)


def _resolve_overlaps(by_rule: Column) -> Column:
    """Return all rule matches sorted by position, each with a ``suppressed`` flag.

    A rule starts at most one match per word, so overlapping detections are at most (rule count *
    longest match length) positions apart. Searching only that radius keeps the cost linear in the
    number of matches.
    """
    matches = F.flatten(by_rule)
    sorted_detections = F.transform(
        F.sort_array(matches), lambda own: own.withField("suppressed", F.lit(False))
    )

    def apply_suppression(radius: Column) -> Column:
        after_containment = let(
            sorted_detections,
            lambda detections: _suppress(detections, radius, _contains),
        )
        return let(
            after_containment,
            lambda detections: _suppress(detections, radius, _outranks),
        )

    return let(
        F.size(by_rule) * F.array_max(F.transform(matches, _length)), apply_suppression
    )


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Scan the full ``text`` and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, the ``rule`` index,
    ``label`` and ``priority``, and a ``suppressed`` flag. ``licenses`` holds the sorted, distinct
    labels of unsuppressed detections, and ``score`` is their highest priority divided by 100.

    Null or empty text yields no words, no detections and a score of 0. Rows are processed
    independently, so duplicate rows get identical results.
    """

    def detect(words: Column, joined: Column) -> Column:
        candidate_rules = _select_candidate_rules(words, signatures)
        matched_rules = F.filter(
            candidate_rules, lambda rule: F.regexp_like(joined, rule["regex"])
        )
        return let(
            F.transform(matched_rules, lambda rule: _find_rule_matches(joined, rule)),
            _resolve_overlaps,
        )

    def summarize(words: Column, detections: Column) -> Column:
        accepted = F.filter(
            detections, lambda own: ~own["suppressed"] & own["label"].isNotNull()
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            detections.alias("detections"),
            F.sort_array(F.array_distinct(accepted["label"])).alias("licenses"),
            (F.coalesce(F.array_max(accepted["priority"]), F.lit(0)) / 100).alias(
                "score"
            ),
        )

    def scan(words: Column) -> Column:
        detections = let(F.array_join(words, " "), lambda joined: detect(words, joined))
        return let(detections, lambda resolved: summarize(words, resolved))

    lowercase_text = F.translate(
        F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs, let(F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0), scan)
    )

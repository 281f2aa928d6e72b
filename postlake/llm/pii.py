"""Pseudonymise PII and secrets with realistic surrogates that are consistent across a corpus.

1. A single regex finds the mentions in each text (:mod:`postlake.llm.entities`). People are
   detected by a title, a known given name or an introductory phrase. Every other occurrence of
   their given name or surname in the same text also counts as a mention.
2. Mentions that differ only in case or separators resolve to one *entity* across all documents.
3. Each entity gets a surrogate of the same kind, gender, script and format, generated from a hash
   keyed with a secret. Generation is retried if the surrogate collides with a real value in the
   corpus or with another entity's surrogate, so the mapping is one-to-one.
4. Each mention is replaced with its entity's surrogate, formatted to match the original mention.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm import names
from postlake.llm.columns import let, text_digest, with_lookup
from postlake.llm.entities import WORD_CHARS, ENTITY_KINDS, dispatch_by_kind
from postlake.operators.joins import lookup_join, union_all
from postlake.runtime.scratch import held, materialize

# After this many collisions, each retry may lengthen the surrogate by one character or syllable.
PLAIN_ATTEMPTS = 3
MAX_ATTEMPTS = 64

# Number of replacement characters that count as one row towards the broadcast threshold.
_CHARS_PER_ROW = 64

_START = rf"(?<![{WORD_CHARS}])(?=\S)"
_END = rf"(?![{WORD_CHARS}])"
_IDENTIFIER_PATTERN = "|".join(
    prefix + mention for kind in ENTITY_KINDS for prefix, mention in kind.patterns
)


def _build_alternation(*word_lists: Sequence[str]) -> str:
    return f"(?:{'|'.join(word for words in word_lists for word in words)})"


_NAME_PATTERN = r"(?:[OD]['’])?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
_TITLES_PATTERN = rf"(?:{_build_alternation(names.FEMALE_TITLES, names.MALE_TITLES, names.NEUTRAL_TITLES)}\.? ){{1,3}}"
_GIVEN_NAME_PATTERN = _build_alternation(names.FEMALE_NAMES, names.MALE_NAMES)
_SURNAME_PATTERN = rf"(?:{_GIVEN_NAME_PATTERN} )?(?:\p{{Lu}}\. )?{_NAME_PATTERN}"
_KNOWN_NAME_PATTERN = rf"(?:{_TITLES_PATTERN}(?:{_NAME_PATTERN} )?|{_GIVEN_NAME_PATTERN} ){_SURNAME_PATTERN}"
_INTRODUCED_NAME_PATTERN = rf"(?<=(?iu:{_build_alternation(names.INTRODUCTIONS)}) ){_NAME_PATTERN}(?: {_SURNAME_PATTERN})?"
_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){_START}(?:{_KNOWN_NAME_PATTERN}|{_INTRODUCED_NAME_PATTERN}){_END}"
)


def _parse_name_parts(person: Column) -> Column:
    """Parse a person mention into given names and a surname, each with its ``word`` and ``kind``.

    A single name without a title is treated as a given name.
    """
    words = F.regexp_extract_all(
        F.regexp_replace(person, f"^{_TITLES_PATTERN}", ""), F.lit(_NAME_PATTERN), 0
    )

    def classify_part(word: Column, index: Column) -> Column:
        is_female = (
            F.when(
                word.rlike(f"^{_GIVEN_NAME_PATTERN}$"),
                word.rlike(f"^{_build_alternation(names.FEMALE_NAMES)}$"),
            )
            .when(person.rlike(f"^{_build_alternation(names.FEMALE_TITLES)}[. ]"), True)
            .when(person.rlike(f"^{_build_alternation(names.MALE_TITLES)}[. ]"), False)
            .otherwise(word.rlike(names.FEMALE_NAME_ENDING))
        )
        is_surname = (index == 0) & person.contains(" ")
        kind = (
            F.when(is_surname, "surname")
            .when(is_female, "female_name")
            .otherwise("male_name")
        )
        return F.struct(
            F.lower(word).alias("word"), kind.alias("kind"), word.alias("written")
        )

    return F.transform(F.reverse(words), classify_part)


def _extract_person_names(text: Column) -> Column:
    """Extract all name parts in a text, sorted so that each name precedes its prefixes."""
    people = F.array_distinct(F.regexp_extract_all(text, F.lit(_PERSON_PATTERN), 0))
    return F.sort_array(F.flatten(F.transform(people, _parse_name_parts)), asc=False)


def _build_mention_pattern(people: Column) -> Column:
    """Build a regex that matches identifiers and the name parts in ``people``."""
    spellings = F.array_join(F.array_distinct(people["written"]), "|")
    name_pattern = F.when(
        F.size(people) > 0, F.concat(F.lit(r"|(?=\p{Lu})(?iu:"), spellings, F.lit(")"))
    )
    return F.concat_ws(
        "", F.lit(f"{_START}(?:{_IDENTIFIER_PATTERN}"), name_pattern, F.lit(f"){_END}")
    )


def _classify_mention(match: Column, people: Column) -> Column:
    """Parse a :func:`_build_mention_pattern` match into ``kind``, ``lead`` and ``mention``."""

    def build_mention(kind: Column, prefix: Column) -> Column:
        mention = F.substr(match, F.length(prefix) + 1)
        return F.struct(
            kind.alias("kind"), prefix.alias("lead"), mention.alias("mention")
        )

    identifiers = [
        F.when(
            match.rlike(pattern),
            build_mention(F.lit(kind.name), F.regexp_extract(match, pattern, 1)),
        )
        for kind in ENTITY_KINDS
        for pattern in (f"^({prefix}){mention}$" for prefix, mention in kind.patterns)
    ]
    matching_parts = let(
        F.lower(match), lambda word: F.filter(people, lambda part: part["word"] == word)
    )
    name_kind = F.coalesce(F.get(matching_parts["kind"], 0), F.lit("surname"))
    return F.coalesce(*identifiers, build_mention(name_kind, F.lit("")))


def find_mentions(docs: DataFrame) -> DataFrame:
    """Find the mentions in each distinct text, keyed by ``digest`` and zero-based index ``place``.

    Each row has the ``kind``, the prefix (``lead``), the ``mention`` and its entity's ``value``.
    """

    def extract_mentions(people: Column) -> Column:
        matches = F.regexp_extract_all("text", _build_mention_pattern(people), 0)
        return F.transform(matches, lambda match: _classify_mention(match, people))

    exploded = F.posexplode(
        let(_extract_person_names(F.col("text")), extract_mentions)
    ).alias("place", "found")
    mentions = docs.select(text_digest().alias("digest"), "text").select(
        "digest", exploded
    )
    value = dispatch_by_kind(lambda kind: kind.spelling.value_of(F.col("mention")))
    return (
        mentions.select("digest", "place", "found.*")
        .distinct()
        .withColumn("value", value)
    )


def assign_surrogates(mentions: DataFrame, secret: str) -> DataFrame:
    """Assign each (``kind``, ``value``) pair a unique ``surrogate`` that matches no real value.

    If several entities generate the same unused surrogate, the first in sort order gets it. Only
    the others, and those whose candidate is already in use, retry, so each attempt has fewer rows.
    """
    kind = F.col("kind")
    value = F.col("value")
    attempt = F.col("attempt")
    seed = F.sha2(
        F.concat_ws("\0", F.lit(secret), kind, value, attempt.cast("string")), 256
    )
    extra_length = F.greatest(attempt - PLAIN_ATTEMPTS + 1, F.lit(0))
    candidate = let(
        seed,
        lambda digest: dispatch_by_kind(
            lambda entity_kind: entity_kind.fake(value, digest, extra_length)
        ),
    )

    pending = materialize(mentions.select(kind, value).distinct()).rows
    used_values = pending.select(value.alias("surrogate"))
    assignments = []
    for attempt_number in range(MAX_ATTEMPTS):
        attempt_rows = pending.withColumn("attempt", F.lit(attempt_number))
        candidates = materialize(
            attempt_rows.select(kind, value, candidate.alias("surrogate"))
        )
        candidate_values = candidates.rows.select("surrogate")
        collisions = lookup_join(
            used_values,
            candidate_values,
            ["surrogate"],
            "left_semi",
            lookup_rows=candidates.count,
            hot=[],
        )
        deduplicated = candidates.rows.groupBy("surrogate").agg(
            F.min(F.struct(kind, value)).alias("entity")
        )
        available = deduplicated.join(collisions, "surrogate", "left_anti")
        assigned = materialize(available.select("entity.*", "surrogate"))
        assignments.append(assigned.rows)
        if assigned.count == candidates.count:
            return union_all(assignments)
        used_values = used_values.union(assigned.rows.select("surrogate"))
        pending = candidates.rows.join(assigned.rows, ["kind", "value"], "left_anti")
    raise RuntimeError(
        f"some entities found no free stand-in in {MAX_ATTEMPTS} attempts"
    )


def replace_entities(docs: DataFrame, secret: str) -> DataFrame:
    """Rewrite ``text`` with surrogates, and add ``n_replaced`` and the sorted ``replaced_kinds``.

    The same ``secret`` produces the same surrogates across runs, except for entities that collide.
    Anyone with the secret can verify guesses of the original values, and it appears in the query
    plan, so treat both as sensitive.

    Texts are searched in full. Those without mentions, including null and empty texts, are
    unchanged. Replacements are keyed by text alone, so duplicate texts, duplicate rows and rows
    without an id are all handled the same way.
    """
    estimated_size = F.sum(1 + F.floor(F.length("mention") / _CHARS_PER_ROW))
    with held(find_mentions(docs), size=estimated_size) as mentions:
        surrogates = assign_surrogates(mentions.rows, secret)
        size = mentions.measures["size"] or 0
        resolved = lookup_join(
            mentions.rows, surrogates, ["kind", "value"], lookup_rows=size
        )
        formatted = dispatch_by_kind(
            lambda kind: kind.spelling.spell_like(F.col("mention"), F.col("surrogate"))
        )
        edit = F.struct(
            "place", "kind", F.concat("lead", formatted).alias("replacement")
        ).alias("edit")
        by_text = resolved.select("digest", edit).groupBy("digest")
        edits = materialize(
            by_text.agg(F.sort_array(F.collect_list("edit")).alias("edits"))
        )

    def build_output_columns(doc_edits: Column) -> dict[str, Column]:
        gaps = F.split(
            "text", let(_extract_person_names(F.col("text")), _build_mention_pattern)
        )
        segments = F.zip_with(
            gaps,
            doc_edits["replacement"],
            lambda gap, replacement: F.concat_ws("", gap, replacement),
        )
        return {
            "text": F.when(doc_edits.isNull(), F.col("text")).otherwise(
                F.array_join(segments, "")
            ),
            "n_replaced": F.coalesce(F.array_size(doc_edits), F.lit(0)).cast("long"),
            "replaced_kinds": F.coalesce(
                F.sort_array(F.array_distinct(doc_edits["kind"])), F.array()
            ),
        }

    return with_lookup(docs, text_digest(), edits.rows, size, build_output_columns)

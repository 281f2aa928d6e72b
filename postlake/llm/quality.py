"""Quality filters, applied as a cascade that short-circuits on the first rule to reject a document.

Each rule's cost and rejection rate are profiled on a sample, and the rules then run in order of
rejections per unit of cost. The order affects how early a document is rejected and which rule is
reported, but never whether it is kept. All rules are Spark expressions and require no shuffle.

A *word* is a run of characters other than ASCII whitespace, and a *line* is a newline-delimited
segment with at least one word. Null and empty texts have no words and are rejected. Texts are never
truncated. Rows are evaluated independently, so duplicates and null ids need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.columns import let, with_struct_fields

WINDOW_WORDS = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"


@dataclass(frozen=True)
class TextMetrics:
    """Column expressions for a text's metrics. Each count is evaluated only when a rule uses it."""

    text: Column
    lines: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    def matches(self, pattern: str) -> Column:
        """Count the matches of a regex in the text."""
        return F.regexp_count(self.text, F.lit(pattern))

    def share_of_lines(self, pattern: str) -> Column:
        """Return the fraction of lines that contain a match for a regex."""
        matching = F.filter(self.lines, lambda line: line.rlike(pattern))
        return F.try_divide(F.size(matching), F.size(self.lines))


@dataclass(frozen=True)
class Rule:
    """A named predicate that rejects a text when true. A null result does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class RuleProfile:
    """A rule's per-document runtime and rejection rate, measured on a sample."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float


TOO_FEW_WORDS = Rule("too_few_words", lambda m: m.n_words < 10)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m.n_repeat_words > 20 * m.n_words
)

_LETTERLESS_WORD = rf"(?:^|{_SPACE})[^\p{{L}}\x20\x09-\x0D]++(?!{_NOT_SPACE})"

RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: m.n_dup_lines > 0.5 * F.size(m.lines)),
    Rule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    Rule("word_length", lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words)),
    Rule("letterless_words", lambda m: m.matches(_LETTERLESS_WORD) > 0.4 * m.n_words),
    Rule("capitals", lambda m: m.matches(r"\p{Lu}") > 0.4 * m.word_chars),
    Rule("digits", lambda m: m.matches("[0-9]") > 0.5 * m.word_chars),
    Rule("exclamations", lambda m: m.matches("!") > 0.5 * m.n_words),
    Rule("undecodable", lambda m: m.matches(r"[\x00-\x08\ufffd]") > 0.1 * m.n_words),
    Rule("bullet_list", lambda m: m.share_of_lines(r"^\s*[-*•‣▪]\s") > 0.9),
    Rule(
        "cut_off_lines",
        lambda m: m.matches(r"(?m)[.…](?<=\.\.\.|…)$") > 0.5 * F.size(m.lines),
    ),
    Rule("placeholder", lambda m: m.text.rlike("[Ll]orem [Ii]psum")),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of :data:`WINDOW_WORDS` words that occur more than once.

    N-gram strings are built and sorted only when there is a duplicate hash. Most texts have none.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def build_ngram_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = F.get(sorted_ngrams, index - 1)
            following = F.get(sorted_ngrams, index + 1)
            return (previous["words"] == ngram["words"]) | (
                following["words"] == ngram["words"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    ngram_starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashes = F.array_distinct(
        F.transform(ngram_starts, lambda start: F.xxhash64(*get_ngram(start)))
    )
    all_distinct = F.size(hashes) > F.size(words) - WINDOW_WORDS
    sorted_ngrams = F.sort_array(F.transform(ngram_starts, build_ngram_struct))
    count = let(let(sorted_ngrams, find_duplicate_starts), count_covered_words)
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0).when(all_distinct, 0).otherwise(count)
    )


def _evaluate_with_metrics(body: Callable[[TextMetrics], Column]) -> Column:
    """Apply ``body`` to the metrics of ``text``, splitting it into words and lines only once."""
    text = F.coalesce("text", F.lit(""))
    tokenized = F.struct(
        F.regexp_extract_all(text, F.lit(f"{_NOT_SPACE}+"), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE)).alias(
            "lines"
        ),
    )

    def build_metrics(parts: Column, word_chars: Column) -> TextMetrics:
        words, lines = parts["words"], parts["lines"]
        return TextMetrics(
            text=text,
            lines=lines,
            n_words=F.size(words).cast("long"),
            word_chars=word_chars.cast("long"),
            n_symbols=F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            n_dup_lines=(F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            n_repeat_words=_count_repeated_words(words).cast("long"),
        )

    def evaluate(parts: Column) -> Column:
        word_chars = F.length(F.concat_ws("", parts["words"]))
        return let(word_chars, lambda chars: body(build_metrics(parts, chars)))

    return let(tokenized, evaluate)


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 2_000
) -> list[RuleProfile]:
    """Measure each rule's runtime and rejection rate on about ``sample_rows`` random documents.

    The cost is the median runtime across documents, which is robust to JVM pauses.
    """

    def time_rules(metrics: TextMetrics) -> Column:
        nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
        steps = [nano_time]
        for rule in rules:
            steps += [
                F.when(rule.rejects(metrics), 1).otherwise(0).cast("long"),
                nano_time,
            ]
        return F.array(*steps)

    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    steps = F.col("steps")
    result_indices = range(1, 2 * len(rules), 2)
    costs = F.array(*(F.median(steps[i + 1] - steps[i - 1]) for i in result_indices))
    rates = F.array(*(F.avg(steps[i]) for i in result_indices))
    stats = (
        sample.select(_evaluate_with_metrics(time_rules).alias("steps"))
        .agg(costs, rates)
        .first()
    )
    return [
        RuleProfile(rule, cost or 1.0, rate or 0.0)
        for rule, cost, rate in zip(rules, *stats)
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit of cost, breaking ties by lowest cost."""
    ordered = sorted(
        profiles, key=lambda p: (-p.rejection_rate / p.nanoseconds, p.nanoseconds)
    )
    return [profile.rule for profile in ordered]


def _first_rejection(metrics: TextMetrics, rules: Sequence[Rule]) -> Column:
    rejections = [F.when(rule.rejects(metrics), rule.name) for rule in rules]
    return F.coalesce(*rejections, F.lit(None).cast("string"))


def filter_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the documents that pass every rule."""
    ordered_rules = order_rules_by_efficiency(profile_rules(docs, rules))
    return docs.filter(
        _evaluate_with_metrics(
            lambda metrics: _first_rejection(metrics, ordered_rules)
        ).isNull()
    )


def annotate_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the filter result (``kept`` and ``rejected_by``) and text counts to every document.

    The counts are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters among ``#*$%&|<>``; ``n_dup_lines``, the lines that duplicate an earlier one; and
    ``n_repeat_words``, the words covered by 5-grams that occur more than once.
    """
    ordered_rules = order_rules_by_efficiency(profile_rules(docs, rules))

    def apply_rules(metrics: TextMetrics, counts: Column) -> Column:
        precomputed = {name: counts[name].alias(name) for name in COUNT_COLUMNS}
        rejection = _first_rejection(replace(metrics, **precomputed), ordered_rules)
        return F.struct(*precomputed.values(), rejection.alias("rejected_by"))

    def build_annotations(metrics: TextMetrics) -> Column:
        counts = F.struct(
            *(getattr(metrics, name).alias(name) for name in COUNT_COLUMNS)
        )
        return let(counts, lambda precomputed: apply_rules(metrics, precomputed))

    annotated = with_struct_fields(docs, _evaluate_with_metrics(build_annotations))
    return annotated.withColumn("kept", F.col("rejected_by").isNull())

"""Deterministic, size-bounded stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlake.operators.joins import lookup_join
from postlake.runtime.scratch import materialize

_LEVELS_PER_HALVING = 16


def training_sample(examples: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Sample distinct (``label``, ``text``) rows, up to ``max_rows`` and ``max_chars`` in total.

    Both budgets are split evenly across labels, and texts are never truncated. Each text is hashed
    into one of about a thousand levels, each a few percent less likely than the one below. For each
    label, levels are selected in descending order while they fit the budget. Rows with nulls and
    texts longer than half of the per-label character budget are excluded.
    """
    examples = examples.select("label", "text").dropna()
    text_hash = F.xxhash64("text").bitwiseAND((1 << 62) - 1) + 1
    level = F.floor(-F.log2(text_hash) * _LEVELS_PER_HALVING)
    n_labels = max(1, examples.select("label").distinct().count())
    rows_per_label = max_rows // n_labels
    chars_per_label = max_chars // n_labels
    candidates = examples.filter(2 * F.length("text") <= chars_per_label).withColumn(
        "level", level
    )

    text_sizes = candidates.select(
        "label", "level", text_hash, F.length("text").alias("chars")
    ).distinct()
    level_totals = text_sizes.groupBy("label", "level").agg(
        F.count("*").alias("rows"), F.sum("chars").alias("chars")
    )
    window = Window.partitionBy("label").orderBy(F.desc("level"))
    within_budget = (F.sum("rows").over(window) <= rows_per_label) & (
        F.sum("chars").over(window) <= chars_per_label
    )
    selected_levels = materialize(
        level_totals.withColumn("fits", within_budget)
        .filter("fits")
        .select("label", "level")
    )
    sample = lookup_join(
        candidates,
        selected_levels.rows,
        ["label", "level"],
        lookup_rows=selected_levels.count,
    )
    return sample.select("label", "text").distinct()

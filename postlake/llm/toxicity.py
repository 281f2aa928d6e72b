"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

The score depends only on the text. Because classifier confidence varies by language, the threshold
for flagging a document is calibrated per language on held-out labelled data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.columns import nested_literal, text_digest, exclude_keys
from postlake.llm.convnet import ConvNet, encode, sigmoid
from postlake.llm.sampling import training_sample
from postlake.llm.texts import TextBatch, map_texts, iter_text_chunks, valid_utf8_text
from postlake.runtime.scratch import held

# One of these folds is always held out from training for threshold calibration.
CALIBRATION_FOLDS = 8

# Pseudo-count from the all-language distribution, added to stabilize thresholds for rare languages.
_PRIOR_EXAMPLES = 20
_SCORE_BINS = 100
_NON_TOXIC_LOGIT = -20.0


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast classifier with per-language thresholds and a default for other languages."""

    network: Broadcast[ConvNet]
    thresholds: dict[str, float]
    default_threshold: float


def _score_column(spark: SparkSession, network: Broadcast[ConvNet]) -> Column:
    def score_batch(texts: TextBatch) -> pa.Array:
        return pa.array(sigmoid(network.value.logits(encode(texts))))

    return map_texts(spark, score_batch, "double")


def best_threshold(counts: np.ndarray) -> float:
    """Return the threshold that maximizes F1, given counts by label and score bin.

    If several thresholds tie, the middle one is returned.
    """
    false_pos, true_pos = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    f1 = (2 * true_pos / np.maximum(true_pos + false_pos + true_pos[0], 1e-9))[1:]
    best_bins = 1 + np.flatnonzero(np.isclose(f1, f1.max()))
    return float(best_bins[len(best_bins) // 2] / counts.shape[1])


def _fit_network(examples: DataFrame) -> ConvNet:
    sample = examples.select("label", valid_utf8_text()).toArrow()
    network = ConvNet()
    if sample:
        sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
        encoded = [
            text
            for _, texts in iter_text_chunks(sample["text"])
            for text in encode(texts)
        ]
        network.fit(encoded, sample["label"].to_numpy())
    else:
        network.intercept[:] = _NON_TOXIC_LOGIT
    return network


def train_toxicity_model(
    labelled_docs: DataFrame, max_rows: int = 10_000, max_chars: int = 20_000_000
) -> ToxicityModel:
    """Train on ``text`` and ``toxic`` (0 or 1), and calibrate a threshold for each ``lang``.

    The network is fitted on a sample of at most ``max_rows`` untruncated texts and ``max_chars``
    characters, with half of each budget per label. The sample excludes the calibration fold, and
    thresholds are calibrated on every row whose text is not in the sample. Rows with a null text
    or label are dropped. If no rows remain, the model classifies everything as non-toxic.
    """
    spark = labelled_docs.sparkSession
    examples = labelled_docs.select(
        (F.col("toxic") > 0).cast("int").alias("label"), "text", "lang"
    )
    examples = examples.dropna(subset=["label", "text"])
    is_calibration = F.crc32(F.col("text").cast("binary")) % CALIBRATION_FOLDS == 0
    with held(
        training_sample(examples.filter(~is_calibration), max_rows, max_chars)
    ) as sample:
        network = spark.sparkContext.broadcast(_fit_network(sample.rows))
        train_digests = sample.rows.select(text_digest())
        holdout_df = exclude_keys(examples, text_digest(), train_digests, sample.count)
        score_bin = F.least(
            F.floor(_score_column(spark, network) * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
        )
        scored_df = holdout_df.select("lang", "label", score_bin.alias("bin"))
        bin_counts = scored_df.groupBy(scored_df.columns).count().collect()

    counts_by_lang: dict[str | None, np.ndarray] = {}
    for lang, label, bin_index, count in bin_counts:
        counts_by_lang.setdefault(lang, np.zeros((2, _SCORE_BINS)))[
            label, bin_index
        ] = count
    pooled_counts = sum(counts_by_lang.values(), np.zeros((2, _SCORE_BINS)))
    prior = pooled_counts * _PRIOR_EXAMPLES / max(1, pooled_counts.sum())
    counts_by_lang.pop(None, None)
    thresholds = {
        lang: best_threshold(counts + prior) for lang, counts in counts_by_lang.items()
    }
    return ToxicityModel(network, thresholds, best_threshold(pooled_counts))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), the ``threshold`` for the row's ``lang``, and ``flagged``.

    Texts are not truncated, and null texts are scored as empty. Null or unknown languages use the
    default threshold, calibrated across all languages. Scores at or above the threshold are
    flagged. Rows are scored independently, with no shuffle, so duplicates get the same result.
    """
    lang_threshold = F.try_element_at(
        nested_literal(model.thresholds, "map<string, double>"), "lang"
    )
    threshold = F.coalesce(lang_threshold, F.lit(model.default_threshold))
    score = _score_column(docs.sparkSession, model.network)
    scored_df = docs.withColumns({"score": score, "threshold": threshold})
    return scored_df.withColumn("flagged", F.col("score") >= F.col("threshold"))

"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns. Every stage returns empty output for empty input, processes texts
without truncation, and allows nulls and arbitrary names for columns besides ``doc_id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.corpus import Corpus
from postlake.llm.decontamination import decontaminate
from postlake.llm.jaccard import drop_near_duplicates
from postlake.llm.mixing import resample_documents
from postlake.llm.pii import replace_entities
from postlake.llm.quality import filter_quality
from postlake.llm.queries import fit_balanced_mixture, get_surrogate_secret
from postlake.runtime.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty or fail a quality rule. Duplicate rows get the same result."""
    return filter_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near-duplicates and repeated rows, keeping the smallest id.

    Rows with no id or no words never match another row and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated with benchmark text. Null and empty texts are kept."""
    return decontaminate(docs, Corpus(spark, sf_dir).benchmark)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates and update ``n_chars``. No rows are dropped."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    replaced = replace_entities(packed, get_surrogate_secret(spark))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        new_length = F.when(F.col("n_replaced") > 0, F.length("text"))
        row = row.withField("n_chars", F.coalesce(new_length, "row.n_chars"))
    return replaced.select(row.alias("row")).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to balance token counts across languages.

    Adds the document's ``n_tokens``, its sampling ``rate`` and a ``copy`` index to each row.
    Documents with no words are kept exactly once.
    """
    return resample_documents(
        docs, fit_balanced_mixture(Corpus(spark, sf_dir), docs)
    ).drop("posteriors", "copies")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output as Parquet in shared storage."""
    docs = Corpus(spark, sf_dir).documents
    previous = None
    for _, stage in STAGES:
        snapshot = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.folder.remove()
        docs, previous = snapshot.rows, snapshot
    return docs

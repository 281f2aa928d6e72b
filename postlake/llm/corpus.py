"""Read a corpus: a directory of Parquet tables containing documents and their metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.operators.joins import lookup_join


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``<folder>/<table>.parquet``."""

    spark: SparkSession
    folder: str

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}.parquet")

    @property
    def documents(self) -> DataFrame:
        """Corpus documents: doc_id, text, lang, source and n_chars."""
        return self._read("documents")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: page_id, url and html."""
        return self._read("pages")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from training: item_id and text."""
        return self._read("benchmark")

    @property
    def labelled(self) -> DataFrame:
        """Labelled documents: doc_id, text, lang, and 0/1 ``quality`` and ``toxic`` labels.

        A document with multiple ratings gets its minimum ``quality`` and maximum ``toxic``.
        """
        ratings = self._read("labels")
        worst_ratings = ratings.groupBy("doc_id").agg(
            F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
        )
        texts = self.documents.select("doc_id", "text", "lang")
        return lookup_join(
            texts, worst_ratings, ["doc_id"], lookup_rows=ratings.count()
        )

"""Queries that analyze the words in post titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlake.analytics import sketches, vocabulary
from postlake.sources.export import Export


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occurrence count and post count for each title word."""
    return vocabulary.word_frequency(Export(spark, data_dir).stored_posts)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent title words."""
    return vocabulary.top_words(Export(spark, data_dir).stored_posts)


def top_words_by_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent title words for each community."""
    return vocabulary.top_words_by_community(Export(spark, data_dir).stored_posts)


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most distinctive title words for each community."""
    return vocabulary.distinctive_words(Export(spark, data_dir).stored_posts)


def word_engagement_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title words associated with high engagement."""
    return vocabulary.word_engagement_lift(Export(spark, data_dir).stored_posts)


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 title words with the largest increase in usage each week."""
    return vocabulary.trending_words(Export(spark, data_dir).stored_posts)


def title_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word pairs that co-occur in titles, with their lift."""
    return vocabulary.title_word_pairs(Export(spark, data_dir).stored_posts)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent title words across all post observations, with bounded-error counts."""
    return sketches.frequent_words(Export(spark, data_dir).source_posts)

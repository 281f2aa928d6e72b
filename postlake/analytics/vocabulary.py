"""Word statistics for post titles. Input: the warehouse posts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.functions.engagement import is_high_engagement
from postlake.functions.text import words
from postlake.functions.times import utc_day, week_start
from postlake.operators.pairs import count_co_occurrences
from postlake.operators.ranking import top_n
from postlake.runtime.scratch import materialize

TOP_WORDS = 15


def _explode_words() -> Column:
    return F.explode(words(F.col("title"))).alias("word")


def _explode_distinct_words() -> Column:
    return F.explode(F.array_distinct(words(F.col("title")))).alias("word")


def _count_word_occurrences(posts: DataFrame, *keys: str) -> DataFrame:
    exploded = posts.select(*keys, _explode_words())
    return exploded.groupBy(*keys, "word").agg(F.count("*").alias("occurrences"))


def top_words_by_key(
    counts: DataFrame, *keys: str, limit: int = TOP_WORDS
) -> DataFrame:
    """Return the top words per key by ``occurrences``, breaking ties alphabetically."""
    return top_n(counts, keys, [F.desc("occurrences"), F.asc("word")], limit)


def word_frequency(posts: DataFrame) -> DataFrame:
    """Count each word's occurrences and the posts that contain it.

    A post is counted only at the word's first position in its title, to avoid a distinct count.
    """
    exploded = posts.select(words(F.col("title")).alias("words")).select(
        "words", F.posexplode_outer("words").alias("offset", "word")
    )
    is_first = F.array_position("words", F.col("word")) == F.col("offset") + 1
    return (
        exploded.filter(F.col("word").isNotNull())
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"), F.count_if(is_first).alias("post_count")
        )
    )


def top_words(posts: DataFrame, limit: int = TOP_WORDS) -> DataFrame:
    """Return the most frequent words across all titles."""
    return top_words_by_key(_count_word_occurrences(posts), limit=limit).select(
        "place", "word", "occurrences"
    )


def _community_word_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("community").agg(
        F.sum("occurrences").alias("community_words")
    )


def top_words_by_community(posts: DataFrame, limit: int = TOP_WORDS) -> DataFrame:
    """Return each community's most frequent words and their share of its total word count."""
    counts = materialize(_count_word_occurrences(posts, "community")).rows
    share = F.col("occurrences") / F.col("community_words")
    return (
        top_words_by_key(counts, "community", limit=limit)
        .join(_community_word_totals(counts), "community")
        .select("community", "place", "word", "occurrences", share.alias("word_share"))
    )


def distinctive_words(
    posts: DataFrame, min_occurrences: int = 5, limit: int = TOP_WORDS
) -> DataFrame:
    """Return the words most specific to each community, with their lift over the global rate."""
    counts = materialize(
        _count_word_occurrences(posts, "community"), words=F.sum("occurrences")
    )
    occurrences = F.col("occurrences")
    word_total = F.col("total_occurrences")
    candidates = counts.rows.withColumn(
        "total_occurrences", F.sum(occurrences).over(Window.partitionBy("word"))
    ).filter(occurrences >= min_occurrences)
    order = [F.desc(occurrences / word_total), F.desc(occurrences), F.asc("word")]
    lift = (occurrences / F.col("community_words")) / (
        word_total / F.lit(counts.measures["words"])
    )
    return (
        top_n(candidates, ["community"], order, limit)
        .join(_community_word_totals(counts.rows), "community")
        .select(
            "community", "place", "word", occurrences, word_total, lift.alias("lift")
        )
    )


def word_engagement_lift(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute each word's high-engagement rate relative to the rate across all posts."""
    base_rate = posts.agg(F.avg(is_high_engagement().cast("int"))).scalar()
    return (
        posts.select(
            is_high_engagement().alias("high"), "score", _explode_distinct_words()
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("post_count"),
            F.count_if("high").alias("high_count"),
            F.avg("score").alias("mean_score"),
        )
        .filter(F.col("post_count") >= min_posts)
        .withColumn(
            "lift", F.try_divide(F.col("high_count") / F.col("post_count"), base_rate)
        )
    )


def trending_words(
    posts: DataFrame, min_posts: int = 3, limit: int = TOP_WORDS
) -> DataFrame:
    """Return the words with the highest week-over-week growth in post count, per UTC week."""
    week = week_start(utc_day(F.col("created_utc"))).alias("week_start")
    counts = (
        posts.select(week, _explode_distinct_words())
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("post_count"))
    )
    prior_week = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    current = F.col("post_count")
    prior = F.col("prior_count")
    trending = (
        counts.withColumn(
            "prior_count", F.coalesce(F.sum(current).over(prior_week), F.lit(0))
        )
        .filter((current >= min_posts) & (current > prior))
        .withColumn("rise", (current + 1) / (prior + 1))
    )
    ranked = top_n(
        trending,
        ["week_start"],
        [F.desc("rise"), F.desc(current), F.asc("word")],
        limit,
    )
    return ranked.select("week_start", "place", "word", current, prior, "rise")


def title_word_pairs(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Return word pairs that co-occur in titles, with their lift over independent occurrence."""
    title_words = words(F.col("title"))
    posts_with_words = posts.agg(
        F.count_if(F.size(title_words) > 0).cast("double")
    ).scalar()
    pairs = count_co_occurrences(posts, title_words, min_posts).toDF(
        "word_a", "word_b", "pair_posts", "posts_a", "posts_b"
    )
    count_product = F.col("posts_a").cast("double") * F.col("posts_b")
    return pairs.withColumn(
        "lift", F.col("pair_posts") * posts_with_words / count_product
    )

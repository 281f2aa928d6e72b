"""Pairwise co-occurrence counts for items in sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import lookup_join
from postlake.runtime.scratch import materialize

TILE_ITEMS = 64


def _build_pair_tiles(df: DataFrame, items: Column) -> DataFrame:
    """Split each set's upper-triangular pair matrix into square tiles and aggregate duplicates.

    ``right`` is null for diagonal tiles, which pair ``left`` with itself. A set that fits in a
    single tile is passed through without a shuffle.
    """
    set_size = F.size("items")
    tile_size = F.lit(TILE_ITEMS)
    sorted_sets = df.select(
        F.explode(F.array(F.sort_array(F.array_distinct(items)))).alias("items")
    )
    large_set_tiles = (
        sorted_sets.filter(set_size > tile_size)
        .withColumn("row", F.explode(F.sequence(F.lit(1), set_size, tile_size)))
        .withColumn("column", F.explode(F.sequence("row", set_size, tile_size)))
        .groupBy(
            F.slice("items", "row", tile_size).alias("left"),
            F.when(
                F.col("column") > F.col("row"), F.slice("items", "column", tile_size)
            ).alias("right"),
        )
        .agg(F.count("*").alias("sets"))
    )
    return large_set_tiles.union(
        sorted_sets.filter(set_size <= tile_size).select("items", F.lit(None), F.lit(1))
    )


def count_co_occurrences(df: DataFrame, items: Column, min_sets: int = 1) -> DataFrame:
    """Return exact counts for pairs of distinct items that co-occur in at least ``min_sets`` rows.

    ``items`` is an array column. The result has ``item_a`` < ``item_b``, the number of sets
    containing ``both``, and the number containing each item (``sets_a`` and ``sets_b``).

    To avoid a self-join, large sets are distributed across tasks as tiles of bounded size, and
    pairs are aggregated map-side. Pairing each item with itself yields the per-item counts in the
    same pass.
    """
    paired_items = F.coalesce("right", F.slice("left", F.col("offset") + 1, TILE_ITEMS))
    counts = materialize(
        _build_pair_tiles(df, items)
        .select("*", F.posexplode("left").alias("offset", "item_a"))
        .select("item_a", F.explode(paired_items).alias("item_b"), "sets")
        .groupBy("item_a", "item_b")
        .agg(F.sum("sets").alias("both"))
        .filter(F.col("both") >= min_sets)
    )
    is_self_pair = F.col("item_a") == F.col("item_b")
    pairs = counts.rows.filter(~is_self_pair)
    for item_col, count_col in (("item_a", "sets_a"), ("item_b", "sets_b")):
        item_counts = counts.rows.filter(is_self_pair).select(
            item_col, F.col("both").alias(count_col)
        )
        pairs = lookup_join(pairs, item_counts, [item_col], lookup_rows=counts.count)
    return pairs.select("item_a", "item_b", "both", "sets_a", "sets_b")

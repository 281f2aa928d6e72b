"""Join strategies for handling data skew."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A narrow lookup table is broadcast only if its row count is known and within this threshold.
BROADCAST_ROWS = 250_000

# Approximate row count at which a key is considered hot. Any key outside the top MAX_HOT_KEYS
# holds under 0.1% of the rows and is shuffled normally.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 100

_SALT_BUCKETS = 64

# Repeated joins use one partition per core, subject to these partition size bounds.
_MIN_ROWS_PER_TASK = 20_000
_MAX_ROWS_PER_TASK = 1_000_000

Join = Callable[[DataFrame], DataFrame]


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> list[int]:
    """Return hashes of keys with roughly ``min_rows`` rows or more (default ``HOT_KEY_ROWS``).

    Frequencies are estimated from a small sample of the key columns. The list only affects how
    rows are distributed, so false positives and false negatives do not change results.
    """
    min_rows = min_rows or HOT_KEY_ROWS
    threshold = min(_SAMPLED_ROWS_PER_HOT_KEY, min_rows)
    sample = rows.select(F.xxhash64(*keys).alias("key")).sample(
        threshold / min_rows, seed=0
    )
    counts = sample.groupBy("key").count().filter(F.col("count") >= threshold)
    return [row.key for row in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def is_hot_key(keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Check whether a row's key hash is among those returned by :func:`find_hot_keys`."""
    return F.xxhash64(*keys).isin(list(hot))


def can_have_hot_keys(rows: int) -> bool:
    """Check whether a table has enough rows to contain a hot key."""
    return rows >= HOT_KEY_ROWS


def can_broadcast(rows: int | None) -> bool:
    """Check whether a narrow table's row count is known and within the broadcast threshold."""
    return rows is not None and rows <= BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    lookup_rows: int | None = None,
    hot: Sequence[int] | None = None,
    shuffle: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key. Join key types must match on both sides.

    ``how`` is inner, left, left_semi or left_anti; the last two allow duplicate lookup keys.

    The lookup is broadcast if its row count, ``lookup_rows``, is small. Otherwise hot keys are
    joined to a broadcast of their few lookup rows and the remaining keys are shuffled. Pass ``hot``
    if the hot keys can be found more cheaply than by evaluating ``rows``.

    Broadcasts go through the driver, which is costly in a loop that builds a new lookup on each
    iteration. Set ``shuffle`` to force a shuffle join for non-hot keys regardless of lookup size.
    """
    keys = list(keys)
    if can_broadcast(lookup_rows) and not shuffle:
        return rows.join(F.broadcast(lookup), keys, how)
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(keys).distinct()
    if hot is None:
        hot = find_hot_keys(rows, keys)
    shuffle_lookup = lookup.hint("shuffle_hash") if shuffle else lookup
    if not hot:
        return rows.join(shuffle_lookup, keys, how)
    is_hot = is_hot_key(keys, hot)
    shuffle_joined = rows.filter(~is_hot).join(shuffle_lookup, keys, how)
    broadcast_joined = rows.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), keys, how
    )
    return shuffle_joined.unionByName(broadcast_joined)


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str], row_count: int, hot: Sequence[int]
) -> Iterator[Join]:
    """Yield a function that inner-joins ``rows`` to successive lookups, like :func:`lookup_join`.

    Rows with non-hot keys are repartitioned once and cached until the context exits, so each join
    shuffles only its lookup. Only the lookup rows for ``hot`` keys are broadcast.
    """
    keys, is_hot = list(keys), is_hot_key(keys, hot)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    max_partitions = math.ceil(row_count / _MIN_ROWS_PER_TASK)
    num_partitions = max(
        1, min(cores, max_partitions), math.ceil(row_count / _MAX_ROWS_PER_TASK)
    )
    non_hot_rows = rows.filter(~is_hot).repartition(num_partitions, *keys).persist()

    def join(lookup: DataFrame) -> DataFrame:
        shuffle_joined = non_hot_rows.join(lookup.hint("shuffle_hash"), keys)
        if not hot:
            return shuffle_joined
        broadcast_joined = rows.filter(is_hot).join(
            F.broadcast(lookup.filter(is_hot)), keys
        )
        return shuffle_joined.unionByName(broadcast_joined)

    try:
        yield join
    finally:
        non_hot_rows.unpersist()


def fan_out_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], other_row_count: int
) -> DataFrame:
    """Inner-join ``rows`` to a much smaller DataFrame, ``other``, that has duplicate keys.

    ``other`` is broadcast if ``other_row_count`` is small enough. Otherwise all keys are salted and
    ``other`` is replicated for each salt bucket.
    """
    if can_broadcast(other_row_count):
        return rows.join(F.broadcast(other), list(keys))
    salted = rows.withColumn(
        "_salt", F.pmod(F.hash(*rows.columns), F.lit(_SALT_BUCKETS))
    )
    replicas = other.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicas.hint("merge"), [*keys, "_salt"]).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)

"""Upserts as DataFrame transformations. As in SQL, null keys never match."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import lookup_join
from postlake.operators.ranking import first_per_key


def delete_matching(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_size: int | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Return the rows of ``target`` whose key is not in ``batch``.

    Pass ``batch_size`` (in rows) and the target's ``hot`` keys so the join can skip sampling.
    """
    unmatched = lookup_join(
        target, batch, keys, "left_anti", lookup_rows=batch_size, hot=hot
    )
    return unmatched.select(target.columns)


def keep_latest_batch(
    df: DataFrame, keys: Sequence[str], batch_col: str, row_count: int | None = None
) -> DataFrame:
    """Compact several batches into one that is equivalent to applying them in order.

    Keeps all rows with the highest ``batch_col`` for each key, and all rows with a null key.
    """
    latest_batches = df.groupBy(*keys).agg(F.max(batch_col).alias("_last"))
    joined = lookup_join(df, latest_batches, keys, "left", lookup_rows=row_count)
    return joined.filter(F.coalesce("_last", batch_col) == F.col(batch_col)).select(
        df.columns
    )


def select_upserts(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column] = F.desc_nulls_last,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Return the top-ranked incoming row per key, unless the target row ranks at least as high.

    Rows are ranked by the ``order_by`` columns, each sorted with ``direction``; ``tie_breakers``
    resolve ties between incoming rows. Only the key and ordering columns of ``target`` are read.
    Upserting the result is idempotent and produces the same table regardless of arrival order.
    """
    existing = target.select(*keys, *order_by, F.lit(False).alias("_incoming"))
    candidates = incoming.withColumn("_incoming", F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    order = [*map(direction, order_by), F.asc("_incoming"), *tie_breakers]
    return first_per_key(candidates, keys, order).filter("_incoming").drop("_incoming")

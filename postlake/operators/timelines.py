"""Skew-tolerant window operations per key: lag/lead, running totals and consecutive runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postlake.operators.joins import find_hot_keys, is_hot_key
from postlake.runtime.scratch import materialize
from postlake.runtime.session import shuffle_partitions


def preceding_rows_window(keys: Sequence[str], order_by: Column | str) -> WindowSpec:
    """Return a window over all preceding rows of a key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and ordered by the integer ``position``.

    If ``sliced`` is set, each key spans multiple tasks and its rows have an ascending ``_slice``
    ID. Slices are processed independently, and one summary row per slice propagates values across
    slice boundaries.
    """

    keys: Sequence[str]
    position: Column
    sliced: bool = False
    direction: int = 1

    def previous(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the last non-null ``value`` in the key's preceding rows."""
        last_value = F.max_by(
            value, F.when(value.isNotNull(), self.position * self.direction)
        )
        scanned = self._scan(
            df, value, last_value, lambda col: F.last(col, ignorenulls=True)
        )
        return scanned.withColumn(output_col, F.coalesce("_near", "_far")).drop(
            "_near", "_far"
        )

    def following(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the first non-null ``value`` in the key's following rows."""
        return replace(self, direction=-self.direction).previous(df, value, output_col)

    def total_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the sum of ``value`` over the key's preceding rows, 0 if none."""
        scanned = self._scan(df, value, F.sum(value), F.sum)
        total = F.zeroifnull("_near") + F.zeroifnull("_far")
        return scanned.withColumn(output_col, total).drop("_near", "_far")

    def least_before(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add ``output_col`` with the minimum ``value`` in the key's preceding rows."""
        scanned = self._scan(df, value, F.min(value), F.min)
        return scanned.withColumn(output_col, F.least("_near", "_far")).drop(
            "_near", "_far"
        )

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        slice_agg: Column,
        agg_func: Callable[[Column], Column],
    ) -> DataFrame:
        """Aggregate preceding rows in the slice as ``_near`` and preceding slices as ``_far``."""
        partition_keys = [*self.keys, "_slice"] if self.sliced else self.keys
        within_slice = agg_func(value).over(
            preceding_rows_window(partition_keys, self.position * self.direction)
        )
        if not self.sliced:
            return df.withColumns({"_near": within_slice, "_far": F.lit(None)})
        slice_window = preceding_rows_window(
            self.keys, F.col("_slice") * self.direction
        )
        preceding_slice_aggs = (
            df.groupBy(partition_keys)
            .agg(slice_agg.alias("_far"))
            .withColumn("_far", agg_func(F.col("_far")).over(slice_window))
        )
        return df.withColumn("_near", within_slice).join(
            preceding_slice_aggs, partition_keys, "left"
        )


def apply_over_timelines(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    transform: Callable[[DataFrame, Timeline], DataFrame],
    hot_keys: Sequence[int] | None = None,
) -> DataFrame:
    """Apply ``transform`` to the distinct rows of each non-null key, ordered by ``position``.

    Non-skewed keys use one shuffle and regular windows. Rows with hot keys are range-partitioned
    into equal-sized slices, regardless of how their positions are distributed. Pass ``hot_keys``
    if they can be found more cheaply than by evaluating ``df``.
    """
    hot_keys = find_hot_keys(df, keys) if hot_keys is None else hot_keys
    is_hot = is_hot_key(keys, hot_keys)
    result = transform(
        df.filter(~is_hot).repartition(*keys).distinct(), Timeline(keys, position)
    )
    if not hot_keys:
        return result
    range_cols = [*keys, position, F.xxhash64(*df.columns)]
    sliced = materialize(
        df.filter(is_hot)
        .distinct()
        .repartitionByRange(shuffle_partitions(df.sparkSession), *range_cols)
        .withColumn("_slice", F.spark_partition_id())
    )
    return result.union(
        transform(sliced.rows, Timeline(keys, position, True)).select(result.columns)
    )


def consecutive_days_group(keys: Sequence[str], date_col: str) -> Column:
    """Return a gaps-and-islands group ID for consecutive days. Assumes one row per key and day."""
    return F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    )

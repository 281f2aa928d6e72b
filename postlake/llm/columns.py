"""Column and join helpers that avoid name collisions between temporary and input columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.operators.joins import lookup_join


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it per element in any array function that references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Convert nested Python lists and dicts to a literal column of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def matching_indexes(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indexes of the array elements that satisfy ``predicate``."""
    return F.array_compact(
        F.transform(items, lambda item, index: F.when(predicate(item), index))
    )


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, used to join results back without relying on an id."""
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    name = unique_column_name(df, "record")
    with_struct = df.withColumn(name, struct_col)
    fields = with_struct.schema[name].dataType.names
    return with_struct.withColumns(
        {field: F.col(name)[field] for field in fields}
    ).drop(name)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    lookup_size: int,
    outputs: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join a two-column ``lookup`` (unique key, value) and set the columns ``outputs(value)``.

    The value is null where ``key`` has no match. ``lookup_size`` is the lookup's row count, or its
    total element count if the values are arrays, and determines whether it is broadcast.
    """
    key_name = unique_column_name(df, "key")
    value_name = unique_column_name(df, "value")
    keyed = df.withColumn(key_name, key)
    lookup = lookup.toDF(key_name, value_name)
    joined = lookup_join(keyed, lookup, [key_name], "left", lookup_rows=lookup_size)
    return joined.withColumns(dict(outputs(F.col(value_name)))).drop(
        key_name, value_name
    )


def exclude_keys(
    df: DataFrame, key: Column, keys: DataFrame, key_count: int
) -> DataFrame:
    """Anti join ``df`` on ``key`` against ``keys``, a single column of ``key_count`` values."""
    name = unique_column_name(df, "key")
    keyed = df.withColumn(name, key)
    unmatched = lookup_join(
        keyed, keys.toDF(name), [name], "left_anti", lookup_rows=key_count
    )
    return unmatched.drop(name)

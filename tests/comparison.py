"""Comparing a query's rows with those of its SQL statement in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = [
    "source_posts",
    "source_comments",
    "raw_lines",
    "stored_posts",
    "staged_posts",
    "listing_requests",
]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(table)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _canonicalize(table: pa.Table) -> pa.Table:
    """Instants in UTC, and rows sorted with the inexact columns last."""
    instant = pa.timestamp("us", "UTC")
    fields = [
        (f.name, instant if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    order = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in order]
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted


def assert_tables_equal(found: pa.Table, wanted: pa.Table) -> None:
    found = _canonicalize(found)
    wanted = _canonicalize(wanted)
    assert found.schema == wanted.schema, f"{found.schema}\n!=\n{wanted.schema}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows, not {wanted.num_rows}"
    if not found.equals(wanted):
        for row, expected in zip(to_tuples(found), to_tuples(wanted)):
            assert all(map(_values_match, row, expected)), f"{row}\n!=\n{expected}"


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    assert_tables_equal(result.toArrow(), run_sql(statement, data_dir))

"""Crawl job: make the raw zone queryable from SQL without copying it.

Crawl results are persisted in the catalog directory, so they outlive the session without a
metastore: the fields and their types in a small metadata file, and the partitions in a table.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postlake.functions.json_text import (
    parse_wrapped_json_sql,
    json_type,
    validated_record_sql,
)
from postlake.functions.sql_text import quote_literal, quote_identifier
from postlake.functions.times import partition_date
from postlake.operators.parsing import is_record, explode_json_fields, parse_lines
from postlake.runtime import files
from postlake.schemas import INT, LONG, RAW_POST, STRING, struct
from postlake.sources.keyed_table import KeyedTable
from postlake.sources.raw_zone import PARTITION_COLUMNS, RawZone

_PARTITION_SCHEMA = struct(path=STRING, contents=LONG)
_LINE_SCHEMA = struct(payload=STRING)
_POST_COLUMNS = [name for name in RAW_POST.names if name not in PARTITION_COLUMNS]
_SQL_TYPES = {"string": "string", "number": "double", "boolean": "boolean"}
_PARTITIONS_PER_SCAN = 50_000
_PARTITIONS_PER_STATEMENT = 1_000


@dataclass(frozen=True)
class Field:
    """A top-level record field, with its observed JSON ``types`` and its ``column`` in the view.

    The column is named after the field, with a numeric suffix on a case-insensitive collision. For
    example, a record's ``community`` becomes ``community_2`` because of the partition column.
    """

    name: str
    column: str
    types: list[str]
    first_crawl: int

    @property
    def field_type(self) -> str:
        """The type of the non-null values; ``mixed`` if they differ, ``null`` if there are none."""
        return "mixed" if len(self.types) > 1 else "".join(self.types) or "null"


def _iter_path_batches(partitions: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield partition paths in batches of up to ``batch_size``."""
    paths = (row.path for row in partitions.select("path").toLocalIterator())
    while batch := list(itertools.islice(paths, batch_size)):
        yield batch


def _merge_discovered_fields(
    fields: Sequence[Field], lines: DataFrame, crawl_number: int
) -> list[Field]:
    """Return ``fields`` merged with the fields and types of the records in ``lines``."""
    by_name = {field.name: field for field in fields}
    used_names = {
        name.lower() for name in (*_POST_COLUMNS, "json", *PARTITION_COLUMNS, "")
    }
    used_names |= {field.column.lower() for field in fields}
    field_values = explode_json_fields(parse_lines(lines).filter(is_record()))
    distinct_types = F.collect_set(F.nullif(json_type(F.col("value")), F.lit("null")))
    for name, types in sorted(
        field_values.groupBy("field_name").agg(distinct_types).collect()
    ):
        if name not in by_name:
            candidates = itertools.chain(
                [name], (f"{name}_{suffix}" for suffix in itertools.count(2))
            )
            available = (
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            by_name[name] = Field(
                name,
                name if name in _POST_COLUMNS else next(available),
                [],
                crawl_number,
            )
            used_names.add(by_name[name].column.lower())
        by_name[name] = replace(
            by_name[name], types=sorted({*by_name[name].types, *types})
        )
    return list(by_name.values())


def _build_records_query(line_table: str, fields: Iterable[Field]) -> str:
    def build_column_sql(field: Field) -> str:
        value = f"try_element_at(try_cast(json AS map<string, variant>), {quote_literal(field.name)})"
        sql_type = _SQL_TYPES.get(field.field_type, "variant")
        cast_value = (
            f"if(is_variant_null({value}), NULL, try_cast({value} AS {sql_type}))"
        )
        return f"{cast_value} AS {quote_identifier(field.column)}"

    post_columns = [f"record.{name}" for name in _POST_COLUMNS]
    extra_columns = [
        build_column_sql(field) for field in fields if field.name not in _POST_COLUMNS
    ]
    return f"""
        SELECT {", ".join([*post_columns, *extra_columns, "json", *PARTITION_COLUMNS])}
        FROM (SELECT *, try_parse_json(payload) AS json FROM {line_table})
        LATERAL VIEW explode(array({parse_wrapped_json_sql("payload", RAW_POST)})) AS framed
        LATERAL VIEW explode(array({validated_record_sql("payload", "framed", RAW_POST)})) AS record
        WHERE record IS NOT NULL
    """


class RawCatalog:
    """A raw zone's schema and partitions, stored under ``root`` and exposed to SQL as ``name``.

    ``<name>_lines`` is an external table over the files, with the zone's partitioning. The view
    ``<name>`` has a row for each well-formed record: the raw post fields, any additional fields
    discovered in the files, the full object as ``json``, and the partition columns.
    """

    def __init__(self, spark: SparkSession, root: str, name: str) -> None:
        self.spark, self.name = spark, name
        self._folders = KeyedTable(spark, f"{root}/{name}", _PARTITION_SCHEMA, ["path"])

    def fields(self) -> list[Field]:
        """Return the fields discovered across all crawls."""
        return [Field(**entry) for entry in self._folders.note().get("fields", [])]

    def crawl(self, zone: RawZone) -> int:
        """Scan new or rewritten partitions, update the catalog and return the number scanned."""
        partitions = zone.folders()
        uncrawled = partitions.join(
            self._folders.read(), _PARTITION_SCHEMA.names, "left_anti"
        )
        crawl_count = self._folders.note().get("crawls", 0)
        metadata = {
            "location": files.qualify_path(self.spark, zone.root),
            "crawls": max(crawl_count, 1),
        }
        with self._folders.upserting(uncrawled, metadata) as changes:
            if changes.count:
                fields = self.fields()
                for paths in _iter_path_batches(changes.rows, _PARTITIONS_PER_SCAN):
                    lines = files.read_partitions(
                        self.spark, None, paths, "text", _LINE_SCHEMA
                    )
                    fields = _merge_discovered_fields(fields, lines, crawl_count + 1)
                metadata |= {
                    "crawls": crawl_count + 1,
                    "fields": list(map(asdict, fields)),
                }
                metadata["subfolders"] = zone.levels()[len(PARTITION_COLUMNS) :]
                metadata["renamed"] = zone.renamed_communities()
        return changes.count

    def register(self) -> DataFrame:
        """Register the table and view from saved metadata, without scanning the raw zone."""
        metadata = self._folders.note()
        table = f"{self.name}_lines"
        partition_keys = [*PARTITION_COLUMNS, *metadata.get("subfolders", [])]
        partition_ddl = ", ".join(
            f"{quote_identifier(key)} string" for key in partition_keys
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (payload string) USING text"
            f" PARTITIONED BY ({partition_ddl}) LOCATION {quote_literal(metadata['location'])}"
        )

        def build_partition_clause(path: str) -> str:
            path_values = (
                segment.rpartition("=")[2]
                for segment in path.split("/")[-len(partition_keys) :]
            )
            values = (
                metadata["renamed"].get(path_value, path_value)
                for path_value in path_values
            )
            spec = (
                f"{quote_identifier(key)}={quote_literal(value)}"
                for key, value in zip(partition_keys, values)
            )
            return f"PARTITION ({', '.join(spec)}) LOCATION {quote_literal(path)}"

        for paths in _iter_path_batches(
            self._folders.read(), _PARTITIONS_PER_STATEMENT
        ):
            clauses = " ".join(map(build_partition_clause, paths))
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} AS {_build_records_query(table, self.fields())}"
        )
        return self.spark.table(self.name)


def summarize_partitions(
    records: DataFrame, end_date: dt.date | None, days: int = 7
) -> DataFrame:
    """Compute record count, distinct posts and max score per partition, scanning only the last ``days`` days."""
    end = F.lit(end_date).cast("date")
    return (
        records.filter(partition_date().between(F.date_sub(end, days - 1), end))
        .groupBy(
            "community",
            *(F.col(key).alias(f"part_{key}") for key in PARTITION_COLUMNS[1:]),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("id").alias("post_count"),
            F.max("score").alias("max_score"),
        )
    )


def field_usage(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Count total records and non-null values for each field and batch date."""
    usage_type = ArrayType(
        struct(field_name=STRING, field_type=STRING, first_crawl=INT, value_count=LONG)
    )
    counts_sql = ", ".join(
        f"struct({quote_literal(field.name)}, '{field.field_type}', {field.first_crawl},"
        f" count({quote_identifier(field.column)}))"
        for field in fields
    )
    daily_counts = records.groupBy(partition_date().alias("ds")).agg(
        F.count("*").alias("record_count"),
        F.expr(f"array({counts_sql})").cast(usage_type).alias("usage"),
    )
    return daily_counts.select("ds", "record_count", F.inline("usage")).select(
        "field_name", "ds", "field_type", "first_crawl", "record_count", "value_count"
    )

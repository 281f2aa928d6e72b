"""Parse raw zone lines and classify them as records, malformed lines or blank lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.functions.json_text import (
    parse_as_variant_array,
    parse_wrapped_json_sql,
    is_single_json_value,
    validated_record_sql,
)
from postlake.schemas import RAW_POST, struct


def is_blank() -> Column:
    """Check whether ``payload`` is empty or contains only spaces and tabs."""
    return ~F.col("payload").rlike(r"[^ \t]")


def is_record() -> Column:
    """Check whether a parsed line contains a raw post."""
    return F.col("record").isNotNull()


def is_malformed() -> Column:
    """Check whether a parsed line is neither a record nor blank."""
    return F.col("reason").isNotNull()


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once.

    Predicate pushdown would inline a plain projection into every filter that references it.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def parse_lines(lines: DataFrame, community_field: str = "community") -> DataFrame:
    """Parse ``payload`` into a raw post ``record``, or set ``reason`` if the line is malformed.

    The reason is ``not_json``, ``not_object`` or ``wrong_type``. Missing and unknown fields are
    allowed, and both columns are null for blank lines. Set ``community_field`` for collectors that
    use a different field name for the community.
    """
    field_mapping = {"community": community_field}
    schema = struct(
        **{
            field_mapping.get(field.name, field.name): field.dataType
            for field in RAW_POST
        }
    )
    wrapped = with_column_computed_once(
        lines, "_framed", F.expr(parse_wrapped_json_sql("payload", schema))
    )
    record = F.expr(validated_record_sql("payload", "_framed", schema)).cast(RAW_POST)
    payload = F.col("payload")
    reason = (
        F.when(is_record() | is_blank(), None)
        .when(
            ~is_single_json_value(payload, parse_as_variant_array(payload)), "not_json"
        )
        .when(payload.rlike(r"\A\s*\{"), "wrong_type")
        .otherwise("not_object")
    )
    return (
        with_column_computed_once(wrapped, "record", record)
        .drop("_framed")
        .withColumn("reason", reason)
    )


def select_records(parsed: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return ``passthrough_cols`` followed by the raw post fields for each valid record."""
    return parsed.filter(is_record()).select(*passthrough_cols, "record.*")


def select_dead_letters(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their source columns, payload and ``reason``."""
    return parsed.filter(is_malformed()).drop("record")


def clear_parsed_payload(parsed: DataFrame) -> DataFrame:
    """Keep ``payload`` only for malformed lines, so that a record is not stored twice."""
    return parsed.withColumn("payload", F.when(is_malformed(), F.col("payload")))


def explode_json_fields(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each JSON object's top-level fields into ``field_name`` and variant ``value``."""
    payload = F.col("payload")
    parsed = F.col("_parsed")
    fields = F.try_variant_get(parsed, "$[0]", "map<string, variant>")
    return (
        with_column_computed_once(lines, "_parsed", parse_as_variant_array(payload))
        .filter(is_single_json_value(payload, parsed))
        .select(*passthrough_cols, F.explode(fields).alias("field_name", "value"))
    )

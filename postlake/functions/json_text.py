"""Strict parsing and simple serialization of JSON lines.

Spark's JSON parsers are too permissive to detect malformed lines. They ignore anything after the
first value, so each line is wrapped in an array with its own hash appended as a sentinel: the hash
is the second element only if the line held exactly one value. They also coerce any value to a
string when the schema expects one, so the few strings that look like another JSON type are
validated through the variant type, which preserves each value's original type.

The record parser is built as a SQL string so that DataFrames and catalog views share one definition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from postlake.functions.sql_text import quote_literal, quote_identifier

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'damage')"
)

# Matches an array, object, boolean or number that has been coerced to a string.
_COERCED_VALUE_PATTERN = (
    r'\A(?:[\[{]\s*[-0123456789"\[\]{}tfn]|true\z|false\z|-?\d[-+.0123456789eE]*+\z)'
)


def _string_field_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if isinstance(field.dataType, StringType)]


def parse_wrapped_json_sql(json_col: str, schema: StructType) -> str:
    """Build SQL to parse ``json_col`` for :func:`validated_record_sql`. ``schema`` needs a string field."""
    prefix = '{"framed_line":['
    sentinel_prefix = f',{{"{_string_field_names(schema)[0]}":'
    wrapped = f"concat({quote_literal(prefix)}, {json_col}, {quote_literal(sentinel_prefix)}, xxhash64({json_col}), '}}]}}')"
    wrapper_schema = f"framed_line array<struct<{schema.toDDL()}>>, damage string"
    return f"from_json({wrapped}, {quote_literal(wrapper_schema)}, {_STRICT_OPTIONS})"


def validated_record_sql(json_col: str, parsed_col: str, schema: StructType) -> str:
    """Build SQL for a ``schema`` struct that is null unless the line is one well-typed object."""
    record = f"get({parsed_col}.framed_line, 0)"
    sentinel = f"get({parsed_col}.framed_line, 1)"
    string_fields = _string_field_names(schema)
    checks = [
        f"{parsed_col}.damage IS NULL",
        f"{sentinel}.{quote_identifier(string_fields[0])} = string(xxhash64({json_col}))",
    ]
    for name in string_fields:
        value_type = f"schema_of_variant(variant_get(try_parse_json({json_col}), {quote_literal('$.' + name)}))"
        checks.append(
            f"if({record}.{quote_identifier(name)} RLIKE r'{_COERCED_VALUE_PATTERN}', {value_type} = 'STRING', true)"
        )
    return f"CASE WHEN {' AND '.join(checks)} THEN {record} END"


def parse_as_variant_array(json_col: Column) -> Column:
    """Parse into a variant array that starts with the value if :func:`is_single_json_value` holds."""
    suffix = F.concat(F.lit(","), F.xxhash64(json_col).cast("string"), F.lit("]"))
    return F.try_parse_json(F.concat(F.lit("["), json_col, suffix))


def is_single_json_value(json_col: Column, parsed_col: Column) -> Column:
    """Check for exactly one valid JSON value, given the result of :func:`parse_as_variant_array`."""
    return F.try_variant_get(parsed_col, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(json_col)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    type_names = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "ARR": "array",
        "OBJ": "object",
    }
    type_by_prefix = F.create_map(
        *(F.lit(item) for pair in type_names.items() for item in pair)
    )
    prefix = F.coalesce(F.schema_of_variant(value), F.lit("VOID")).substr(1, 3)
    return F.coalesce(F.try_element_at(type_by_prefix, prefix), F.lit("number"))


def encode_json(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

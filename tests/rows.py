"""Builders for small test inputs. All posts, comments and names in the tests are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import to_tuples

RUN_DATE = dt.date(2024, 3, 20)
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
START_SECONDS = START.timestamp()

_POST_DEFAULTS = {
    "title": "A plain title",
    "author": "ann",
    "score": 1,
    "upvote_ratio": 0.9,
    "num_comments": 0,
    "created_utc": START_SECONDS,
    "community": "cats",
    "url": "",
    "selftext": "",
    "is_video": False,
    "over_18": False,
    "stickied": False,
}
_COMMENT_DEFAULTS = {
    "post_id": "p",
    "parent_id": None,
    "served_order": 0,
    "is_stub": False,
    "author": "bob",
    "body": "A plain comment",
    "score": 1,
    "created_utc": START_SECONDS,
    "is_submitter": False,
    "stickied": False,
    "fetched_at": START,
}


def day(day_of_month: int) -> dt.date:
    return dt.date(2024, 3, day_of_month)


def at_hour(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def sighting(post_id: str, **values: object) -> dict:
    fetch_defaults = {
        "hot_key": 1.0,
        "rising_key": 1.0,
        "fetched_at": START,
        "ds": day(1),
    }
    return {"id": post_id, **_POST_DEFAULTS, **fetch_defaults, **values}


def raw_post(post_id: str | None, **values: object) -> dict:
    return {
        "id": post_id,
        **_POST_DEFAULTS,
        "extracted_at": "2024-03-01T00:00:00",
        **values,
    }


def post(post_id: str | None, **values: object) -> dict:
    """Build a row compatible with both the stored and staged post schemas."""
    return raw_post(post_id, **{"processed_date": day(1), "ds": day(1), **values})


def comment(comment_id: str, **values: object) -> dict:
    return {"id": comment_id, **_COMMENT_DEFAULTS, **values}


def line(payload: str | dict, **values: object) -> dict:
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return {"line_id": 0, "community": "cats", "ds": day(1), "payload": text, **values}


def request(request_id: int, community: str = "cats", **options: object) -> dict:
    return {"request_id": request_id, "community": community, **options}


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Nulls sort last."""
    table = df.select(*columns or df.columns).toArrow()
    sorted_rows = to_tuples(
        table.sort_by([(name, "ascending") for name in table.column_names])
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(values(df, *columns))


def read_data_files(root: Path | str) -> dict[str, bytes]:
    """Return the contents of the data files under ``root``, keyed by relative path."""
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("part-*")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

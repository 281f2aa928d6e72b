"""Post and comment schemas for each pipeline stage, and warehouse column limits."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a nullable schema from ``base``, with ``columns`` adding or overriding fields."""
    field_types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_POST = struct(
    id=STRING,
    title=STRING,
    author=STRING,
    score=LONG,
    upvote_ratio=DOUBLE,
    num_comments=LONG,
    created_utc=DOUBLE,
    community=STRING,
    url=STRING,
    selftext=STRING,
    is_video=BOOLEAN,
    over_18=BOOLEAN,
    stickied=BOOLEAN,
)
POST_CONTENT = _POST.names

# One observation of a post or a comment tree node, as returned by the source.
SOURCE_POST = struct(
    _POST, hot_key=DOUBLE, rising_key=DOUBLE, fetched_at=TIMESTAMP, ds=DATE
)
SOURCE_COMMENT = struct(
    id=STRING,
    post_id=STRING,
    parent_id=STRING,
    served_order=LONG,
    is_stub=BOOLEAN,
    author=STRING,
    body=STRING,
    score=LONG,
    created_utc=DOUBLE,
    is_submitter=BOOLEAN,
    stickied=BOOLEAN,
    fetched_at=TIMESTAMP,
)
LISTING_REQUEST = struct(
    request_id=LONG,
    community=STRING,
    sort_by=STRING,
    time_period=STRING,
    post_limit=INT,
)

RAW_POST = struct(_POST, extracted_at=STRING)
RAW_COMMENT = struct(
    id=STRING,
    post_id=STRING,
    author=STRING,
    body=STRING,
    score=LONG,
    created_utc=DOUBLE,
    is_submitter=BOOLEAN,
    stickied=BOOLEAN,
    extracted_at=STRING,
)
RAW_LINE = struct(line_id=LONG, community=STRING, ds=DATE, payload=STRING)

CURATED_POST = struct(
    RAW_POST,
    created_ts=TIMESTAMP,
    title_clean=STRING,
    engagement_ratio=DOUBLE,
    high_engagement=BOOLEAN,
    processed_date=DATE,
)

STAGED_POST = struct(_POST, processed_date=DATE, extracted_at=STRING, ds=DATE)
STORED_POST = struct(
    _POST, score=INT, num_comments=INT, processed_date=DATE, extracted_at=STRING
)
WAREHOUSE_POST = struct(
    _POST,
    score=INT,
    num_comments=INT,
    engagement_ratio=DOUBLE,
    high_engagement=BOOLEAN,
    processed_date=DATE,
    extracted_at=STRING,
)
WAREHOUSE_COMMENT = struct(RAW_COMMENT, parent_id=STRING)

# Maximum lengths of the warehouse's text columns.
TEXT_WIDTHS = {
    "id": 10,
    "title": 500,
    "author": 50,
    "community": 50,
    "url": 500,
    "selftext": 2000,
    "extracted_at": 30,
}

"""Small test corpora and assertion helpers. All text is synthetic, built from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_tables_equal

SYLLABLES = "ba be bo da di du fa fe go gu ka ki lo lu ma mo ne ni po pu ra ro sa su te ti vo za"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "value",
    "record",
    "place",
    "digest",
    "label",
    "hash",
    "row",
    "first",
    "a.b",
]


def generate_text(seed: object, num_words: int, syllables: str = SYLLABLES) -> str:
    """Generate random eight-word sentences that are unique to ``seed``."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 8 == 7) for i, word in enumerate(words))


def generate_unspaced_text(seed: object, num_chars: int) -> str:
    """Generate sentences of twelve random Chinese characters, without whitespace."""
    chars = map(
        chr, random.Random(str(seed)).choices(range(0x4E00, 0x5E00), k=num_chars)
    )
    return "".join(char + "。" * (i % 12 == 11) for i, char in enumerate(chars))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(3)


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with duplicate and null IDs, null, empty and blank text, and extra columns.

    ``text`` appears twice with ID 1 and once with a null ID.
    """
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, ""),
        (4, " \n\t"),
        (None, None),
    ]
    docs = spark.createDataFrame(
        [(*row, None, None, None) for row in rows], DOCUMENT_SCHEMA
    ).coalesce(2)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(result: DataFrame) -> list[Row]:
    """Assert that the extra columns from :func:`make_edge_case_documents` are unchanged.

    Returns the rows sorted by ID and text.
    """
    rows = result.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert len(set(result.columns)) == len(result.columns)
    return sorted(rows, key=lambda row: (row.doc_id or 0, row.text or ""))


def collect_sorted_by_id(result: DataFrame) -> list[Row]:
    return sorted(result.collect(), key=lambda row: row.doc_id)


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(result: DataFrame) -> None:
    assert not any(
        marker in physical_plan(result) for marker in ("Python", "Arrow", "Pandas")
    )


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that ``result`` matches a DuckDB query over the tables in ``data_dir``.

    Only the columns returned by the query are compared.
    """
    with duckdb.connect(config={"threads": 4}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        expected = connection.sql(statement).to_arrow_table()
    assert_tables_equal(result.select(expected.column_names).toArrow(), expected)

"""Test the correctness, atomicity and cost of upserts on plain Parquet."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlake.runtime.session import settings
from postlake.schemas import INT, STRING, struct
from postlake.sources import clustered, keyed_table
from postlake.sources.keyed_table import KeyedTable
from tests.rows import row_multiset, read_data_files, make_df, get_physical_plan, values

_ROW_SCHEMA = struct(id=STRING, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), _ROW_SCHEMA, ["id"], repeats=True)


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, _ROW_SCHEMA, pairs).coalesce(1)


def test_upsert_matches_delete_then_insert(table, rows, either_size, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_PARTS", 2)
    rng = random.Random(8)
    expected = [(f"k{n}", 0) for n in range(40)]
    table.create_if_absent(rows(*expected))

    for batch_id in range(1, 6):
        batch = [(key, batch_id) for key in rng.choices(["k1", "k2", "new", None], k=3)]
        replaced_keys = {key for key, _ in batch} - {None}
        expected = [row for row in expected if row[0] not in replaced_keys] + batch

        assert table.upsert(rows(*batch)) == 3
        assert row_multiset(table.read()) == row_multiset(rows(*expected))
        assert len(table.parts()) <= 3


def test_small_upsert_preserves_existing_files_and_reader_snapshot(
    table, rows, tmp_path
):
    table.create_if_absent(rows(("a", 1), ("b", 1)))
    snapshot_df = table.read()
    files_before = read_data_files(tmp_path)

    table.upsert(rows(("b", 2)))
    table.create_if_absent(rows(("ignored", 0)))

    assert files_before.items() < read_data_files(tmp_path).items()
    assert values(table.read()) == [("a", 1), ("b", 2)]
    assert values(snapshot_df) == [("a", 1), ("b", 1)]


def test_failed_upsert_rolls_back(table, rows, tmp_path):
    table.create_if_absent(rows(("a", 1)))
    files_before = read_data_files(tmp_path)

    with pytest.raises(InterruptedError), table.upserting(rows(("a", 2))):
        assert values(table.read()) == [("a", 1)]
        raise InterruptedError

    assert read_data_files(tmp_path) == files_before
    assert values(table.read()) == [("a", 1)]


def test_orphan_files_are_reported_but_never_read(table, rows, tmp_path):
    table.create_if_absent(rows(("a", 1)))
    rows(("a", 9)).write.parquet(f"{tmp_path}/data/part_abandoned")

    table.upsert(rows(("b", 2)))

    assert values(table.read()) == [("a", 1), ("b", 2)]
    assert table.unused_folders() == [f"{tmp_path}/data/part_abandoned"]


def test_later_commit_fails_on_concurrent_upserts(table, rows):
    with pytest.raises(FileExistsError), table.upserting(rows(("slow", 1))):
        table.upsert(rows(("quick", 1)))

    assert values(table.read()) == [("quick", 1)]


def test_large_table_is_bucketed_and_read_without_shuffle(
    spark, table, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(clustered, "ROWS_PER_BUCKET", 5)
    table.create_if_absent(rows(*((f"k{n}", 0) for n in range(60))))
    table.upsert(rows(("k1", 1)))
    base_part = table.parts()[0]
    spark.sql(f"DROP TABLE {base_part.name}")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(table.read())

    assert (base_part.rows, base_part.buckets) == (60, 16)
    assert "Bucketed: true" in plan
    assert row_multiset(table.read(), "value") == {0: 59, 1: 1}


def test_table_with_hot_key_is_not_bucketed(table, rows, as_if_large, monkeypatch):
    monkeypatch.setattr(clustered, "ROWS_PER_BUCKET", 5)
    table.create_if_absent(rows(*((f"k{n}" if n % 3 else "hot", 0) for n in range(60))))

    table.upsert(rows(("hot", 1)))

    assert table.parts()[0].buckets == 1
    assert row_multiset(table.read(), "value") == {0: 40, 1: 1}


def test_files_are_sorted_and_bucketed_by_key_only(spark, tmp_path):
    posts_df = spark.range(400).selectExpr(
        "string(id % 100) AS id", "string(id % 13) AS community"
    )
    clustered.save_bucketed_table(
        posts_df, "clustered_posts", str(tmp_path), ["id"], ["community"], 4
    )
    bucketed_df = spark.table("clustered_posts")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "Exchange" not in get_physical_plan(bucketed_df.join(bucketed_df, "id"))
    assert bucketed_df.select("id", F.input_file_name()).distinct().count() == 100
    assert len(read_data_files(tmp_path)) == 4
    for file_name in read_data_files(tmp_path):
        communities = pq.read_table(tmp_path / file_name)["community"].to_pylist()
        assert communities == sorted(communities)


def test_bucket_count_stays_within_spark_limit(spark):
    assert clustered.bucket_count(0) == clustered.MIN_BUCKETS
    assert clustered.bucket_count(10**9) == 512
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    assert clustered.bucket_count(10**13) <= max_buckets

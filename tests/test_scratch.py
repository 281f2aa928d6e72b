"""Test scratch storage and temporary session settings."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from postlake.runtime.scratch import held, shared_root
from postlake.runtime.session import settings


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        shared_root(mock_cluster_session({"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(mock_cluster_session({}))


def test_materialization_records_metrics_uses_shared_storage_and_cleans_up(spark):
    with held(spark.range(5), total=F.sum("id")) as snapshot:
        scratch_dir = Path(urlparse(snapshot.folder.path).path)
        assert (snapshot.count, snapshot.measures) == (5, {"total": 10})
        assert snapshot.folder.path.startswith(shared_root(spark))
        assert snapshot.rows.count() == 5 and scratch_dir.exists()
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    original_values = [spark.conf.get(key) for key in overrides]

    with pytest.raises(InterruptedError), settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise InterruptedError

    assert [spark.conf.get(key) for key in overrides] == original_values

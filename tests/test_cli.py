"""CLI tests that run each stage separately, as a scheduler would."""

import json

import pytest

from postlake.cli import main
from postlake.plans.expected import load_expected_sql
from tests.comparison import assert_matches_sql
from tests.rows import values


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        return main(args, spark), capsys.readouterr().out

    return run_command


def test_comment_load_is_idempotent(run, small_dir, tmp_path):
    command = "comments", "--export", small_dir, "--lake", str(tmp_path)
    first, second = (json.loads(run(*command)[1])["changed_comments"] for _ in range(2))
    assert first > second == 0


def test_daily_command_fails_on_empty_batch(run, small_dir, tmp_path):
    path_args = "--export", small_dir, "--lake", str(tmp_path)
    exit_code, stdout = run("daily", *path_args, "--date", "2001-01-01")
    assert (exit_code, json.loads(stdout)["status"]) == (1, "empty")


def test_query_command_writes_parquet(spark, run, small_dir, tmp_path):
    output_path = f"{tmp_path}/volume"
    assert run(
        "query", "post_volume", "--export", small_dir, "--output", output_path
    ) == (0, "")
    assert_matches_sql(
        spark.read.parquet(output_path), load_expected_sql("post_volume"), small_dir
    )


def test_stage_fails_on_missing_input(run, tmp_path):
    for stage in ("transform", "load"):
        assert run(stage, "--lake", str(tmp_path), "--date", "2024-03-14") == (1, "")
    assert not list(tmp_path.iterdir())

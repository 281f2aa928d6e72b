"""Tests for raw and curated zone layout, round trips and overwrite behavior on reruns."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from postlake.jobs.transform import run_quarantine
from postlake.runtime import files
from postlake.schemas import DATE, RAW_LINE, RAW_POST, struct
from tests.rows import day, make_df, line, post, raw_post, values


@pytest.fixture
def posts(spark):
    return lambda *rows: make_df(spark, struct(RAW_POST, ds=DATE), rows)


def test_quarantine_splits_valid_and_invalid_lines_without_overwriting(spark, tmp_path):
    payloads = [raw_post("a"), "{made-up damage", "{made-up damage", "", "{}"]
    lines_df = make_df(
        spark,
        RAW_LINE,
        [line(payload, line_id=i) for i, payload in enumerate(payloads)],
    )

    valid_df, quarantined_df = run_quarantine(lines_df, f"{tmp_path}/out")

    assert values(valid_df, "line_id", "record.id") == [(0, "a"), (4, None)]
    assert values(quarantined_df, "line_id", "payload") == [
        (1, payloads[1]),
        (2, payloads[2]),
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run_quarantine(lines_df, f"{tmp_path}/out")

"""Fixture for the sample corpus."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from postlake.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Corpus:
    return Corpus(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))

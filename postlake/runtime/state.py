"""Job state and reports, persisted across runs as small JSON files."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from postlake.runtime import files


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/{version:08}.json"


@dataclass(frozen=True)
class SavedState:
    """A versioned JSON object in ``folder`` that is updated atomically.

    Few file systems can overwrite a file atomically, but all can create one. Each update therefore
    writes a new file with the next version number, and only the latest version is read.
    """

    spark: SparkSession
    folder: str
    number: int
    value: dict[str, Any]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> SavedState:
        """Load the latest state, or an empty state at version 0 if none has been saved."""

        def is_missing(version: int) -> bool:
            return not files.exists(spark, _version_path(folder, version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        value = (
            json.loads(files.read_text(spark, _version_path(folder, latest)))
            if latest
            else {}
        )
        return cls(spark, folder, latest, value)

    def update(self, changes: Mapping[str, Any]) -> None:
        """Save a new version with ``changes`` applied. Fail if a newer version already exists."""
        text = json.dumps({**self.value, **changes}, default=str)
        files.write_text_atomically(
            self.spark, _version_path(self.folder, self.number + 1), text
        )


def save_report(
    spark: SparkSession, folder: str, rows: Iterable[Mapping[str, Any]]
) -> None:
    """Append a few rows with a ``reported_at`` timestamp to the JSON Lines table in ``folder``."""
    audit_fields = {"reported_at": dt.datetime.now(dt.timezone.utc).isoformat()}
    text = "".join(
        json.dumps({**row, **audit_fields}, default=str) + "\n" for row in rows
    )
    files.write_text_atomically(spark, f"{folder}/report-{uuid.uuid4().hex}.json", text)

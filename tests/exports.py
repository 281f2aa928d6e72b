"""Generate a small synthetic export with many ties, duplicates, nulls and hot keys."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from postlake import schemas
from tests.rows import START_SECONDS, make_arrow_table, at_hour, day, request

SCHEMAS = {
    "source_posts": schemas.SOURCE_POST,
    "source_comments": schemas.SOURCE_COMMENT,
    "raw_lines": schemas.RAW_LINE,
    "stored_posts": schemas.STORED_POST,
    "staged_posts": schemas.STAGED_POST,
    "listing_requests": schemas.LISTING_REQUEST,
}

_COMMUNITIES = ["cats", "cats", "cats", "Cats", "007", "_x", "null"]
_AUTHORS = [None, "", " ", "[deleted]", "Ann", *(f"user{i}" for i in range(12))]
_WORDS = [
    "The",
    "cat",
    "dog",
    "news",
    "naïve",
    "x1y",
    "it's",
    "😀",
    '"big"\n',
    "rain",
    "sun_",
]
_URLS = [
    None,
    "",
    "/c/1",
    "HTTP://www.A.example:80/x",
    "https://u@b.example?q",
    "https://",
]
_FLAG_COLUMNS = ["is_video", "over_18", "stickied"]
_EDGE_CASE_PAYLOADS = [
    "",
    " \t",
    "{}",
    "[]",
    "null",
    '{"id": "a", "sco',
    '{"id": 7}',
    '{"score": 1.5}',
]


class EdgeCaseRowGenerator:
    """Generates each table's rows from low-cardinality values so that every kind of tie occurs."""

    def __init__(self, seed: int) -> None:
        self.generator = random.Random(seed)

    def one_of(self, *options: object) -> object:
        return self.generator.choice(options)

    def name(self, prefix: str, cardinality: int) -> str:
        """Return a random ID, skewed so that about a third of the IDs are the same hot key."""
        return f"{prefix}{self.one_of(0, *self.generator.choices(range(cardinality), k=2))}"

    def created(self) -> float:
        return START_SECONDS + self.generator.randrange(-500, 260) * self.one_of(
            60, 3600, 3600.25
        )

    def post(self) -> dict:
        title = " ".join(self.generator.choices(_WORDS, k=self.generator.randrange(7)))
        return {
            "id": self.name("p", 300),
            "title": self.one_of(None, *8 * [title]),
            "author": self.one_of(*_AUTHORS),
            "score": self.one_of(None, -1, 0, 1, 10, 11, 11, 22, 30, 2**31 - 1),
            "upvote_ratio": self.one_of(None, 0.0, 0.57),
            "num_comments": self.one_of(None, -2, -1, 0, 0, 1, 2, 2**31 - 1),
            "created_utc": self.one_of(None, 0.0, float(2**32), *8 * [self.created()]),
            "community": self.one_of(*_COMMUNITIES),
            "url": self.one_of(
                *_URLS, *9 * [f"https://c.example/{self.generator.randrange(900)}"]
            ),
            "selftext": self.one_of(None, "", "true", "é" * 2001),
            **{flag: self.one_of(None, True, False) for flag in _FLAG_COLUMNS},
        }

    def curated(self) -> dict:
        post = self.post()
        return post | {
            "author": post["author"] or "[deleted]",
            "score": max(post["score"] or 0, 0),
            "created_utc": post["created_utc"] or 0.0,
            "selftext": (post["selftext"] or "")[:2000],
            "processed_date": day(1),
            "extracted_at": self.one_of(
                "2024-03-01T00:00:00", "2024-03-01T00:00:00.500000"
            ),
        }

    def comment(self, index: int) -> dict:
        return {
            "id": f"c{index}",
            "post_id": self.one_of("p0", self.name("p", 40)),
            "parent_id": self.one_of(None, None, f"c{index - 1}", self.name("c", 500)),
            "served_order": self.generator.randrange(9),
            "is_stub": self.generator.random() < 0.05,
            "author": self.one_of(*_AUTHORS),
            "body": self.one_of(None, "", "😀" * 1001),
            "score": self.one_of(None, -3, 0, 5),
            "created_utc": self.one_of(None, *5 * [self.created()]),
            "is_submitter": self.one_of(None, True, False),
            "stickied": False,
        }

    def fetched(self, rows: list[dict]) -> list[dict]:
        """Add ``fetched_at`` and duplicate some rows. Rows sharing an ID and fetch time are identical."""
        timestamped = [
            row | {"fetched_at": at_hour(self.generator.randrange(480) / 2)}
            for row in rows
        ]
        deduplicated = list(
            {(row["id"], row["fetched_at"]): row for row in timestamped}.values()
        )
        return deduplicated + self.generator.choices(deduplicated, k=len(rows) // 5)

    def batch_date(self) -> object:
        return day(self.one_of(1, 2, 3, 9, 10, 10, 10))

    def sighting(self) -> dict:
        sort_keys = {
            key: self.one_of(None, -1.0, 0.0, 2.5) for key in ("hot_key", "rising_key")
        }
        return self.post() | sort_keys | {"ds": self.batch_date()}

    def line(self, line_id: int) -> dict:
        fields = self.curated() | self.one_of({}, self.post()) | {"processed_date": [1]}
        sampled_fields = {
            name: value
            for name, value in fields.items()
            if self.generator.random() < 0.95
        }
        payload = self.one_of(
            self.one_of(*_EDGE_CASE_PAYLOADS), *4 * [json.dumps(sampled_fields)]
        )
        partition_values = {
            "community": self.one_of(*_COMMUNITIES),
            "ds": self.batch_date(),
        }
        return {"line_id": line_id, "payload": payload, **partition_values}

    def staged(self) -> dict:
        return (
            self.curated()
            | {"ds": self.batch_date()}
            | self.one_of({"id": None}, *9 * [{}])
        )

    def request(self, request_id: int) -> dict:
        return request(
            request_id,
            self.one_of("cats", "007", "_x", "null", "nowhere"),
            sort_by=self.one_of(None, "hot", "new", "top", "top", "rising", "Top"),
            time_period=self.one_of(None, "hour", "week", "all", "ever"),
            post_limit=self.one_of(None, -1, 0, 3, 2**31 - 1),
        )

    def tables(self) -> dict[str, list[dict]]:
        oversized = {
            "id": "wide",
            "title": "t" * 501,
            "score": 1,
            "created_utc": 1.0,
            "ds": day(2),
        }
        oversized_sighting = (
            self.sighting() | oversized | {"community": "cats", "hot_key": 9.0}
        )
        return {
            "source_posts": self.fetched(
                [oversized_sighting, *(self.sighting() for _ in range(900))]
            ),
            "source_comments": self.fetched(
                [self.comment(i % 500) for i in range(650)]
            ),
            "raw_lines": [self.line(i) for i in range(400)],
            "stored_posts": [self.curated() | {"id": f"p{i}"} for i in range(200)],
            "staged_posts": [
                self.staged() | oversized,
                *(self.staged() for _ in range(200)),
            ],
            "listing_requests": [self.request(i) for i in range(60)],
        }


def write_export(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every export table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

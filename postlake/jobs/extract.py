"""Extract job: ingest source posts into the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlake.operators.listings import (
    DAILY_LIMIT,
    daily_hot_listing,
    fetch_posts,
    filter_requested_communities,
)
from postlake.runtime.scratch import materialize
from postlake.sources.raw_zone import RawZone


def run_extract(
    sightings: DataFrame, requests: DataFrame, zone: RawZone, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Land each requested community's hot listing for every batch date in ``sightings``.

    Communities are skipped on days with no posts, and a rerun overwrites only the partitions it
    writes. Returns a manifest with the ``community``, ``ds``, ``path`` and ``record_count`` of each
    partition written.
    """
    requested = filter_requested_communities(sightings, requests)
    listings = materialize(daily_hot_listing(requested, limit))
    zone.land(fetch_posts(requested, listings, "ds"))
    return zone.manifest(listings.rows)

"""Assemble web archive records into captures: one nested row per HTTP transaction.

Records of one transaction are linked by ``WARC-Concurrent-To``. Crawlers differ in link direction,
and may link metadata to the request instead of the response, so links are followed transitively
in both directions. The records may appear in any order and in different files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlake.llm.columns import with_lookup
from postlake.operators.joins import lookup_join, union_all
from postlake.runtime.scratch import materialize

# Captures with more companion (request and metadata) records than this are split across rows.
MAX_COMPANIONS = 1_000


def _is_type(*record_types: str) -> Column:
    return F.col("record_type").isin(*record_types)


def _resolve_capture_ids(records: DataFrame, companions: int) -> DataFrame:
    """Map each companion's ``record_id`` to the ``capture_id`` of its nearest response.

    Runs a breadth-first search from the responses, breaking ties by smallest id, until all
    reachable companions are assigned. This takes one iteration for most crawlers, two for the rest.
    """
    links = records.select("record_id", F.explode("concurrent_to").alias("other"))
    edges = links.union(links.select("other", "record_id"))
    responses = (
        records.filter(_is_type("response", "revisit")).select("record_id").distinct()
    )
    reached = materialize(responses.withColumn("capture_id", F.col("record_id")))
    assignments = [reached.rows.limit(0)]
    while companions and reached.count:
        edges = lookup_join(
            edges, reached.rows, ["record_id"], "left_anti", lookup_rows=reached.count
        )
        frontier = reached.rows.withColumnRenamed("record_id", "other")
        candidates = lookup_join(edges, frontier, ["other"], lookup_rows=reached.count)
        nearest = candidates.groupBy("record_id").agg(
            F.min("capture_id").alias("capture_id")
        )
        reached = materialize(nearest.join(records, "record_id", "left_semi"))
        assignments.append(reached.rows)
        companions -= reached.count
    return union_all(assignments)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture.

    The output columns are ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.
    ``response`` is the response or revisit record with all its columns, and its id is used as the
    ``capture_id``. ``requests`` and ``metadata`` are arrays of records sorted by id. ``part`` is 0,
    except in the additional rows of a capture with over :data:`MAX_COMPANIONS` such records.

    A request or metadata record with no path to a response becomes its own capture, with a null
    response. Records are deduplicated by id. Records of other types, with errors or without an id
    are dropped. Payloads are shuffled once; drop the column first if it is not needed.
    """
    is_valid = F.col("error").isNull() & F.col("record_id").isNotNull()
    is_companion = _is_type("request", "metadata")
    valid_records = materialize(
        records.filter(is_valid & (is_companion | _is_type("response", "revisit"))),
        companions=F.count_if(is_companion),
    )
    nested = valid_records.rows.select(
        "record_id", "record_type", F.struct("*").alias("record")
    )

    id_map = _resolve_capture_ids(
        valid_records.rows, valid_records.measures["companions"]
    )
    sizes = id_map.groupBy("capture_id").agg(
        F.ceil(F.count("*") / MAX_COMPANIONS).alias("parts")
    )
    oversized = materialize(sizes.filter("parts > 1"))
    keyed = (
        nested.filter(is_companion)
        .dropDuplicates(["record_id"])
        .join(id_map, "record_id", "left")
    )
    keyed = keyed.withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    keyed = lookup_join(
        keyed, oversized.rows, ["capture_id"], "left", lookup_rows=oversized.count
    )
    part = (
        F.pmod(F.xxhash64("record_id"), F.coalesce("parts", F.lit(1)))
        .cast("int")
        .alias("part")
    )

    def collect_records(record_type: str) -> Column:
        entries = F.collect_list(
            F.when(_is_type(record_type), F.struct("record_id", "record"))
        )
        sorted_entries = F.array_sort(
            entries, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )
        return sorted_entries["record"]

    companions = keyed.groupBy("capture_id", part).agg(
        collect_records("request").alias("requests"),
        collect_records("metadata").alias("metadata"),
    )
    join_keys = ["capture_id", "part"]
    responses = nested.filter(~is_companion).selectExpr("record_id", "0", "record")
    responses = responses.toDF(*join_keys, "response")
    captures = responses.dropDuplicates(join_keys).join(companions, join_keys, "full")
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture that a revisit refers to.

    The column is null for non-revisit rows and for revisits whose original is not in ``captures``.
    The original's payload is dropped, but its size and digest are kept.
    """
    rows = materialize(captures).rows
    refers_to = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    referenced_ids = rows.select(refers_to.alias("capture_id")).dropna().distinct()
    original = F.struct(
        F.col("response").dropFields("payload").alias("response"), "metadata"
    )
    candidates = rows.filter(F.col("response").isNotNull()).select(
        "capture_id", original.alias("original")
    )
    size_expr = F.sum(F.ceil(F.length(F.to_json("original")) / 100))
    originals = materialize(
        candidates.join(referenced_ids, "capture_id", "left_semi"), size=size_expr
    )

    # Give non-revisit rows a per-capture key that matches nothing, to avoid skew from null keys.
    join_key = F.coalesce(refers_to, F.concat(F.lit("none:"), "capture_id"))
    size = originals.measures["size"] or 0
    return with_lookup(
        rows, join_key, originals.rows, size, lambda matched: {"original": matched}
    )


def field_value(records: Column, name: str) -> Column:
    """Return the first value of the named field across an array of records, or null."""
    matching = F.filter(
        F.flatten(records["fields"]), lambda field: field["name"] == name
    )
    return F.get(matching["value"], 0)

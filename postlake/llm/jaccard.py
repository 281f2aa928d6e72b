"""Jaccard similarity self-join on word shingles, and clustering of near duplicates into classes.

1. Documents with identical words are counted and collapsed to one *original*, the smallest id.
2. Texts whose signatures match in a whole LSH band share a *bucket*. Large buckets are split into
   *blocks*, and each pair of blocks is a *tile* that any task can process, so no bucket is capped.
3. Within each tile, candidates are pruned by signature (:mod:`postlake.llm.minhash`). A pair is
   assigned to its first matching band, so exactly one tile evaluates it.
4. Text is joined in only for documents that still have a candidate. The tile then verifies the
   remaining pairs on their full shingle sets.

Candidate pairs are never shuffled. When clustering, neither are the links (verified pairs): a tile
emits each document's link count and one document it is connected to.

Null texts and texts without words match nothing. Rows with a null ``doc_id`` are ignored. Rows that
share an id are treated as one document; if their texts differ, the smallest text hash is used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postlake.llm.columns import unique_column_name, exclude_keys
from postlake.llm.minhash import SKETCH_SCHEMA, SimilarityConfig
from postlake.llm.texts import map_texts, valid_utf8_text
from postlake.llm.tiles import (
    TILE_COLUMNS,
    Batches,
    as_pairs,
    as_summaries,
    with_candidates,
)
from postlake.operators.components import connected_components
from postlake.operators.joins import lookup_join
from postlake.runtime.scratch import Snapshot, materialize
from postlake.runtime.session import shuffle_partitions

# Target block sizes when splitting a bucket. They bound each tile's runtime and memory use.
BLOCK_DOCUMENTS = 256
BLOCK_WORDS = 300_000


def _required_block_count(condition: Column) -> Column:
    """Return the number of blocks needed for a bucket's rows that satisfy ``condition``."""
    word_count = F.sum(F.when(condition, F.col("words")))
    return F.ceil(
        F.greatest(F.count_if(condition) / BLOCK_DOCUMENTS, word_count / BLOCK_WORDS)
    )


def _find_candidate_buckets(members: DataFrame) -> Snapshot:
    """Return buckets that have a pair to compare, with their ``open`` and ``closed`` block counts.

    Closed blocks hold the ``settled`` members, which do not need to be compared with each other.
    """
    settled = F.col("settled")
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        _required_block_count(~settled).alias("open"),
        _required_block_count(settled).alias("closed"),
    )
    candidate_buckets = bucket_sizes.filter("size > 1 AND open > 0").drop("size")
    return materialize(candidate_buckets, divided=F.count_if(F.col("open") > 1))


def _assign_tiles(
    members: DataFrame, buckets: Snapshot, across_blocks: bool = True
) -> DataFrame:
    """Return one row per member and tile; only same-block tiles if ``across_blocks`` is false."""
    row_hash = F.xxhash64("doc_id", "bucket")
    settled = F.col("settled")
    open_blocks = F.col("open")
    block = F.when(settled, open_blocks + F.pmod(row_hash, "closed")).otherwise(
        F.pmod(row_hash, "open")
    )
    tile_count = F.when(settled, open_blocks).otherwise(open_blocks + F.col("closed"))
    other_block = (
        F.explode(F.sequence(F.lit(0), tile_count - 1))
        if across_blocks
        else F.col("block")
    )
    return (
        lookup_join(members, buckets.rows, ["bucket"], lookup_rows=buckets.count)
        .withColumn("block", block)
        .withColumn("other", other_block)
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select("doc_id", "band", "block", *TILE_COLUMNS)
    )


def _class_id() -> Column:
    """Return ``class_id``, falling back to ``doc_id`` for unclustered documents."""
    return F.coalesce("class_id", "doc_id").alias("class_id")


def _assign_component_ids(edges: DataFrame) -> Snapshot:
    """Map each ``doc_id`` in ``edges`` to ``class_id``, its connected component's smallest id."""
    nodes = materialize(connected_components(edges).toDF("doc_id", "label"))
    class_ids = nodes.rows.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    labelled_nodes = lookup_join(
        nodes.rows, class_ids, ["label"], lookup_rows=nodes.count
    )
    return materialize(labelled_nodes.select("doc_id", "class_id"))


class JaccardJoin:
    """A similarity self-join of a corpus. The constructor scans every text once to sketch it."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ) -> None:
        self._similarity = similarity
        self._docs = docs.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
        )
        self._sketches = self._sketch()
        first = F.min(F.struct("doc_id", "text_hash", "words", "signature")).alias(
            "first"
        )
        by_digest = self._sketches.filter("words > 0").groupBy("digest")
        originals = by_digest.agg(first, F.count("*").alias("copies"))
        self._originals = materialize(
            originals.select("digest", "copies", "first.*")
        ).rows

    def pairs(self) -> DataFrame:
        """Return each pair of similar originals once: ``left_id`` < ``right_id``, ``similarity``."""
        tiles = _assign_tiles(self._members(), _find_candidate_buckets(self._members()))
        return self._compare(
            tiles, as_pairs, "left_id long, right_id long, similarity double"
        )

    def originals(self) -> DataFrame:
        """Map each ``doc_id`` to the ``original_id`` that represents it in :meth:`pairs`."""
        duplicated = self._originals.filter("copies > 1").selectExpr(
            "digest", "doc_id AS first"
        )
        original_id = F.coalesce("first", "doc_id").alias("original_id")
        return self._by_document(duplicated).select("doc_id", original_id)

    def classes_and_links(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` and ``n_links``.

        ``class_id`` is the smallest id in the document's connected component. ``n_links`` is the
        number of other documents similar to it, including exact duplicates.
        """
        summaries = self._summarize(
            _assign_tiles(self._members(), _find_candidate_buckets(self._members()))
        )
        links = summaries.groupBy(F.col("src").alias("doc_id")).agg(
            F.sum("links").alias("links")
        )
        linked = _assign_component_ids(summaries).rows.join(links, "doc_id")
        n_links = (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links")
        digest_classes = self._originals.join(linked, "doc_id", "left").select(
            "digest", _class_id(), n_links
        )
        return self._by_document(digest_classes.filter("n_links > 0")).select(
            "doc_id", _class_id(), F.zeroifnull("n_links").alias("n_links")
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id`` and ``class_id``, skipping pairs already known to be connected.

        The classes match :meth:`classes_and_links`. The first pass only compares within blocks.
        Each band partitions documents differently, so this connects a large near-duplicate cluster
        at linear cost. The largest class in each split bucket is then marked ``settled``, and the
        second pass only compares pairs with at least one member outside that class.
        """
        buckets = _find_candidate_buckets(self._members())
        components = _assign_component_ids(
            self._summarize(
                _assign_tiles(self._members(), buckets, across_blocks=False)
            )
        )
        if buckets.measures["divided"]:
            members = self._settle(buckets, components)
            extra_edges = self._summarize(
                _assign_tiles(members, _find_candidate_buckets(members))
            )
            components = _assign_component_ids(
                extra_edges.select("src", "dst").union(components.rows)
            )
        labelled = self._originals.join(components.rows, "doc_id", "left")
        duplicated = labelled.filter("copies > 1 OR class_id IS NOT NULL").select(
            "digest", _class_id()
        )
        return self._by_document(duplicated).select("doc_id", _class_id())

    def has_repeated_ids(self) -> bool:
        """Return whether any two rows have the same ``doc_id``."""
        return not self._sketches.filter("rows > 1").isEmpty()

    def _sketch(self) -> DataFrame:
        """Return one row per id, with its sketch and its input row count as ``rows``."""
        sketch = map_texts(
            self._docs.sparkSession, self._similarity.sketch, SKETCH_SCHEMA
        )
        sketched = self._docs.select("doc_id", "text_hash", sketch.alias("sketch"))
        first = F.min(F.struct("text_hash", "sketch")).alias("first")
        deduped = sketched.groupBy("doc_id").agg(first, F.count("*").alias("rows"))
        return materialize(
            deduped.select("doc_id", "rows", "first.text_hash", "first.sketch.*")
        ).rows

    def _members(self) -> DataFrame:
        """Return each original's LSH ``bucket`` for every ``band``."""
        band_bytes = 2 * self._similarity.band_values
        buckets = [
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(self._similarity.bands)
        ]
        band_buckets = F.posexplode(F.array(*buckets)).alias("band", "bucket")
        return self._originals.select(
            "doc_id", "words", F.lit(False).alias("settled"), band_buckets
        )

    def _settle(self, buckets: Snapshot, classes: Snapshot) -> DataFrame:
        """Return the members of split buckets, marking each bucket's largest class ``settled``."""
        split_buckets = buckets.rows.filter("open > 1")
        count = buckets.measures["divided"]
        members = lookup_join(
            self._members(), split_buckets, ["bucket"], "left_semi", lookup_rows=count
        )
        members = lookup_join(
            members, classes.rows, ["doc_id"], "left", lookup_rows=classes.count
        )
        members = materialize(members.withColumn("class_id", _class_id())).rows
        class_sizes = members.groupBy("bucket", "class_id").count().groupBy("bucket")
        largest = class_sizes.agg(
            F.max(F.struct("count", "class_id"))["class_id"].alias("largest")
        )
        members = lookup_join(members, largest, ["bucket"], lookup_rows=count)
        return members.withColumn("settled", F.col("class_id") == F.col("largest"))

    def _by_tile(
        self, rows: DataFrame, tile_fn: Callable[..., Batches], schema: StructType | str
    ) -> DataFrame:
        partitioned = rows.repartition(
            shuffle_partitions(rows.sparkSession), *TILE_COLUMNS
        )
        ordered = partitioned.sortWithinPartitions(*TILE_COLUMNS, "block", "doc_id")
        return ordered.mapInArrow(partial(tile_fn, similarity=self._similarity), schema)

    def _compare(
        self, tiles: DataFrame, verify_fn: Callable[..., Batches], schema: str
    ) -> DataFrame:
        """Prune pairs by signature, join in the remaining texts and verify with ``verify_fn``."""
        signatures = tiles.join(self._originals.drop("digest"), "doc_id")
        join_keys = ["doc_id", "text_hash"]
        candidates = materialize(
            self._by_tile(signatures, with_candidates, signatures.schema)
        )
        texts = lookup_join(
            self._docs,
            candidates.rows,
            join_keys,
            "left_semi",
            lookup_rows=candidates.count,
        )
        texts = texts.select(*join_keys, valid_utf8_text()).dropDuplicates(join_keys)
        return self._by_tile(candidates.rows.join(texts, join_keys), verify_fn, schema)

    def _summarize(self, tiles: DataFrame) -> DataFrame:
        """Return, per tile, each linked document ``src``, a connected ``dst`` and a link count."""
        summaries = self._compare(tiles, as_summaries, "src long, dst long, links long")
        return materialize(summaries).rows

    def _by_document(self, by_digest: DataFrame) -> DataFrame:
        documents = self._sketches.select("doc_id", "digest")
        lookup = materialize(by_digest)
        return lookup_join(
            documents, lookup.rows, ["digest"], "left", lookup_rows=lookup.count
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate class, by smallest id. Rows with a null id are all kept."""
    join = JaccardJoin(docs, similarity)
    duplicate_ids = materialize(
        join.classes().filter("class_id != doc_id").select("doc_id")
    )
    deduped = exclude_keys(
        docs, F.col("doc_id").cast("long"), duplicate_ids.rows, duplicate_ids.count
    )
    if not join.has_repeated_ids():
        return deduped
    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64("text"), F.to_json(F.struct("*"))
    )
    ranked = deduped.filter(F.col("doc_id").isNotNull()).withColumn(
        rank_col, F.row_number().over(window)
    )
    return (
        ranked.filter(F.col(rank_col) == 1)
        .drop(rank_col)
        .union(deduped.filter(F.col("doc_id").isNull()))
    )

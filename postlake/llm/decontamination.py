"""Detect benchmark contamination by approximate string matching (Rasmussen, Stoye and Myers, 2006).

Texts are normalized by lowercasing and collapsing each run of punctuation and whitespace to one
space. A *passage* is a fixed-length window starting at any character of a benchmark item. A
document *leaks* the item if it contains any of its passages within a maximum edit distance.

By the q-gram lemma, a passage of ``m`` characters that matches with ``k`` edits keeps at least
``m + 1 - (k + 1) * q`` of its q-grams intact, all within ``k + 1`` adjacent diagonals. The filter
therefore counts shared q-grams in overlapping diagonal bands, using a sliding window of ``m``
characters along each band. Only passages that reach the threshold are verified by banded
alignment. The filter has no false negatives, and the alignment removes all false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import (
    RollingHash,
    sizes_to_offsets,
    expand_ranges,
    iter_chunk_slices,
)
from postlake.llm.columns import text_digest, with_lookup, exclude_keys
from postlake.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    to_list_array,
    map_texts,
    to_struct_array,
)
from postlake.operators.joins import fan_out_join, union_all
from postlake.runtime.scratch import Snapshot, materialize

# Maximum amount of text indexed per block, in passage lengths. Keeps each broadcast index under
# 100 MB.
BLOCK_PASSAGES = 20_000

# Items with more passages are split into overlapping sections so that none exceeds a block.
_PASSAGES_PER_SECTION = 1 << 10

_HITS_AT_ONCE = 1 << 20
_PASSAGES_PER_BATCH = 1 << 14
_MAX_SLOT_BITS = 23
_OCCURRENCES_SCHEMA = (
    "array<struct<passage_id: long, start: int, end: int, edits: int>>"
)


class _NormalizedTexts:
    """Texts as lowercase words, each followed by one space, with original character offsets."""

    def __init__(self, texts: TextBatch) -> None:
        in_word = (texts.classes & ALPHANUMERIC) > 0
        self.origins = np.flatnonzero(in_word | np.roll(in_word, 1))
        self.codes = np.where(in_word, texts.codes, np.uint32(ord(" "))).take(
            self.origins
        )
        self.bounds = np.searchsorted(self.origins, texts.bounds)

    def strings(self) -> list[str]:
        joined = self.codes.tobytes().decode("utf-32-le")
        return [
            joined[start:end].rstrip()
            for start, end in zip(self.bounds, self.bounds[1:])
        ]


@dataclass(frozen=True)
class LeakRule:
    """Leak criteria: a match of ``passage_chars`` with at most ``edit_rate`` edits per character.

    A passage may start anywhere in an item, and a shorter item is a single passage. Items under
    ``min_chars`` are skipped because such short strings also occur in clean documents. The edit
    budget is capped at what the q-gram lemma can filter with q-grams of ``gram_chars``: just under
    one edit per q-gram.
    """

    passage_chars: int = 96
    edit_rate: float = 0.1
    gram_chars: int = 8
    min_chars: int = 24

    def __post_init__(self) -> None:
        if not self.gram_chars <= self.min_chars <= self.passage_chars:
            raise ValueError("need gram_chars <= min_chars <= passage_chars")
        if not 0 <= self.edit_rate * self.gram_chars < 1:
            raise ValueError("so many edits leave no q-gram intact: lower gram_chars")

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length."""
        max_edits = np.floor(lengths * self.edit_rate + 1e-9).astype(np.int64)
        return np.minimum(max_edits, lengths // self.gram_chars - 1)

    def passages(self, items: TextBatch, joined: int = 1) -> pa.ListArray:
        """Split items into passages, merging every ``joined`` consecutive ones into a section."""

        def split_item(item: str) -> list[str]:
            starts = range(0, max(0, len(item) - self.passage_chars) + 1, joined)
            return [
                item[start : start + self.passage_chars + joined - 1]
                for start in starts
            ]

        strings = _NormalizedTexts(items).strings()
        passages = [
            split_item(item) if len(item) >= self.min_chars else [] for item in strings
        ]
        return pa.array(passages, pa.list_(pa.string()))


def _extents(matches: np.ndarray) -> np.ndarray:
    """Merge (text, section, start, end, edits) rows into one span per text and section."""
    matches = matches[np.lexsort((matches[:, 1], matches[:, 0]))]
    group_starts = np.flatnonzero(
        np.diff(matches[:, :2], axis=0, prepend=-1).any(axis=1)
    )
    merged = np.minimum.reduceat(matches, group_starts)
    merged[:, 3] = np.maximum.reduceat(matches[:, 3], group_starts)
    return merged


class PassageIndex:
    """A q-gram hash index over a block of sections, used to search texts for their passages.

    Hash collisions inflate the hit counts, which costs time but never causes a missed match.
    """

    def __init__(
        self, ids: Sequence[int], sections: Sequence[str], rule: LeakRule
    ) -> None:
        self._ids = np.array(ids)
        self._gram = rule.gram_chars
        self._width = rule.passage_chars
        self._codes = np.frombuffer("".join(sections).encode("utf-32-le"), np.uint32)
        char_counts = np.array([len(section) for section in sections])
        self._bounds = sizes_to_offsets(char_counts)
        self._longest = int(char_counts.max())
        self._lengths = np.minimum(char_counts, self._width)
        self._passages = char_counts - self._lengths + 1
        self._budgets = rule.budget(self._lengths)
        self._needed = self._lengths + 1 - (self._budgets + 1) * self._gram
        self._stride = int(self._budgets.max()) + 1

        section, offset = expand_ranges(
            np.zeros_like(char_counts), char_counts - self._gram + 1
        )
        self._bits = min(_MAX_SLOT_BITS, len(section).bit_length() + 4)
        slots = RollingHash(self._codes).sliding(self._gram, self._bits)
        slots = slots[self._bounds[section] + offset]
        order = np.argsort(slots, kind="stable")
        self._section = section[order].astype(np.int32)
        self._offset = offset[order].astype(np.int32)
        slot_sizes = np.bincount(slots, minlength=1 << self._bits)
        self._used = slot_sizes > 0
        self._slot_bounds = sizes_to_offsets(slot_sizes).astype(np.int32)

    def _candidates(self, texts: _NormalizedTexts) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text, section, offset and band of passages that pass the q-gram filter.

        Diagonals are binned into cells one wider than the edit budget. A band spans two cells, so
        all hits of a match fall within some band. Each band is identified by its first diagonal.
        Text positions are shifted so that no two texts share a band.
        """
        slots = RollingHash(texts.codes).sliding(self._gram, self._bits)
        positions = np.flatnonzero(self._used.take(slots))
        slots = slots[positions]
        slot_starts = self._slot_bounds[slots]
        slot_sizes = self._slot_bounds[slots + 1] - slot_starts
        gap = self._longest + 4 * self._stride
        overlap = self._width + self._stride
        shifts = gap * np.arange(1, len(texts.bounds))
        positions += np.repeat(
            shifts, np.diff(np.searchsorted(positions, texts.bounds))
        )
        cells_per_section = (len(texts.codes) + gap * len(texts.bounds)) // self._stride
        min_diagonals = texts.bounds[:-1] + shifts - self._longest - self._stride

        for chunk in iter_chunk_slices(slot_sizes, _HITS_AT_ONCE):
            chunk = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + overlap),
            )
            hits, entries = expand_ranges(slot_starts[chunk], slot_sizes[chunk])
            hit_offsets = self._offset[entries]
            hit_cells = (positions[chunk][hits] - hit_offsets) // self._stride
            hit_cells += self._section[entries].astype(np.int64) * cells_per_section
            bands, counts = np.unique(hit_cells, return_counts=True)
            counts[:-1] += np.where(np.diff(bands) == 1, counts[1:], 0)
            bands = bands[counts >= self._needed[bands // cells_per_section]]
            sections, cells = np.divmod(bands, cells_per_section)
            rows = np.searchsorted(min_diagonals, cells * self._stride, "right") - 1
            diagonals = cells * self._stride - shifts[rows]
            hit_keys = np.sort(hit_cells * self._longest + hit_offsets)
            for band_idx, offsets in self._slide(hit_keys, bands, sections):
                yield rows[band_idx], sections[band_idx], offsets, diagonals[band_idx]

    def _slide(
        self, hit_keys: np.ndarray, bands: np.ndarray, sections: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the band indices and offsets at which a single passage reaches the hit threshold.

        ``hit_keys`` encodes each hit as ``cell * max section length + offset``, sorted ascending.
        """
        passage_counts = self._passages[sections]
        for chunk in iter_chunk_slices(passage_counts, _PASSAGES_PER_BATCH):
            band_idx, offsets = expand_ranges(
                np.zeros_like(passage_counts[chunk]), passage_counts[chunk]
            )
            band_idx += chunk.start
            start_keys = (
                bands[band_idx] + np.arange(2)[:, None]
            ) * self._longest + offsets
            end_keys = start_keys + self._lengths[sections[band_idx]] - self._gram + 1
            counts = np.searchsorted(hit_keys, end_keys) - np.searchsorted(
                hit_keys, start_keys
            )
            meets_threshold = counts.sum(axis=0) >= self._needed[sections[band_idx]]
            if meets_threshold.any():
                yield band_idx[meets_threshold], offsets[meets_threshold]

    def _align(
        self,
        texts: _NormalizedTexts,
        rows: np.ndarray,
        sections: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> np.ndarray:
        """Return (text, section, start, end, edits) rows for candidates within the edit budget.

        Computes the semi-global edit distance (free start and end in the text), vectorized over all
        bands, each padded by one cell on either side. Costs are encoded as
        ``edits * width + start_diagonal``, with the diagonal relative to the padded band.
        Insertions are applied in runs of 1, 2, 4 and so on, which cover any length within budget.
        Costs never decrease, so passages are processed in chunks and pruned once over budget.
        """
        width = 4 * self._stride
        edit_cost = np.min_scalar_type((self._width + self._stride + 1) * width).type(
            width
        )
        insertion_runs = [
            1 << power for power in range((self._stride - 1).bit_length())
        ]
        band_starts, chunk_size = diagonals + offsets - self._stride, 2 * self._stride

        costs = np.repeat(
            np.arange(width, dtype=edit_cost.dtype)[:, None], len(rows), axis=1
        )
        for chunk_start in range(0, self._width, chunk_size):
            text_pos = (
                band_starts
                + np.arange(chunk_start, chunk_start + chunk_size + width)[:, None]
            )
            text_codes = texts.codes.take(text_pos, mode="clip")
            text_codes *= (texts.bounds[rows] <= text_pos) & (
                text_pos <= texts.bounds[rows + 1] - 2
            )
            passage_pos = np.arange(
                chunk_start, min(chunk_start + chunk_size, self._width)
            )[:, None]
            passage_codes = self._codes.take(
                self._bounds[sections] + offsets + passage_pos, mode="clip"
            )
            for i, is_finished in enumerate(self._lengths[sections] <= passage_pos):
                new_costs = costs + edit_cost * (
                    text_codes[i : i + width] != passage_codes[i]
                )
                np.minimum(new_costs[:-1], costs[1:] + edit_cost, out=new_costs[:-1])
                for run in insertion_runs:
                    np.minimum(
                        new_costs[run:],
                        new_costs[:-run] + run * width,
                        out=new_costs[run:],
                    )
                costs = (
                    np.where(is_finished, costs, new_costs)
                    if is_finished.any()
                    else new_costs
                )
            within_budget = costs.min(axis=0) // width <= self._budgets[sections]
            costs, rows, sections, offsets, band_starts = (
                arr.compress(within_budget, axis=-1)
                for arr in (costs, rows, sections, offsets, band_starts)
            )
            if not within_budget.any():
                break

        min_pos = texts.bounds[rows]
        max_pos = texts.bounds[rows + 1] - 2
        edits, start_diagonal = np.divmod(costs.min(axis=0).astype(np.int64), width)
        end_offset = costs.argmin(axis=0) + self._lengths[sections] - 1
        start = texts.origins[np.clip(band_starts + start_diagonal, min_pos, max_pos)]
        end = texts.origins[np.clip(band_starts + end_offset, min_pos, max_pos)] + 1
        return np.stack([rows, sections, start, end, edits], axis=1)

    def search(self, texts: TextBatch) -> pa.ListArray:
        """Return each text's matched span per section, as offsets into the original text."""
        normalized = _NormalizedTexts(texts)
        matches = [
            _extents(self._align(normalized, *batch))
            for batch in self._candidates(normalized)
        ]
        matches = _extents(np.concatenate([np.empty((0, 5), np.int64), *matches]))
        rows, sections, starts, ends, edits = matches.T
        occurrences = to_struct_array(
            passage_id=self._ids[sections],
            start=(starts - texts.bounds[rows]).astype(np.int32),
            end=(ends - texts.bounds[rows]).astype(np.int32),
            edits=edits.astype(np.int32),
        )
        return to_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)), occurrences
        )


def _search_passages(
    docs: DataFrame, passages: DataFrame, rule: LeakRule
) -> Iterator[DataFrame]:
    """Yield passage matches, scanning the documents once per block of sections."""
    relative_length = F.ceil(F.length("passage") / rule.passage_chars)
    count, total_size = passages.agg(F.count("*"), F.sum(relative_length)).first()
    if count > 1 and total_size > BLOCK_PASSAGES:
        # Ids are hashes, so equal-width ranges are balanced. The min and max ids always fall in
        # different ranges, so the recursion terminates.
        min_id, max_id = passages.agg(F.min("passage_id"), F.max("passage_id")).first()
        step = (max_id - min_id) // math.ceil(1.1 * total_size / BLOCK_PASSAGES) + 1
        for start in range(min_id, max_id + 1, step):
            in_block = F.col("passage_id").between(start, min(max_id, start + step - 1))
            yield from _search_passages(docs, passages.filter(in_block), rule)
    elif count:
        spark = docs.sparkSession
        block = passages.toArrow().to_pydict()
        index = spark.sparkContext.broadcast(
            PassageIndex(block["passage_id"], block["passage"], rule)
        )
        matches = map_texts(
            spark, lambda texts: index.value.search(texts), _OCCURRENCES_SCHEMA
        )
        yield materialize(docs.select("key", F.inline(matches))).rows
        index.unpersist()


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> Snapshot:
    """Return one row per distinct text (its digest, ``key``) and leaked benchmark item."""
    split_sections = partial(rule.passages, joined=_PASSAGES_PER_SECTION)
    sections = map_texts(docs.sparkSession, split_sections, "array<string>")
    exploded = benchmark.select(
        "item_id", F.explode(sections).alias("passage")
    ).distinct()
    items = materialize(exploded.withColumn("passage_id", F.xxhash64("passage")))

    keyed_docs = docs.select(text_digest().alias("key"), "text")
    empty_df = keyed_docs.limit(0).select(
        "key", F.inline(F.array().cast(_OCCURRENCES_SCHEMA))
    )
    passages = items.rows.select("passage_id", "passage").distinct()
    matches = union_all(
        [empty_df, *_search_passages(keyed_docs, passages, rule)]
    ).distinct()
    item_matches = fan_out_join(
        matches, items.rows.drop("passage"), ["passage_id"], items.count
    )
    aggs = (
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )
    return materialize(item_matches.groupBy("key", "item_id").agg(*aggs))


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``, the ``benchmark`` (item_id, text) items in each text.

    Each leak has an ``item_id``, the character offsets ``start`` (0-based) and ``end`` (exclusive)
    spanning the item's matched passages, and ``edits``, the minimum edit distance among them.

    The full text is searched. Null or empty texts, or an empty benchmark, produce no leaks. Results
    depend only on the text, so duplicate texts, duplicate rows and rows without an id are treated
    alike. Benchmarks of any size are searched in blocks of :data:`BLOCK_PASSAGES`.
    """
    leaks = _find_leaks(docs, benchmark, rule)
    leak = F.struct("item_id", "start", "end", "edits")
    leaks_by_text = leaks.rows.groupBy("key").agg(F.sort_array(F.collect_list(leak)))
    return with_lookup(
        docs,
        text_digest(),
        leaks_by_text,
        leaks.count,
        lambda matches: {
            "contaminated": matches.isNotNull(),
            "leaks": F.coalesce(matches, F.array()),
        },
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the documents that :func:`mark_leaks` would flag as contaminated."""
    leaks = _find_leaks(docs, benchmark, rule)
    return exclude_keys(docs, text_digest(), leaks.rows.select("key"), leaks.count)

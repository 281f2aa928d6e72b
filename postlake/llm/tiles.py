"""Per-partition pruning and verification of candidate pairs for the Jaccard similarity join.

A tile contains the rows of blocks ``low`` and ``high`` of one ``bucket``, and represents all pairs
with one row from each block. Input rows must be sorted by tile and then by ``block``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import expand_ranges, iter_chunk_slices
from postlake.llm.minhash import ShingleSets, SimilarityConfig

TILE_COLUMNS = ["bucket", "low", "high"]

_PAIRS_PER_BATCH = 1 << 15
_WORDS_PER_BATCH = 100_000

Batches = Iterator[pa.RecordBatch]


def _run_bounds(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``columns``, plus the final end."""
    key_changed = np.any(
        [np.diff(table[column].to_numpy()) != 0 for column in columns], axis=0
    )
    return np.flatnonzero(np.concatenate(([True], key_changed, [True])))


def _run_ends(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Return the exclusive end offset of each row's run."""
    bounds = _run_bounds(table, columns)
    return np.repeat(bounds[1:], np.diff(bounds))


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of one large tile or many small ones."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        )
        starts = _run_bounds(table, TILE_COLUMNS)[:-1]
        word_counts = np.add.reduceat(table["words"].to_numpy(), starts)
        for tile_slice in iter_chunk_slices(word_counts[:-1], _WORDS_PER_BATCH):
            yield table[starts[tile_slice.start] : starts[tile_slice.stop]]
        pending = table[starts[-1] :]
    if pending:
        yield pending


def _candidates(table: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return the left and right row indices of the candidate pairs that pass pruning.

    To avoid duplicates across tiles, a pair is emitted only for its first matching LSH band.
    """
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16)
    signatures = signatures.reshape(len(table), similarity.hashes)
    banded = np.ascontiguousarray(
        signatures[:, : similarity.bands * similarity.band_values]
    )
    _, keys = np.unique(
        banded.view(f"V{2 * similarity.band_values}"), return_inverse=True
    )
    keys = keys.reshape(len(table), -1).astype(np.int32)
    row_bands = table["band"].to_numpy()

    within_block = table["low"].to_numpy() == table["high"].to_numpy()
    right_starts = np.where(
        within_block,
        np.arange(len(table)) + 1,
        _run_ends(table, [*TILE_COLUMNS, "block"]),
    )
    pair_counts = _run_ends(table, TILE_COLUMNS) - right_starts
    candidate_pairs = []
    for row_slice in iter_chunk_slices(pair_counts, _PAIRS_PER_BATCH):
        left, right = expand_ranges(right_starts[row_slice], pair_counts[row_slice])
        left += row_slice.start
        is_first_match = (keys[left] == keys[right]).argmax(axis=1) == row_bands[left]
        candidate_pairs.append(
            similarity.prune(signatures, left[is_first_match], right[is_first_match])
        )
    return np.concatenate(candidate_pairs, axis=1)


def with_candidates(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield the rows that appear in at least one candidate pair after pruning."""
    for table in _rebatch_by_tile(batches):
        pair_counts = np.bincount(
            _candidates(table, similarity).reshape(-1), minlength=len(table)
        )
        yield from table.filter(pair_counts > 0).to_batches()


def _verify_candidate_pairs(
    batches: Batches, similarity: SimilarityConfig
) -> Iterator[tuple]:
    """Yield (table, left indices, right indices, similarities) for pairs meeting the threshold."""
    for table in _rebatch_by_tile(batches):
        left, right = _candidates(table, similarity)
        jaccard = ShingleSets(table["text"], similarity).jaccard(left, right)
        is_match = jaccard >= similarity.threshold
        yield table, left[is_match], right[is_match], jaccard[is_match]


def as_pairs(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield every matching pair and its ``similarity``, with ``left_id`` < ``right_id``."""
    for table, left, right, jaccard in _verify_candidate_pairs(batches, similarity):
        ids = np.sort(table["doc_id"].to_numpy()[np.stack([left, right])], axis=0)
        yield pa.record_batch(
            {"left_id": ids[0], "right_id": ids[1], "similarity": jaccard}
        )


def _component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        endpoint_labels = np.sort(labels[np.stack([left, right])], axis=0)
        np.minimum.at(labels, endpoint_labels[1], endpoint_labels[0])
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def as_summaries(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield each matched document (``src``) with the root of its local component (``dst``).

    ``links`` is the document's match count, weighted by each neighbour's ``copies``.
    """
    for table, left, right, _ in _verify_candidate_pairs(batches, similarity):
        ids, nodes = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
        sources = np.concatenate((left, right))
        targets = np.concatenate((right, left))
        degrees = np.bincount(
            nodes[sources], table["copies"].to_numpy()[targets], len(ids)
        )
        root_ids = ids[_component_labels(len(ids), nodes[left], nodes[right])]
        summary = pa.record_batch(
            {"src": ids, "dst": root_ids, "links": degrees.astype(np.int64)}
        )
        yield summary.filter(degrees > 0)

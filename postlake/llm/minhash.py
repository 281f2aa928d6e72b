"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

Two signatures match at any given position with probability equal to the Jaccard similarity. After
``m`` matches in ``n`` values, the similarity thus has a Beta(m + 1, n - m + 1) posterior under a
uniform prior (Satuluri and Parthasarathy, 2012). Values are compared incrementally, and a pair is
pruned as soon as the posterior probability of reaching the threshold is below the tolerance.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from postlake.llm.arrays import RollingHash, sizes_to_offsets, expand_ranges, mix64
from postlake.llm.texts import (
    VISIBLE,
    TextBatch,
    WordBatch,
    to_struct_array,
    iter_text_chunks,
)

SKETCH_SCHEMA = "struct<digest: binary, words: long, signature: binary>"

_VALUES_PER_STEP = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are near-duplicates when the Jaccard similarity of their shingle sets is at least
    ``threshold``. A shingle is ``shingle_words`` consecutive lowercase, whitespace-delimited words;
    a shorter text is a single shingle. Each Chinese or Japanese character counts as a word.

    ``tolerance`` is the posterior probability below which a pair is pruned. It also bounds the
    probability that a pair exactly at the threshold shares no LSH band of its ``hashes`` MinHash
    values.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 200
    tolerance: float = 2e-7

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or (1 - self.threshold) ** self.hashes > self.tolerance
        ):
            raise ValueError(
                f"{self.hashes} hashes cannot find similarities of {self.threshold}"
            )

    @cached_property
    def band_values(self) -> int:
        """The largest LSH band size the tolerance allows, to minimize candidate pairs."""
        return max(
            band_size
            for band_size in range(1, self.hashes + 1)
            if (1 - self.threshold**band_size) ** (self.hashes // band_size)
            <= self.tolerance
        )

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        return self.hashes // self.band_values

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that a pair reaches the threshold, given the matches so far."""
        n_trials, p = n_compared + 1, self.threshold
        return sum(
            math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_matches + 1)
        )

    @cached_property
    def steps(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        steps, min_matches = [], 0
        for start in range(0, self.hashes, _VALUES_PER_STEP):
            n_compared = min(self.hashes, start + _VALUES_PER_STEP)
            while (
                min_matches < n_compared
                and self.posterior(min_matches, n_compared) < self.tolerance
            ):
                min_matches += 1
            steps.append((slice(start, n_compared), min_matches))
        return steps

    def shingles(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and 64-bit hash of every shingle, in order."""
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        rows, starts = expand_ranges(words.bounds[:-1], shingle_counts)
        ends = np.minimum(starts + self.shingle_words, words.bounds[rows + 1])
        return rows, RollingHash(words.hashes).between(starts, ends)

    def sketch(self, texts: TextBatch) -> pa.StructArray:
        """Compute each text's word digest, word count and MinHash signature (16 bits per value)."""
        words = texts.words(VISIBLE)
        rows, shingles = self.shingles(words)
        nonempty_rows, starts = np.unique(rows, return_index=True)
        shingles = shingles.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        signatures = np.zeros((len(texts), self.hashes), np.uint16)
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[nonempty_rows] = np.stack(min_hashes, axis=1)
        sequences = np.split(words.hashes, words.bounds[1:-1])
        return to_struct_array(
            digest=pa.array(
                [hashlib.sha256(sequence).digest()[:16] for sequence in sequences]
            ),
            words=np.diff(words.bounds),
            signature=pa.array([signature.tobytes() for signature in signatures]),
        )

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of ``signatures`` row indexes that may still reach the threshold."""
        match_counts = np.zeros(len(left), np.int64)
        for hash_slice, min_matches in self.steps:
            match_counts += (
                signatures[left, hash_slice] == signatures[right, hash_slice]
            ).sum(axis=1)
            keep_mask = match_counts >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            match_counts = match_counts[keep_mask]
        return left, right


class ShingleSets:
    """Per-text shingle sets for computing exact Jaccard similarity."""

    def __init__(self, texts: pa.ChunkedArray, similarity: SimilarityConfig) -> None:
        chunk_shingles = []
        for row_slice, chunk in iter_text_chunks(texts):
            rows, hashes = similarity.shingles(chunk.words(VISIBLE))
            chunk_shingles.append((rows + row_slice.start, hashes))
        rows, hashes = map(np.concatenate, zip(*chunk_shingles))
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        keys = np.sort(rows * len(unique_hashes) + shingle_ids)
        rows, self._shingles = np.divmod(
            keys[np.diff(keys, prepend=-1) > 0], len(unique_hashes)
        )
        self._sizes = np.bincount(rows, minlength=len(texts))
        self._bounds = sizes_to_offsets(self._sizes)
        self._marks = np.zeros(len(unique_hashes), bool)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair of texts.

        Each text must contain at least one word, and ``left`` must be in ascending order.
        """
        intersection_sizes = np.empty(len(left), np.int64)
        for row, start, count in zip(
            *np.unique(left, return_index=True, return_counts=True)
        ):
            left_shingles = self._shingles[self._bounds[row] : self._bounds[row + 1]]
            right_rows = right[start : start + count]
            start_row = right_rows.min()
            end_row = right_rows.max() + 1
            self._marks[left_shingles] = True
            hits = self._marks.take(
                self._shingles[self._bounds[start_row] : self._bounds[end_row]]
            )
            self._marks[left_shingles] = False
            offsets = self._bounds[start_row:end_row] - self._bounds[start_row]
            intersection_sizes[start : start + count] = np.add.reduceat(hits, offsets)[
                right_rows - start_row
            ]
        return intersection_sizes / (
            self._sizes[left] + self._sizes[right] - intersection_sizes
        )

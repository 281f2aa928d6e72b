"""Deduplicate passages using a sliding window over sentences.

Every sentence starts one multi-sentence *span* and ends another. Spans are hashed and matched
across the whole corpus. The first occurrence, ordered by ``doc_id`` and then by position, is kept,
and the sentences of all other occurrences are removed. Spans are compared by their words, ignoring
case and whitespace.

A sentence ends at a line break, or at a word with ``.``, ``!``, ``?`` or a similar terminator after
its last letter or digit. Words are split on whitespace, and each Chinese or Japanese character also
starts a new word. Long unpunctuated text, such as a transcript, is split into sentences by
content-defined chunking.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlake.llm.arrays import RollingHash, expand_ranges
from postlake.llm.columns import with_lookup
from postlake.llm.texts import (
    ALPHANUMERIC,
    OTHER,
    UNSPACED,
    VISIBLE,
    TextBatch,
    WordBatch,
    to_list_array,
    map_texts,
    to_struct_array,
    valid_utf8_text,
)
from postlake.operators.joins import find_hot_keys, is_hot_key
from postlake.runtime.scratch import held, materialize

_SENTENCE_TERMINATORS = [ord(character) for character in ".!?…。！？؟।"]

# Maximum number of words per chunk when splitting a long sentence.
_PIECE_WORDS = 10

_SPANS_SCHEMA = (
    "array<struct<hash: long, words: int, start: int, end: int, again: boolean>>"
)
_CUTS_SCHEMA = "array<struct<start: int, end: int>>"


def _sentence_bounds(texts: TextBatch, words: WordBatch) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    punctuation = np.flatnonzero(texts.classes == OTHER)
    terminators = punctuation[np.isin(texts.codes[punctuation], _SENTENCE_TERMINATORS)]
    punctuation_ends = punctuation[texts.classes[punctuation + 1] != OTHER] + 1
    next_classes = texts.classes[
        punctuation_ends[np.searchsorted(punctuation_ends, terminators)]
    ]
    ends_sentence = ((next_classes & ALPHANUMERIC) == 0) | (
        (next_classes & UNSPACED) > 0
    )
    ends = np.append(
        terminators[ends_sentence], np.flatnonzero(texts.codes == ord("\n"))
    )
    is_boundary = np.zeros(len(words.starts) + 1, bool)
    is_boundary[0] = is_boundary[np.searchsorted(words.starts, ends, "right")] = True
    return np.flatnonzero(is_boundary)


def _split_long_sentences(
    bounds: np.ndarray, words: WordBatch, max_words: int
) -> np.ndarray:
    """Add boundaries inside sentences longer than ``max_words`` words.

    Uses winnowing (Schleimer, Wilkerson and Aiken, 2003): in each window of :data:`_PIECE_WORDS`
    words, the word with the smallest hash starts a chunk. A passage is therefore split the same way
    wherever it appears.
    """
    lengths = np.diff(bounds)
    is_long = lengths > max(max_words, _PIECE_WORDS)
    if not is_long.any():
        return bounds
    _, starts = expand_ranges(bounds[:-1][is_long] + 1, lengths[is_long] - _PIECE_WORDS)
    min_hash_offsets = sliding_window_view(words.hashes, _PIECE_WORDS)[starts].argmin(
        axis=1
    )
    return np.union1d(bounds, starts + min_hash_offsets)


@dataclass(frozen=True)
class SpanConfig:
    """Span length settings. A span covers ``sentences`` sentences, adjusted for their word count.

    A span is extended until it has ``min_words``, since a few short sentences can repeat by chance.
    Long sentences do not, so it ends early at the sentence in which it reaches ``enough_words``.
    The span that ends at a sentence is built backwards by the same rule.

    Sentences longer than ``run_on_words`` are split into several. With the defaults, any duplicate
    of over 50 words within such sentences is detected.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    run_on_words: int = 50

    def _extents(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of distinct spans, both sorted."""
        indices = np.arange(len(bounds))

        def seek_forward(n_words: int) -> np.ndarray:
            return np.searchsorted(bounds, bounds + n_words)

        def seek_backward(n_words: int) -> np.ndarray:
            return np.searchsorted(bounds, bounds - n_words, "right") - 1

        target_ends = np.minimum(
            indices + self.sentences, seek_forward(self.enough_words)
        )
        target_starts = np.maximum(
            indices - self.sentences, seek_backward(self.enough_words)
        )
        starts = np.append(
            indices, np.minimum(target_starts, seek_backward(self.min_words))
        )
        ends = np.append(np.maximum(target_ends, seek_forward(self.min_words)), indices)
        encoded_pairs = (starts * len(bounds) + ends)[
            (starts >= 0) & (ends < len(bounds))
        ]
        starts, ends = np.divmod(np.unique(encoded_pairs), len(bounds))
        return bounds[starts], bounds[ends]

    def spans(self, texts: TextBatch) -> pa.ListArray:
        """Return each text's spans with character offsets, flagging duplicates within the text.

        Flagged spans are removed regardless of other texts, so consecutive ones are merged.
        """
        words = texts.words(VISIBLE)
        bounds = _split_long_sentences(
            _sentence_bounds(texts, words), words, self.run_on_words
        )
        start_word, end_word = self._extents(bounds)
        rows = np.searchsorted(words.bounds, start_word, "right") - 1
        within_text = end_word <= words.bounds[rows + 1]
        rows, start_word, end_word = (
            rows[within_text],
            start_word[within_text],
            end_word[within_text],
        )

        hashes = RollingHash(words.hashes).between(start_word, end_word)
        is_duplicate = np.ones(len(rows), bool)
        is_duplicate[
            np.unique(hashes + rows.astype(np.uint64), return_index=True)[1]
        ] = False
        continues_run = is_duplicate & np.roll(is_duplicate, 1)
        end_word = end_word[~np.roll(continues_run, -1)]
        rows, start_word, hashes, is_duplicate = (
            array[~continues_run] for array in (rows, start_word, hashes, is_duplicate)
        )

        next_word_offsets = np.append(words.starts, len(texts.codes))[end_word]
        end_offsets = np.minimum(next_word_offsets, texts.bounds[rows + 1] - 1)
        spans = to_struct_array(
            hash=hashes.view(np.int64),
            words=(end_word - start_word).astype(np.int32),
            start=(words.starts[start_word] - texts.bounds[rows]).astype(np.int32),
            end=(end_offsets - texts.bounds[rows]).astype(np.int32),
            again=is_duplicate,
        )
        return to_list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), spans)


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans that also occur in an earlier document, or earlier in the same document.

    Regular spans are matched in one shuffle. Hot keys, the spans shared by very many documents,
    are not shuffled: their minimum ``doc_id`` is aggregated map-side, and there are few enough of
    them (:data:`postlake.operators.joins.MAX_HOT_KEYS`) to broadcast the result.
    """
    keys = ["hash", "words"]
    first_id = F.min("doc_id")
    is_hot = is_hot_key(keys, find_hot_keys(spans, keys))
    regular_spans = spans.filter(~is_hot).withColumn(
        "first_id", first_id.over(Window.partitionBy(keys))
    )
    hot_first_ids = spans.filter(is_hot).groupBy(keys).agg(first_id.alias("first_id"))
    matched = regular_spans.unionByName(
        spans.filter(is_hot).join(F.broadcast(hot_first_ids), keys)
    )
    return matched.filter(F.col("again") | (F.col("doc_id") > F.col("first_id")))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Assumes both start and end offsets are sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    starts = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))[
        "start"
    ]
    ends = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))["end"]
    return F.arrays_zip(starts, ends).cast(_CUTS_SCHEMA)


def _remove_spans(text: str, cuts: list[dict[str, int]]) -> str:
    """Remove ``cuts`` from a text, preserving the line break when the end of a line is removed."""
    segments, position = [], 0
    for cut in cuts:
        segment = text[position : cut["start"]]
        position = cut["end"]
        if position == len(text):
            segment = segment.rstrip()
        elif "\n" in text[cut["start"] : position] and segment.endswith(" "):
            segment = segment.rstrip(" ") + "\n"
        segments.append(segment)
    return "".join([*segments, text[position:]])


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    rows = ((text.as_py(), spans.as_py()) for text, spans in zip(texts, cuts))
    return pa.array(
        (spans and _remove_spans(text, spans) for text, spans in rows), pa.string()
    )


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text``, and add ``removed_spans`` and ``removed_chars``.

    ``removed_spans`` holds zero-based, end-exclusive character offsets into the original text.
    Every row is returned, even if all of its text is removed. Null and empty texts, texts shorter
    than a span and rows without a ``doc_id`` are unchanged. Rows with the same ``doc_id`` tie for
    first occurrence, so they are not deduplicated against each other.

    Spans are considered equal if their lengths and 64-bit hashes match, so finding duplicates
    shuffles no text. Texts are shuffled at most once, to join them with the spans to remove.
    """
    key_columns = [F.col("doc_id"), F.hash("text").alias("text_hash")]
    text_spans = map_texts(docs.sparkSession, config.spans, _SPANS_SCHEMA)
    keyed_docs = docs.filter(F.col("doc_id").isNotNull()).select(*key_columns, "text")
    with held(keyed_docs.select("doc_id", "text_hash", F.inline(text_spans))) as spans:
        by_document = _find_duplicate_spans(spans.rows).groupBy("doc_id", "text_hash")
        duplicate_spans = by_document.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("all")
        )
        join_key = F.struct("doc_id", "text_hash").alias("key")
        merged = duplicate_spans.select(
            join_key, _merge_spans(F.col("all")).alias("cuts")
        )
        cuts = materialize(merged, size=F.sum(F.size("cuts")))

    def build_output_columns(doc_cuts: Column) -> dict[str, Column]:
        deduplicated = F.arrow_udf(_remove_spans_batch, "string")(
            F.when(doc_cuts.isNotNull(), valid_utf8_text()), doc_cuts
        )
        removed_spans = F.coalesce(doc_cuts, F.array().cast(_CUTS_SCHEMA))
        removed_chars = F.aggregate(
            removed_spans, F.lit(0), lambda acc, cut: acc + cut["end"] - cut["start"]
        )
        return {
            "text": F.coalesce(deduplicated, "text"),
            "removed_spans": removed_spans,
            "removed_chars": removed_chars.cast("long"),
        }

    return with_lookup(
        docs,
        F.struct(*key_columns),
        cuts.rows,
        cuts.measures["size"] or 0,
        build_output_columns,
    )

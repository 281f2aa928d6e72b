"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, backing off from the
longest size until one matches. Each text is assigned the language with the highest mean word score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.arrays import RollingHash, expand_ranges, softmax, segment_sum
from postlake.llm.columns import with_struct_fields
from postlake.llm.sampling import training_sample
from postlake.llm.texts import (
    LETTER,
    MARK,
    TextBatch,
    map_texts,
    prepare_workers,
    to_struct_array,
    iter_text_chunks,
    valid_utf8_text,
)

UNDETERMINED = "und"
LONGEST_GRAM = 5

# Smoothing frequency for a word or n-gram that is absent from a language's training data.
_UNSEEN_FREQUENCY = 1e-7
_WHOLE_WORD = 0


class _Vocabulary:
    """The distinct words in a text batch, space-padded on both sides for n-gram extraction."""

    def __init__(self, texts: TextBatch) -> None:
        words = texts.words(LETTER | MARK)
        self.hashes, self.uses = np.unique(words.hashes, return_inverse=True)
        self.bounds = words.bounds
        occurrence_idx = np.empty(len(self.hashes), np.int64)
        occurrence_idx[self.uses] = np.arange(len(self.uses))
        self._starts = words.starts[occurrence_idx]
        self._lengths = words.ends[occurrence_idx] - self._starts + 2
        space = np.uint32(ord(" "))
        letters = np.where(texts.classes & (LETTER | MARK), texts.codes, space)
        self._spaced = RollingHash(np.insert(letters, 0, space))

    def grams(self, word_ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``word_ids`` and the hash for each n-gram of the given words."""
        word_idx, starts = expand_ranges(
            self._starts[word_ids], np.maximum(self._lengths[word_ids] - size + 1, 0)
        )
        return word_idx, self._spaced.between(starts, starts + size)


class _FrequencyTable:
    """Per-language log frequencies of words or same-size n-grams, relative to the unseen baseline."""

    def __init__(
        self, keys: np.ndarray, language_ids: np.ndarray, counts: np.ndarray
    ) -> None:
        order = np.lexsort((language_ids, keys))
        frequencies = counts / np.bincount(language_ids, counts)[language_ids]
        self._keys, starts = np.unique(keys[order], return_index=True)
        self._bounds = np.append(starts, len(keys)).astype(np.int32)
        self._languages = language_ids[order].astype(np.int32)
        self._scores = np.log1p(frequencies[order] / _UNSEEN_FREQUENCY).astype(
            np.float32
        )

    def add_means(
        self, scores: np.ndarray, word_ids: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Add each word's mean score over its known keys to its row of ``scores``, in place.

        Returns a mask of the words with at least one known key.
        """
        if not len(self._keys):
            return np.zeros(len(scores), bool)
        slots = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        is_known = self._keys[slots] == keys
        word_ids = word_ids[is_known]
        slots = slots[is_known]
        match_counts = np.bincount(word_ids, minlength=len(scores))
        key_idx, entries = expand_ranges(
            self._bounds[slots], self._bounds[slots + 1] - self._bounds[slots]
        )
        rows = word_ids[key_idx]
        flat_idx = rows * scores.shape[1] + self._languages[entries]
        np.add.at(
            scores.reshape(-1), flat_idx, self._scores[entries] / match_counts[rows]
        )
        return match_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and frequency tables indexed by n-gram size (0: words)."""

    languages: list[str]
    frequencies: list[_FrequencyTable]

    def predict(self, texts: TextBatch) -> pa.StructArray:
        """Predict each text's language, with the softmax of the mean word scores as confidence."""
        vocabulary = _Vocabulary(texts)
        word_ids = np.arange(len(vocabulary.hashes))
        scores = np.zeros((len(word_ids), max(1, len(self.languages))))
        is_scored = self.frequencies[_WHOLE_WORD].add_means(
            scores, word_ids, vocabulary.hashes
        )
        for size in range(LONGEST_GRAM, 0, -1):
            unscored_ids = word_ids[~is_scored]
            word_idx, ngrams = vocabulary.grams(unscored_ids, size)
            is_scored |= self.frequencies[size].add_means(
                scores, unscored_ids[word_idx], ngrams
            )

        totals = segment_sum(scores.take(vocabulary.uses, axis=0), vocabulary.bounds)
        probs = softmax(totals / np.maximum(np.diff(vocabulary.bounds), 1)[:, None])
        letter_flags = np.bitwise_or.reduceat(texts.classes, texts.bounds[:-1]) & LETTER
        has_prediction = (letter_flags > 0) & bool(self.languages)
        predicted_ids = np.where(
            has_prediction, probs.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return to_struct_array(
            lang_pred=labels, score=probs.max(axis=1) * has_prediction
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word and n-gram counts for each chunk of same-language texts."""

    def aggregate_counts(
        label: pa.Scalar, size: int, keys: np.ndarray, weights: np.ndarray
    ):
        keys, inverse = np.unique(keys, return_inverse=True)
        columns = {
            "label": pa.repeat(label, len(keys)),
            "size": np.full(len(keys), size, np.int8),
            "key": keys.view(np.int64),
            "count": np.bincount(inverse, weights).astype(np.int64),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for label in batch["label"].unique():
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                vocabulary = _Vocabulary(texts)
                counts = np.bincount(vocabulary.uses)
                yield aggregate_counts(label, _WHOLE_WORD, vocabulary.hashes, counts)
                for size in range(1, LONGEST_GRAM + 1):
                    word_idx, ngrams = vocabulary.grams(np.arange(len(counts)), size)
                    yield aggregate_counts(label, size, ngrams, counts[word_idx])


def train_language_model(
    labelled_docs: DataFrame, max_rows: int = 50_000, max_chars: int = 12_000_000
) -> LanguageModel:
    """Train a language identifier on ``text`` and ``lang``, ignoring rows where either is null.

    To bound its size, the model is fitted on a sample of at most ``max_rows`` untruncated texts and
    ``max_chars`` characters, split evenly across languages. Every word and n-gram in the sample is
    retained.
    """
    prepare_workers(labelled_docs.sparkSession)
    examples = labelled_docs.select(F.col("lang").alias("label"), "text")
    sample = training_sample(examples, max_rows, max_chars).select(
        "label", valid_utf8_text()
    )
    counts = sample.mapInArrow(
        _count_features, "label string, size byte, key long, count long"
    )
    table = (
        counts.groupBy("label", "size", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    labels = table["label"].unique().sort()
    language_ids = pc.index_in(table["label"], labels).to_numpy()
    sizes, keys, totals = (table[name].to_numpy() for name in ("size", "key", "count"))
    frequencies = []
    for size in range(LONGEST_GRAM + 1):
        mask = sizes == size
        frequencies.append(
            _FrequencyTable(
                keys[mask].view(np.uint64), language_ids[mask], totals[mask]
            )
        )
    return LanguageModel(labels.to_pylist(), frequencies)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken alphabetically. Rows are scored independently, so duplicate rows
    get the same prediction. No shuffle is required.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double>"
    return with_struct_fields(
        docs,
        map_texts(
            spark, lambda texts: broadcast_model.value.predict(texts), result_type
        ),
    )

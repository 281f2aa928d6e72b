"""Utilities for processing text with NumPy in small chunks inside Spark tasks."""

from __future__ import annotations

import io
import unicodedata
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property
from importlib import resources
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from postlake.llm.arrays import RollingHash, sizes_to_offsets, iter_chunk_slices
from postlake.runtime import files
from postlake.runtime.scratch import scratch_folder

# Character class bit flags. Whitespace has no flag set.
LETTER, MARK, DIGIT, OTHER = 1, 2, 4, 8
ALPHANUMERIC = LETTER | MARK | DIGIT
VISIBLE = ALPHANUMERIC | OTHER

# Chinese and Japanese are written without spaces. Their letters, identified by Unicode name
# prefix, also get this flag, and each one starts a new word.
UNSPACED = 16
_UNSPACED_NAMES = ("CJK ", "HIRAGANA", "KATAKANA")

# Intermediate arrays take tens of bytes per character. This chunk size keeps them in the CPU cache.
CHUNK_BYTES = 1 << 18

# Limit the Arrow batch size: the JVM and the Python worker hold several copies of each batch
# (10,000 rows by default), and neither releases that memory.
BATCH_BYTES = 1 << 21
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Exclusive upper bound on the code points of letters and digits.
_CODE_POINTS = 0x34000

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of character class and lowercase offset, indexed by code point."""
    characters = [chr(code) for code in range(_CODE_POINTS)]
    class_by_category = {"L": LETTER, "M": MARK, "N": DIGIT}
    classes = [
        (
            0
            if character.isspace()
            else class_by_category.get(unicodedata.category(character)[0], OTHER)
        )
        for character in characters
    ]
    for code, character in enumerate(characters):
        if classes[code] == LETTER and unicodedata.name(character, "").startswith(
            _UNSPACED_NAMES
        ):
            classes[code] |= UNSPACED
    lowercase_offsets = [
        ord(character.lower()[0]) - ord(character) for character in characters
    ]
    return np.array(classes, np.uint8), np.array(lowercase_offsets).astype(np.uint32)


class WordBatch(NamedTuple):
    """Word offsets and hashes for a batch. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


class TextBatch:
    """Newline-terminated texts concatenated into ``codes``, an array of lowercase code points.

    Text ``i`` starts at offset ``bounds[i]``. Null texts are treated as empty.
    """

    def __init__(self, strings: Sequence[str | None]) -> None:
        terminated = [f"{string or ''}\n" for string in strings]
        codes = np.frombuffer("".join(terminated).encode("utf-32-le"), np.uint32)
        classes, lowercase_offsets = _character_tables()
        indexes = codes.astype(np.intp)
        self.classes = classes.take(indexes, mode="clip")
        self.codes = codes + lowercase_offsets.take(indexes, mode="clip")
        self.bounds = sizes_to_offsets(
            np.array([len(string) for string in terminated], np.int64)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def hash(self) -> RollingHash:
        """Rolling hash for substrings of the lowercased text."""
        return RollingHash(self.codes)

    def words(self, class_mask: int) -> WordBatch:
        """Tokenize into maximal runs matching ``class_mask``, splitting before unspaced letters."""
        in_word = (self.classes & class_mask) > 0
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        if len(unspaced := np.flatnonzero((self.classes & UNSPACED) > 0)):
            split_points = unspaced[in_word[unspaced] & in_word[unspaced - 1]]
            boundaries = np.sort(
                np.concatenate((boundaries, split_points, split_points))
            )
        starts, ends = boundaries[0::2], boundaries[1::2]
        hashes = self.hash.between(starts, ends)
        return WordBatch(starts, ends, hashes, np.searchsorted(starts, self.bounds))


def iter_text_chunks(strings: pa.Array) -> Iterator[tuple[slice, TextBatch]]:
    """Split a string column at row boundaries into chunks of about :data:`CHUNK_BYTES`."""
    sizes = pc.binary_length(strings).fill_null(0).to_numpy()
    for row_slice in iter_chunk_slices(sizes + 1, CHUNK_BYTES):
        yield row_slice, TextBatch(strings[row_slice].to_pylist())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced so that Python can decode it."""
    return F.make_valid_utf8("text").alias("text")


def map_texts(
    spark: SparkSession, func: Callable[[TextBatch], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF. It must return one value per text."""

    def apply(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts) for _, texts in iter_text_chunks(strings)])

    prepare_workers(spark)
    return F.arrow_udf(apply, return_type)(valid_utf8_text())


def _iter_source_files(folder, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it.

    Also limits the Arrow batch size, unless the session already sets a limit.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext in _initialized_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("postlake"), "postlake"):
            archive.writestr(name, source)
    folder = scratch_folder(spark, "library")
    path = files.qualify_path(spark, f"{folder.path}/{folder.name}.zip")
    files.write_bytes_atomically(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _initialized_contexts.add(spark.sparkContext)

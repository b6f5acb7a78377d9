"""Vectorized text processing utilities that avoid allocating a Python object per word.

Spark batches are split into slices of a few megabytes, so task memory scales with the slice size (or the longest
text, if larger) rather than the partition size. Working memory is released after each batch.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_BYTES = 4 * 2**20
# Approximate number of partial counts a task buffers before flushing them to the shuffle.
COUNTS_IN_MEMORY = 1_000_000


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def make_text_udf(
    func: Callable[..., Mapping], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF from `func`, which maps a slice of texts and any extra columns to arrays by field name."""
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_slices(columns[0], slice_bytes):
            result = func(*[column[row_slice] for column in columns])
            arrays = [
                pa.array(result[field.name]).cast(field.type) for field in arrow_type
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark as nondeterministic so the optimizer does not inline the UDF into a downstream filter and run it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def iter_slices(strings: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about `slice_bytes` each, then release unused memory. Texts are never split."""
    sizes = pc.binary_length(strings).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    yield from map(slice, starts, [*starts[1:], len(strings)])
    release_memory()


def release_memory() -> None:
    """Release unused Arrow and NumPy memory to the operating system.

    Both allocators cache freed memory, and Spark reuses Python workers. Without this call, a worker retains the
    combined peak memory of both allocators long after the stages that needed it have finished.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def pre_aggregate_sums(
    tables: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Compute map-side partial sums of the non-key columns in bounded memory, for final aggregation after a shuffle."""

    def sum_by_key(partials: list[pa.Table]) -> pa.Table:
        value_cols = [name for name in partials[0].column_names if name not in keys]
        release_memory()
        sums = (
            pa.concat_tables(partials)
            .group_by(keys, use_threads=False)
            .aggregate([(name, "sum") for name in value_cols])
        )
        partials.clear()
        release_memory()
        return sums.rename_columns([*keys, *value_cols])

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > COUNTS_IN_MEMORY:
            buffer = [sum_by_key(buffer)]
            if len(buffer[0]) > COUNTS_IN_MEMORY // 2:
                yield from buffer.pop().to_batches(2**16)
    if buffer:
        yield from sum_by_key(buffer).to_batches(2**16)
    release_memory()


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of which of the 256 byte values match a regular expression."""
    return np.array(
        [
            re.fullmatch(pattern, bytes([value]), re.DOTALL) is not None
            for value in range(256)
        ]
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each input bit across the output."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_values_by_text(
    text_indices: np.ndarray, values: pa.Array | np.ndarray, n_texts: int
) -> pa.Array:
    """Group values into one list per text. The values must already be sorted by text index."""
    return pa.LargeListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)), values
    )


def strings_from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from a UTF-8 buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class TextBuffer:
    """Stores texts in one contiguous UTF-8 buffer, `data`. Text i, including its padding, starts at `offsets[i]`.

    By default, a newline is appended to each text so that words cannot span text boundaries.
    """

    def __init__(self, strings: pa.Array, before: bytes = b"", after: bytes = b"\n"):
        prefix, suffix, separator = (
            pa.scalar(padding, pa.large_binary()) for padding in (before, after, b"")
        )
        padded = pc.binary_join_element_wise(
            prefix, strings.cast(pa.large_binary()), suffix, separator
        )
        self.offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
        self.data = np.frombuffer(
            padded.buffers()[2] or b"", np.uint8, self.offsets[-1]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        """Convert each byte position in the buffer to a code point offset within its text."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        starts = self.offsets[self.text_at(positions)]
        return (
            positions
            - starts
            - (
                np.searchsorted(continuations, positions)
                - np.searchsorted(continuations, starts)
            )
        )

    def in_letter(self) -> np.ndarray:
        """Return a mask of the bytes that belong to a Unicode letter or combining mark."""
        letter_mask = (self.data | 0x20) - np.uint8(ord("a")) < 26
        lead_positions = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2
            + (self.data[lead_positions] >= 0xE0)
            + (self.data[lead_positions] >= 0xF0).astype(np.int64)
        )
        non_ascii_mask = self.data >= 0x80
        chars = strings_from_buffer(
            self.data[non_ascii_mask], counts_to_offsets(widths)
        ).dictionary_encode()
        is_letter = np.array(
            [
                unicodedata.category(char)[0] in "LM"
                for char in chars.dictionary.to_pylist()
            ],
            bool,
        )
        letter_mask[non_ascii_mask] = np.repeat(
            is_letter[chars.indices.to_numpy()], widths
        )
        return letter_mask


class TokenizedWords:
    """The words of a `TextBuffer` in order, where a word is a maximal run of bytes selected by `word_mask`.

    Word j spans `data[begins[j]:ends[j]]`, has the value `vocabulary[ids[j]]` and belongs to text `text[j]`.
    Text i has `counts[i]` words, starting at word index `firsts[i]`.
    """

    def __init__(self, texts: TextBuffer, word_mask: np.ndarray):
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.begins = boundaries[::2]
        self.ends = boundaries[1::2]
        self.firsts = np.searchsorted(self.begins, texts.offsets)
        self.counts = np.diff(self.firsts)
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        encoded = strings_from_buffer(
            texts.data[word_mask], counts_to_offsets(self.ends - self.begins)
        ).dictionary_encode()
        self.ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    def __len__(self) -> int:
        return len(self.ids)

    def covered(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a mask of the words covered by any window, given window `starts` and `lengths` in words."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + lengths, minlength=size)
            )[:-1]
            > 0
        )

    def per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return np.bincount(self.text[selection], minlength=len(self.counts))

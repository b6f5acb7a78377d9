"""Character, word and line statistics for text quality rules and classifiers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from stratamart.llm.scanning import (
    TextBuffer,
    TokenizedWords,
    byte_class,
    scramble,
    make_text_udf,
)

REPEAT_WINDOW = 8
SHORT_WORD_BYTES = 3
_IS_WORD_BYTE = byte_class(rb"[^\x20\x09-\x0D]")
# Maps each character statistic to a lookup table of the UTF-8 leading bytes it counts.
_CHARACTER_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_stops": byte_class(rb"[.,;:?]"),
    "n_exclamations": byte_class(rb"!"),
}
STATISTICS = (
    *_CHARACTER_CLASSES,
    "n_words",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(text: Column) -> Column:
    """Compute a struct of `STATISTICS` for a non-null text. Words are split on ASCII whitespace.

    `word_chars` counts the code points in words, and `n_top_word` counts occurrences of the most frequent word.
    `n_repeat_words` counts the words covered by any 8-gram that occurs more than once in the text. `n_lines` counts
    non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    """
    return make_text_udf(
        measure_texts, ", ".join(f"{name} bigint" for name in STATISTICS), 2**20
    )(text)


def measure_texts(strings: pa.Array) -> dict[str, np.ndarray]:
    """Compute `STATISTICS` for a slice of texts within a task. See `text_statistics` for definitions."""
    texts = TextBuffer(strings)
    words = TokenizedWords(texts, _IS_WORD_BYTE[texts.data])
    return {
        **_count_characters(texts),
        **_count_vocabulary(words),
        **_count_lines(strings),
        "n_words": words.counts,
        "n_short_words": words.per_text(words.ends - words.begins <= SHORT_WORD_BYTES),
        "n_repeat_words": words.per_text(_in_repeated_window(words)),
    }


def _count_characters(texts: TextBuffer) -> dict[str, np.ndarray]:
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(texts.data, texts.offsets[1:-1])
        ]
    )
    return {
        name: histograms[:, byte_mask].sum(axis=1)
        for name, byte_mask in _CHARACTER_CLASSES.items()
    }


def _count_vocabulary(words: TokenizedWords) -> dict[str, np.ndarray]:
    text_word_keys, counts = np.unique(words.text << 32 | words.ids, return_counts=True)
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, text_word_keys >> 32, counts)
    return {
        "n_distinct_words": np.bincount(
            text_word_keys >> 32, minlength=len(max_counts)
        ),
        "n_top_word": max_counts,
    }


def _count_lines(strings: pa.Array) -> dict[str, list[int]]:
    text_lines = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in strings.cast(pa.large_binary()).to_pylist()
    ]
    return {
        "n_lines": list(map(len, text_lines)),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in text_lines],
    }


def _in_repeated_window(words: TokenizedWords) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-grams are compared by a 64-bit hash of the text index and word ids, built by repeatedly doubling the window width.
    """
    hashes = scramble(words.text << 32 | words.ids + 1)
    width = 1
    while width < REPEAT_WINDOW:
        hashes = scramble(scramble(hashes[:-width]) + hashes[width:])
        width = 2 * width
    starts = np.flatnonzero(
        words.text[: len(hashes)] == words.text[REPEAT_WINDOW - 1 :]
    )
    sorted_hashes = np.sort(hashes[starts])
    is_repeated = pc.is_in(
        hashes[starts],
        pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]),
    )
    return words.covered(
        starts[is_repeated.to_numpy(zero_copy_only=False)], REPEAT_WINDOW
    )

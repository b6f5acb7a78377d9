"""Tests for memory retained by a reused Python worker after a task. The texts consist of random letters."""

import os
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa

from stratamart.llm import scanning, toxicity


def get_private_memory_bytes():
    resident, shared = map(int, Path("/proc/self/statm").read_text().split()[1:3])
    return (resident - shared) * os.sysconf("SC_PAGE_SIZE")


def words_counted_and_bytes_kept():
    letters = np.random.default_rng(0).integers(ord("a"), ord("z"), 8_000_000, np.uint8)
    letters[7::8] = ord(" ")
    strings = scanning.strings_from_buffer(letters, np.arange(0, len(letters) + 1, 800))

    def iter_partial_counts():
        for row_slice in scanning.iter_slices(strings):
            _, word_ids, vocabulary = next(
                toxicity._iter_term_occurrences(strings[row_slice])
            )
            yield pa.table({"word": vocabulary, "uses": np.bincount(word_ids)})

    baseline_bytes = get_private_memory_bytes()
    n_words = sum(
        map(
            lambda batch: batch["uses"].to_numpy().sum(),
            scanning.pre_aggregate_sums(iter_partial_counts(), ["word"]),
        )
    )
    return n_words, get_private_memory_bytes() - baseline_bytes


def test_word_count_releases_working_memory():
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        n_words, retained_bytes = pool.submit(words_counted_and_bytes_kept).result()
    assert n_words == 1_000_000
    assert retained_bytes < 40 * 2**20

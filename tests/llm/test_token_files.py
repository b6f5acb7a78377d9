"""Round-trip tests for the encoder, the byte and bit plane layouts, and token files."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from stratamart.llm import token_files, tokenizing
from stratamart.llm.token_files import (
    DEFAULT_VOCABULARY,
    ChunkLayout,
    TokenFiles,
    write_token_files,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[
        generate_text(random.Random(num_words), num_words, "south")
        for num_words in range(0, 400, 20)
    ],
]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ9é!\u00a0\u0085\u2003\u3000\u1680\x1c€😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "word",
]


def read_tokenizer_definition(name=DEFAULT_VOCABULARY):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return tokenizing.Encoder(read_tokenizer_definition())


def encode_each(encoder, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])]


def collect_token_ids(df):
    return [
        np.frombuffer(row.ids, "<u4").tolist() for row in df.orderBy("start").collect()
    ]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encode_each(encoder, texts) == list(map(library, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 10)
    assert [encode_each(encoder, [text])[0] for text in TEXTS[1:]] == list(
        map(library, TEXTS[1:])
    )


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    definition = read_tokenizer_definition("word_bpe_49k.json")
    encodings = Tokenizer.from_str(definition).encode_batch(
        TEXTS[1:], add_special_tokens=False
    )
    assert encode_each(tokenizing.Encoder(definition), TEXTS[1:]) == [
        encoding.ids for encoding in encodings
    ]


def test_to_planes_splits_ids_by_byte_or_bit_position():
    ids = np.array([0x0102, 0x0301, 0xFFFF])
    assert ChunkLayout(2, 8, 8).to_planes(ids) == [b"\x02\x01\xff", b"\x01\x03\xff"]
    assert ChunkLayout(2, 8, 1).to_planes(ids)[:3] == [b"\x06", b"\x05", b"\x04"]


@pytest.mark.parametrize(
    "end_id, chunk_ids, plane_bits", [(0, 7, 8), (50256, 100, 1), (2**32 - 1, 64, 1)]
)
def test_documents_and_token_ranges_round_trip(
    large_spark, tmp_path, library, end_id, chunk_ids, plane_bits
):
    output_dir = str(tmp_path / "a folder")
    expected = [[*library(text), end_id] for text in TEXTS]
    docs = documents(large_spark, TEXTS).repartition(3)
    write_token_files(
        docs, output_dir, end_id=end_id, chunk_ids=chunk_ids, plane_bits=plane_bits
    )
    files = TokenFiles(large_spark, output_dir)
    all_ids = sum(expected, [])
    assert collect_token_ids(files.documents()) == expected and files.n_ids == len(
        all_ids
    )
    assert sum(collect_token_ids(files.stretch(1234, 5678)), []) == all_ids[1234:5678]
    partial_chunk_files = (
        files.index.filter(f"n_ids != {chunk_ids}").select("file").collect()
    )
    assert len(partial_chunk_files) == len(set(partial_chunk_files)) > 1
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir)


def test_escaped_special_tokens_cannot_end_a_document(spark, tmp_path):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    texts = ["one<|endoftext|>two", "<|endoftext|>", "a <|endoftext|>. b"]
    end_id = tokenizer.token_to_id("<|endoftext|>")
    tokenizer.encode_special_tokens = True
    files = write_token_files(
        documents(spark, texts), str(tmp_path), end_id=end_id, escape_special=True
    )
    actual = collect_token_ids(files.documents())
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    assert [ids.count(end_id) for ids in actual] == [1, 1, 1]


def test_files_from_failed_task_attempts_are_ignored(
    spark, tmp_path, library, monkeypatch
):
    write_part = token_files._write_part

    def fail_first_attempt(*args):
        for entry in write_part(*args):
            yield entry
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_write_part", fail_first_attempt)
    files = write_token_files(documents(spark, TEXTS), str(tmp_path), chunk_ids=100)
    assert collect_token_ids(files.documents()) == [
        [*library(text), 0] for text in TEXTS
    ]
    assert (
        len(list(tmp_path.glob("planes/*")))
        == 2 * files.index.select("file").distinct().count()
    )


def test_corrupt_file_raises_on_read(spark, tmp_path):
    files = write_token_files(documents(spark, TEXTS), str(tmp_path))
    path = max(tmp_path.glob("planes/*"), key=os.path.getsize)
    # Flip one bit to corrupt the file.
    data = bytearray(path.read_bytes())
    data[len(data) // 3] ^= 1
    path.write_bytes(data)
    with pytest.raises(PySparkException, match="ZstdError"):
        files.documents().collect()

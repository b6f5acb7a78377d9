"""Batch text encoding with a `tokenizers` vocabulary, caching token ids to avoid re-encoding repeated words."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from stratamart.llm.scanning import TextBuffer, byte_class, strings_from_buffer

# An encoder clears its cache once it exceeds this many pieces or this many bytes.
REMEMBERED_PIECES = 1_500_000
REMEMBERED_BYTES = 32 * 2**20
# Approximate number of pieces per tokenizer call. The library is slower on single words and on very long texts.
_PIECES_PER_CALL = 128
_IS_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level BPE never merges across certain boundaries, such as the space after a word. Texts are split at
    those boundaries and each distinct piece is encoded once. Other tokenizers fall back to encoding whole texts.

    With `escape_special`, special token strings that appear in a text are encoded as ordinary characters.
    """

    def __init__(self, tokenizer_json: str, escape_special: bool = False):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = escape_special
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self._token_bytes is None:
            encoded = self._by_library(strings)
            return encoded.flatten().to_numpy(), encoded.value_lengths().to_numpy()
        texts = TextBuffer(strings, after=b"")
        is_split = _find_safe_split_points(texts.data)
        is_split[texts.offsets] = True
        splits = np.flatnonzero(is_split)
        pieces = strings_from_buffer(texts.data, splits).dictionary_encode()
        encoded = self._encode_distinct(pieces.dictionary).take(pieces.indices)
        return encoded.flatten().to_numpy(), np.diff(
            encoded.offsets.to_numpy()[np.searchsorted(splits, texts.offsets)]
        )

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _by_library(self, strings: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in strings.to_pylist()
        ]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _encode_distinct(self, pieces: pa.Array) -> pa.Array:
        if (
            len(self._pieces) > REMEMBERED_PIECES
            or self._pieces.nbytes > REMEMBERED_BYTES
        ):
            self._forget()
        # Build the hash table from the requested pieces, since the cache is much larger.
        request_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[request_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            request_indices.is_valid()
        )
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))

        # Concatenate uncached pieces where it is safe, then recover their boundaries from the token byte lengths.
        buffer = TextBuffer(uncached, after=b"")
        is_boundary = ~_find_safe_split_points(buffer.data)[buffer.offsets]
        is_boundary[::_PIECES_PER_CALL] = True
        ids = self._by_library(
            strings_from_buffer(buffer.data, buffer.offsets[is_boundary])
        ).flatten()
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids.to_numpy()]), buffer.offsets, side="right"
        )
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(id_offsets, ids)]
        )
        return self._ids.take(cache_indices)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, 0 to `len(data)`, where byte-level pre-tokenization splits regardless of context.

    It always splits before a space or line feed that follows non-whitespace, and before a period or comma that
    follows a letter or digit. All non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    """
    is_non_space = data > 0x20
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_non_space[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[before_punctuation + 1] = _IS_ALPHANUMERIC[data[before_punctuation]]
    return is_split


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if `_find_safe_split_points` is unsafe for the tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            token["content"][0] + token["content"][-1] == "<>" for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n.,") for token in added_tokens)
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)

"""Detect benchmark contamination in training texts and remove the matching spans or documents.

Texts are compared as word n-grams: A-Z are lowercased, and every non-alphanumeric ASCII character is a delimiter. An
n-gram is `window_words` consecutive words of an item, or the whole item if it is shorter. The n-gram hashes are
broadcast, every position in every text is looked up, and each hit is verified word by word, so the corpus is read once
with no shuffle. Benchmarks too large to broadcast fall back to a join on the n-gram text, with the same result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import ascii_lower
from stratamart.llm.columns import pack_columns, unpack_columns, with_struct_fields
from stratamart.llm.scanning import (
    TextBuffer,
    TokenizedWords,
    byte_class,
    group_values_by_text,
    concat_ranges,
    scramble,
    make_text_udf,
    sanitize_text,
)
from stratamart.operators.lookup import lookup_join
from stratamart.storage.scratch import materialize

# Maximum combined size of a benchmark's texts and ids for broadcasting. The index is about ten times as large.
BROADCAST_THRESHOLD_BYTES = 8 * 2**20
_WORD_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_IS_WORD_BYTE = byte_class(_WORD_CHAR_PATTERN.encode())
_OVERLAP_SCHEMA = (
    "n_words bigint, n_hit bigint, spans array<struct<start: int, end: int>>"
)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add columns measuring each text's n-gram overlap with the benchmark items (`item_id`, `text`).

    `n_hit` counts how many of the text's `n_words` are covered by a matching n-gram. `spans` lists the maximal runs of
    covered words as code point ranges [`start`, `end`). `item_ids` holds the distinct ids of the matched items, sorted
    as strings. A text is `contaminated` if it has matches and they cover at least `min_percent` percent of its words.

    Null or empty document and item texts never match. Items with a null id can match but are omitted from `item_ids`.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text().alias("text")
    )
    size_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1)
        ).first()[0]
        or 0
    )
    overlap_df = (
        _find_overlap_by_broadcast
        if size_bytes <= broadcast_bytes
        else _find_overlap_by_join
    )(docs, items, window_words)
    return overlap_df.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the uncontaminated rows unchanged. `options` are passed to `find_overlap`."""
    return unpack_columns(
        find_overlap(
            pack_columns(docs, text=F.col("text")), benchmark, **options
        ).filter("NOT contaminated")
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return all rows with matching benchmark spans removed from `text`. Texts with no matches are unchanged."""
    overlap_df = find_overlap(
        pack_columns(docs, text=sanitize_text()), benchmark, **options
    )
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("text"))
    cleaned_text = F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: F.substr("text", start + 1, end - start)
        ),
        "",
    )
    text = F.when(F.size("spans") > 0, cleaned_text).otherwise(F.col("row.text"))
    return unpack_columns(
        overlap_df.withColumn("row", F.col("row").withField("text", text))
    )


@dataclass(frozen=True)
class _NgramIndex:
    """An index of a benchmark's distinct n-grams, sorted by hash.

    N-gram i consists of `lengths[i]` entries of `word_ids` starting at offset `firsts[i]`. `items[i]` lists the items
    that contain it, as indices into the sorted `item_ids`.
    """

    vocabulary: pa.Array
    word_ids: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: pa.Array
    item_ids: pa.Array

    def occurrences(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word offset and n-gram index of every match."""
        ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        # Prefilter on the leading hash bits to skip the binary search for almost all positions.
        shift = np.uint64(64 - 24)
        prefix_filter = np.zeros(2**24, bool)
        prefix_filter[self.hashes >> shift] = True
        matches = [np.empty((2, 0), np.int64)]
        for length, hashes in _hash_ngrams(
            ids, np.flatnonzero(np.bincount(self.lengths))
        ):
            starts = np.flatnonzero(prefix_filter[hashes >> shift])
            starts = starts[words.text[starts] == words.text[starts + length - 1]]
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            hits = np.stack(
                [np.repeat(starts, high - low), concat_ranges(low, high - low)]
            )
            hits = hits[:, self.lengths[hits[1]] == length]
            for offset in range(length):
                hits = hits[
                    :,
                    ids[hits[0] + offset]
                    == self.word_ids[self.firsts[hits[1]] + offset],
                ]
            matches.append(hits)
        return tuple(np.concatenate(matches, axis=1))

    def items_by_text(
        self, text: np.ndarray, ngram_ids: np.ndarray, n_texts: int
    ) -> pa.Array:
        """Return, for each text, the sorted ids of the items that contain its matched n-grams."""
        text, ngram_ids = np.divmod(np.unique(text << 32 | ngram_ids), 2**32)
        text_indices, group_starts = np.unique(text, return_index=True)
        item_indices = [
            np.unique(self.items.take(group).flatten())
            for group in np.split(ngram_ids, group_starts)
        ]
        matched_item_ids = self.item_ids.take(np.concatenate(item_indices))
        return group_values_by_text(
            np.repeat(text_indices, list(map(len, item_indices[1:]))),
            matched_item_ids,
            n_texts,
        )


def _tokenize(strings: pa.Array) -> tuple[TextBuffer, TokenizedWords]:
    texts = TextBuffer(pc.ascii_lower(strings))
    return texts, TokenizedWords(texts, _IS_WORD_BYTE[texts.data])


def _hash_ngrams(
    ids: np.ndarray, lengths: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of the n-grams of that length at every start position."""
    lengths = set(lengths)
    words = (ids + 2).astype(np.uint64)
    hashes = np.zeros(len(ids) + 1, np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = scramble(hashes[:-1] + words[length - 1 :])
        if length in lengths:
            yield length, hashes


def _build_ngram_index(items: pa.Table, window_words: int) -> _NgramIndex:
    _, words = _tokenize(items["text"].combine_chunks())
    item_ngram_lengths = np.minimum(words.counts, window_words)
    starts = concat_ranges(
        words.firsts[:-1],
        np.where(words.counts, words.counts - item_ngram_lengths + 1, 0),
    )
    lengths = item_ngram_lengths[words.text[starts]]
    hashes = np.zeros(len(starts), np.uint64)
    for length, all_hashes in _hash_ngrams(words.ids, item_ngram_lengths):
        hashes[lengths == length] = all_hashes[starts[lengths == length]]
    order = np.argsort(hashes)
    starts = starts[order]
    lengths = lengths[order]
    hashes = hashes[order]

    # Deduplicate adjacent n-grams only if all their words match, so hash collisions affect speed but not correctness.
    is_new = np.diff(lengths, prepend=0) != 0
    for offset in range(window_words):
        is_new |= (
            np.diff(words.ids[starts + np.minimum(offset, lengths - 1)], prepend=-1)
            != 0
        )
    item_ids = items["item_id"].unique().drop_null().sort()
    item_indices = (
        pc.index_in(items["item_id"], item_ids)
        .fill_null(-1)
        .to_numpy()[words.text[starts]]
    )
    ngram_ids, item_indices = np.divmod(
        np.unique(((np.cumsum(is_new) - 1) << 32 | item_indices)[item_indices >= 0]),
        2**32,
    )
    items_by_ngram = group_values_by_text(ngram_ids, item_indices, int(is_new.sum()))
    return _NgramIndex(
        words.vocabulary,
        words.ids,
        hashes[is_new],
        starts[is_new],
        lengths[is_new],
        items_by_ngram,
        item_ids,
    )


def _compute_overlap(
    texts: TextBuffer, words: TokenizedWords, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    hit_indices = np.flatnonzero(words.covered(starts, lengths))
    # Adding the text index leaves a gap between consecutive texts, so spans never cross a text boundary.
    positions = hit_indices + words.text[hit_indices]
    first_words = hit_indices[np.diff(positions, prepend=-2) != 1]
    last_words = hit_indices[np.diff(positions, append=-2) != 1]
    bounds = texts.characters_before(
        np.stack([words.begins[first_words], words.ends[last_words]])
    )
    spans = group_values_by_text(
        words.text[first_words],
        pa.StructArray.from_arrays(list(bounds), ["start", "end"]),
        len(texts),
    )
    return {
        "n_words": words.counts,
        "n_hit": words.per_text(hit_indices),
        "spans": spans,
    }


def _find_overlap_by_broadcast(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        vars(_build_ngram_index(items.toArrow(), window_words))
    )

    def scan_batch(strings: pa.Array) -> dict:
        index, (texts, words) = _NgramIndex(**broadcast_index.value), _tokenize(strings)
        starts, ngram_ids = index.occurrences(words)
        item_ids = index.items_by_text(words.text[starts], ngram_ids, len(texts))
        return {
            **_compute_overlap(texts, words, starts, index.lengths[ngram_ids]),
            "item_ids": item_ids,
        }

    return with_struct_fields(
        docs,
        make_text_udf(scan_batch, f"{_OVERLAP_SCHEMA}, item_ids array<string>")(
            sanitize_text()
        ),
    )


def _find_overlap_by_join(
    docs: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    lowercase_text = ascii_lower(F.col("text"))

    def explode_ngrams(df: DataFrame, lengths: Column) -> DataFrame:
        return (
            df.withColumn(
                "words",
                F.regexp_extract_all(
                    lowercase_text, F.lit(f"{_WORD_CHAR_PATTERN}+"), 0
                ),
            )
            .withColumn("length", F.explode(lengths))
            .filter("length BETWEEN 1 AND size(words)")
            .withColumn("first", F.expr("explode(sequence(0, size(words) - length))"))
            .withColumn(
                "window", F.expr("array_join(slice(words, first + 1, length), ' ')")
            )
            .drop("text", "words")
        )

    item_ngrams = explode_ngrams(
        items, F.expr(f"array(least(size(words), {window_words}))")
    )
    ngram_lookup = materialize(
        item_ngrams.groupBy("length", "window").agg(
            F.collect_set("item_id").alias("item_ids")
        )
    )
    lengths = F.lit(ngram_lookup.agg(F.collect_set("length")).first()[0]).cast(
        "array<int>"
    )
    packed_df = pack_columns(docs, text_hash=F.sha2(sanitize_text(), 256))
    distinct_texts = materialize(
        packed_df.select(
            "text_hash", sanitize_text("row.text").alias("text")
        ).dropDuplicates(["text_hash"])
    )
    hits = (
        lookup_join(
            explode_ngrams(distinct_texts, lengths),
            ngram_lookup,
            ["length", "window"],
            "inner",
        )
        .groupBy("text_hash")
        .agg(
            F.collect_list(F.struct("first", "length")).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )

    def compute_batch_overlap(strings: pa.Array, hits: pa.Array) -> dict:
        (texts, words), (starts, lengths) = _tokenize(strings), hits.flatten().flatten()
        text_indices = np.repeat(
            np.arange(len(texts)), hits.value_lengths().fill_null(0)
        )
        return _compute_overlap(
            texts,
            words,
            words.firsts[text_indices] + starts.to_numpy(),
            lengths.to_numpy(),
        )

    overlap_df = lookup_join(packed_df, hits, "text_hash").withColumn(
        "item_ids", F.coalesce("item_ids", F.array())
    )
    overlap_df = with_struct_fields(
        overlap_df,
        make_text_udf(compute_batch_overlap, _OVERLAP_SCHEMA)(
            sanitize_text("row.text"), "hits"
        ),
    )
    return unpack_columns(overlap_df, "n_words", "n_hit", "spans", "item_ids")

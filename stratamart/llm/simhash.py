"""Near-duplicate detection using SimHash fingerprints and block-based locality-sensitive hashing (LSH).

By the pigeonhole principle, two fingerprints that differ in at most k bits match on at least b - k of their b blocks.
One table is built for each combination of b - k blocks, and fingerprints that match on a table's blocks become
candidate pairs (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).

Two optimizations keep the self-join small without losing matches. Identical fingerprints are deduplicated first, and
oversized buckets are recursively split by applying the same scheme to their non-key bits before joining.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import array_literal, alias_columns, union_all
from stratamart.llm.columns import pack_columns, unpack_columns
from stratamart.llm.scanning import make_text_udf, sanitize_text
from stratamart.operators.components import find_connected_components
from stratamart.operators.lookup import lookup_join, materialize_if_large
from stratamart.storage.scratch import materialize

HASH_SEED = 42
# Number of blocks in each table's key. At Hamming distance 2, this gives ten tables with keys of 38 or 39 bits.
KEY_BLOCKS = 3
# Buckets with more fingerprints than this are split further instead of joined.
BUCKET_LIMIT = 256
_HASH_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text as a signed integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of `shingle_words` words (or the
    whole text, if shorter) is joined with spaces and hashed with XXH64. An output bit is set if it is set in more than
    half of the shingle hashes, counting duplicates. A text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def hash_slice(strings: pa.Array) -> dict:
        texts = strings.cast(pa.large_binary()).to_pylist()
        return {
            "value": np.frombuffer(
                b"".join(_simhash(text_bytes, shingle_words) for text_bytes in texts),
                np.int64,
            )
        }

    return make_text_udf(hash_slice, "value bigint")(text)["value"]


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in the group) for each document.

    Groups are the connected components formed by linking fingerprints within Hamming distance `max_distance`. Texts
    with no words share a group. Null ids sort last, so `component_id` is null only if every id in the group is null.
    Sharing an id does not by itself put rows in the same group.
    """
    groups_df = _with_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return groups_df.select(
        "identity.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the smallest id per group from `find_near_duplicate_groups`, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.

    The corpus is anti-joined against the rows to drop. If that side fits within the session's broadcast threshold,
    the texts are filtered without a shuffle; otherwise they are shuffled once.
    """
    fingerprints_df = _compute_fingerprints(docs, shingle_words)
    groups_df = _with_group_representatives(fingerprints_df, max_distance).selectExpr(
        "identity", "identity = leader AS leads"
    )
    duplicates_df = materialize(
        groups_df.groupBy("identity", "leads")
        .count()
        .filter("count > 1 OR NOT leads")
        .drop("count")
    )
    packed_df = pack_columns(docs, identity=_row_identity())
    deduped_df = lookup_join(
        packed_df, duplicates_df, "identity", "left_anti", keys_like=fingerprints_df
    )
    duplicate_leaders_df = materialize_if_large(duplicates_df.filter("leads"))
    if not duplicate_leaders_df.isEmpty():
        leader_rows_df = lookup_join(
            packed_df,
            duplicate_leaders_df,
            "identity",
            "left_semi",
            keys_like=fingerprints_df,
        )
        deduped_df = deduped_df.unionByName(leader_rows_df.dropDuplicates(["identity"]))
    return unpack_columns(deduped_df)


def find_similar_pairs(
    fingerprints_df: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Given distinct `fingerprint` values, return each pair (`one`, `other`) within `max_distance` bits once."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    # A bucket with at most `max_distance` free bits cannot be split, and all of its pairs are matches.
    bucket_limit = max(bucket_limit, 2**max_distance)
    tables = [_LshTable(tuple(range(64)))]
    join_keys = ["table", "key"]
    pending_df = fingerprints_df.select("fingerprint", F.lit(0).alias("table"))
    tables_to_split = [0]
    joinable_dfs = []
    while tables_to_split:
        child_tables = [[] for _ in tables]
        for parent in tables_to_split:
            for table in tables[parent].cut(max_distance):
                child_tables[parent].append(
                    {"table": len(tables), "mask": ~_build_bitmask(table.free_bits)}
                )
                tables.append(table)
        entries = F.inline(
            array_literal(child_tables, "array<struct<table: int, mask: bigint>>")[
                F.col("table")
            ]
        )
        keyed_df = pending_df.select("fingerprint", entries).selectExpr(
            "fingerprint", "table", "fingerprint & mask AS key"
        )
        oversized_df = materialize(
            keyed_df.groupBy(join_keys)
            .count()
            .filter(F.col("count") > bucket_limit)
            .select(join_keys)
        )
        tables_to_split = sorted(oversized_df.agg(F.collect_set("table")).first()[0])
        if tables_to_split:
            pending_df = materialize(
                lookup_join(keyed_df, oversized_df, join_keys, "left_semi")
            )
            keyed_df = lookup_join(keyed_df, oversized_df, join_keys, "left_anti")
        joinable_dfs.append(keyed_df)

    left_df, right_df = (
        union_all(joinable_dfs).withColumnRenamed("fingerprint", name)
        for name in ("one", "other")
    )
    diff_bits = F.expr("one ^ other")
    unequal_masks = array_literal(
        [list(map(_build_bitmask, table.unequal)) for table in tables], "array<bigint>"
    )
    is_first_table = F.forall(
        unequal_masks[F.col("table")], lambda mask: diff_bits.bitwiseAND(mask) != 0
    )
    pairs_df = left_df.join(right_df, join_keys).filter(
        F.expr("one < other") & (F.bit_count(diff_bits) <= max_distance)
    )
    return pairs_df.filter(is_first_table).select("one", "other")


@dataclass(frozen=True)
class _LshTable:
    """An LSH table that buckets fingerprints on all bits except `free_bits`.

    A matching pair may share a bucket in several tables, but only the first one emits it. This table is the first
    if and only if the pair differs in every `unequal` block.
    """

    free_bits: tuple[int, ...]
    unequal: tuple[tuple[int, ...], ...] = ()

    def cut(self, max_distance: int) -> Iterator[_LshTable]:
        """Yield child tables with fewer free bits that together emit the same pairs as this table."""
        n_blocks = min(max_distance + KEY_BLOCKS, len(self.free_bits))
        blocks = [
            tuple(block.tolist()) for block in np.array_split(self.free_bits, n_blocks)
        ]
        for key_indices in combinations(range(n_blocks), n_blocks - max_distance):
            free_indices = [i for i in range(n_blocks) if i not in key_indices]
            free_bits = tuple(bit for i in free_indices for bit in blocks[i])
            if all(set(block) & set(free_bits) for block in self.unequal):
                yield _LshTable(
                    free_bits,
                    self.unequal
                    + tuple(blocks[i] for i in free_indices if i < key_indices[-1]),
                )


def _build_bitmask(bits: tuple[int, ...]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _row_identity() -> Column:
    """Build a composite key that distinguishes rows with null or duplicate ids and sorts by id, nulls last.

    The id is kept separate from the hash: across billions of rows, 64-bit collisions would cause false duplicates.
    """
    return F.struct(
        F.isnull("doc_id").alias("is_nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute and materialize each row's `identity` and `fingerprint`."""
    return materialize(
        docs.select(
            alias_columns(
                identity=_row_identity(),
                fingerprint=fingerprint(sanitize_text(), shingle_words),
            )
        )
    )


def _with_group_representatives(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Add a `leader` column holding the smallest `identity` in each row's near-duplicate group."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("identity").alias("leader"))
    )
    roots_df = find_connected_components(
        find_similar_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    root = F.coalesce("root", "fingerprint")
    components_df = materialize(
        distinct_df.join(roots_df, "fingerprint", "left").withColumn("root", root)
    )
    leaders_df = components_df.groupBy("root").agg(F.min("leader").alias("leader"))
    return lookup_join(
        fingerprints_df,
        lookup_join(components_df.drop("leader"), leaders_df, "root").drop("root"),
        "fingerprint",
    )

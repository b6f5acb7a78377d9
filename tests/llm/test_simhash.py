"""Tests for the SimHash pigeonhole join against brute force, and for near-duplicate removal."""

import random

import pytest
from pyspark.sql import functions as F

from stratamart.llm.simhash import find_similar_pairs, drop_near_duplicates, fingerprint
from tests.llm import brute_force
from tests.llm.corpus import documents, collect_ordered_column, generate_text
from tests.support import to_multiset, get_executed_plan, create_df


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 1), (1, 1), (2, 1), (2, 1000), (3, 40)]
)
def test_finds_each_similar_pair_once_regardless_of_bucket_size(
    large_spark, distance, bucket_limit
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [
        rng.sample(rng.choice([range(64), range(58, 64)]), rng.randrange(5))
        for _ in range(700)
    ]
    fingerprints = {
        (rng.choice(centres) ^ sum(1 << bit for bit in bits)) - 2**63
        for bits in bit_flips
    }
    pairs = find_similar_pairs(
        create_df(large_spark, "fingerprint bigint", zip(fingerprints)),
        distance,
        bucket_limit,
    )
    assert to_multiset(pairs) == to_multiset(
        brute_force.find_pairs_within_distance(fingerprints, distance)
    )


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprints_match_reference_for_custom_shingle_sizes_and_long_texts(
    spark, width
):
    texts = [
        "",
        "A b",
        "a b c d e f",
        "tie break",
        "word " * 70_000 + generate_text(random.Random(1), 3000),
    ]
    fingerprints = documents(spark, texts).withColumn(
        "value", fingerprint(F.col("text"), width)
    )
    expected = [brute_force.simhash(text, width) for text in texts]
    assert [
        value % 2**64 for value in collect_ordered_column(fingerprints, "value")
    ] == expected


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(large_spark):
    rng = random.Random(2)
    text_a, text_b, text_c = (generate_text(rng, 3000) for _ in range(3))
    expected = [(1, text_a), (1, text_b), (None, text_c), (7, None)]
    duplicates = [
        (1, text_a),
        (2, f"{text_a} more"),
        (None, text_a.upper()),
        (None, text_c),
        (8, ""),
        (9, " \n"),
    ]
    docs = create_df(
        large_spark,
        "doc_id bigint, text string",
        duplicates + expected + [(3, text_b)] * 50,
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected)


def test_keeps_distinct_rows_with_colliding_row_hashes(large_spark):
    rows = [(None, "abcdefgh"), (int.from_bytes(b"abcdefgh", "little"), None)]
    docs = create_df(large_spark, "doc_id bigint, text string", rows)
    assert len(to_multiset(docs.select(F.xxhash64("doc_id", "text")))) == 1
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(rows)


def test_text_is_not_shuffled_when_duplicates_fit_in_broadcast(spark, tmp_path):
    texts = [generate_text(random.Random(seed), 50) for seed in range(20)]
    documents(spark, texts + texts[:5]).write.parquet(str(tmp_path / "docs"))
    deduplicated = drop_near_duplicates(spark.read.parquet(str(tmp_path / "docs")))
    assert "partitioning(" not in get_executed_plan(deduplicated)
    assert collect_ordered_column(deduplicated, "text") == texts

"""Tests for the mixing exponent solver and per-source sampling quotas."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratamart.llm.mixing import mix_sources, solve_exponent
from tests.support import to_multiset, create_df

SOURCE_SIZES = [9000, 900, 50, 50]


def compute_expected_weights(exponent):
    return [
        size**exponent / sum(other_size**exponent for other_size in SOURCE_SIZES)
        for size in SOURCE_SIZES
    ]


def make_skewed_corpus(spark, partitions=3):
    """Build a corpus whose three sources hold 90%, 9% and 1% of the rows."""
    source_expr = (
        "CASE WHEN id % 10 > 0 THEN 'web' WHEN id % 100 > 0 THEN 'books' END AS source"
    )
    return spark.range(0, 20_000, 1, partitions).selectExpr(
        "id AS doc_id", "repeat('a ', 1 + id % 7) AS text", source_expr
    )


def test_exponent_meets_target_entropy():
    exponent = solve_exponent(Counter(SOURCE_SIZES), 0.8, math.inf, 10_000)
    assert -sum(
        weight * math.log(weight) for weight in compute_expected_weights(exponent)
    ) == pytest.approx(0.8 * math.log(4))
    assert solve_exponent(Counter(SOURCE_SIZES), 0.1, math.inf, 10_000) == 1
    assert solve_exponent(
        Counter(SOURCE_SIZES), 1.0, math.inf, 10_000
    ) == pytest.approx(0, abs=1e-6)


def test_repetition_limit_overrides_target_entropy():
    exponent = solve_exponent(Counter(SOURCE_SIZES), 1.0, 3, 10_000)
    assert compute_expected_weights(exponent)[-1] * 10_000 / 50 == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot be drawn"):
        solve_exponent(Counter(SOURCE_SIZES), 1.0, 3, 30_001)


def test_each_source_meets_quota_with_full_and_partial_epochs(large_spark):
    mixed = (
        mix_sources(make_skewed_corpus(large_spark), budget=30_000)
        .toPandas()
        .fillna({"source": "none"})
    )
    assert (mixed.groupby("source")["n_tokens"].sum() - 10_000).abs().max() <= 3.5
    copy_counts = (
        mixed.groupby(["source", "doc_id"]).size().groupby("source").agg(set).to_dict()
    )
    assert copy_counts == {"web": {1}, "books": {1, 2}, "none": {12, 13}}
    prefix_tokens = mixed[mixed.position < 0.2].groupby("source")["n_tokens"].sum()
    assert prefix_tokens.between(1700, 2300).all()
    ids_by_epoch = [
        list(group.doc_id)
        for _, group in mixed[mixed.source == "none"]
        .sort_values("position")
        .groupby("epoch")
    ]
    assert ids_by_epoch[0] != ids_by_epoch[1] and sorted(ids_by_epoch[0]) == sorted(
        ids_by_epoch[1]
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    baseline, repartitioned, reseeded = (
        to_multiset(
            mix_sources(make_skewed_corpus(spark, partitions), 0.6, seed=seed),
            "doc_id",
            "epoch",
            "position",
        )
        for partitions, seed in ((1, 0), (5, 0), (5, 1))
    )
    assert baseline == repartitioned != reseeded


def test_balanced_mixture_only_drops_sources_without_tokens(spark):
    rows = [
        *[(1, "", "a", 5)] * 2,
        (None, None, "a", None),
        (2, "", "b", 9),
        (3, "", "b", -4),
        (4, "", "c", 0),
    ]
    docs = create_df(spark, "doc_id int, text string, source string, size int", rows)
    assert to_multiset(
        mix_sources(docs, 0.9, tokens=F.col("size")), *docs.columns
    ) == to_multiset(rows[:-1])


def test_plan_has_no_shuffle_or_python_udf(spark, tmp_path, capsys):
    make_skewed_corpus(spark).write.parquet(str(tmp_path / "docs"))
    mix_sources(spark.read.parquet(str(tmp_path / "docs"))).explain()
    plan = capsys.readouterr().out
    assert not any(
        keyword in plan for keyword in ("partitioning(", "Python", "Arrow", "RDD")
    )

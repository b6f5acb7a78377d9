"""Tests for sharding with skewed groups, duplicate rows and fewer rows than shards."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stratamart.llm.sharding import assign_shards, record_bytes, write_shards
from tests.llm.corpus import documents
from tests.support import to_multiset


def make_skewed_corpus(spark, doc_id_expr="id", partitions=4):
    """Build a corpus where a third of the rows share one text and the rest are duplicate pairs of widely varying length."""
    text_expr = "if(id % 3 = 0, repeat('copy', 50), repeat(string(id div 3), 1 + id div 3 % 90)) AS text"
    return spark.range(0, 30_000, 1, partitions).selectExpr(
        f"{doc_id_expr} AS doc_id", text_expr
    )


@pytest.mark.parametrize("doc_id", ["id", "if(id % 3 = 0, NULL, id)"])
def test_shards_and_tasks_stay_balanced_under_skew(large_spark, doc_id):
    docs = make_skewed_corpus(large_spark, doc_id)
    sharded = (
        assign_shards(docs, 6)
        .withColumns({"size": record_bytes(), "task": F.spark_partition_id()})
        .toPandas()
    )
    assert len(sharded) == 30_000
    for group_column in ("shard", "task"):
        sizes = sharded.groupby(group_column)["size"].sum()
        assert sizes.max() < 1.05 * sizes.min()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard")["slot"]
    )
    assert (sharded.groupby("text")["shard"].nunique() > 1).sum() == 1


def test_shard_assignment_depends_on_seed_but_not_on_partitioning(spark):
    baseline, repartitioned, reseeded = (
        to_multiset(
            assign_shards(
                make_skewed_corpus(spark, partitions=partitions), 5, seed=seed
            ),
            "doc_id",
            "shard",
            "slot",
        )
        for partitions, seed in ((1, 0), (7, 0), (7, 1))
    )
    assert baseline == repartitioned != reseeded


def test_assigns_one_shard_per_row_when_fewer_rows_than_shards(spark):
    sharded = assign_shards(documents(spark, [None, "", "x" * 100]), 24)
    assert to_multiset(sharded, "shard", "slot") == to_multiset(
        [(0, 0), (1, 0), (2, 0)]
    )


def test_shuffles_once_without_python_udf_and_writes_in_slot_order(
    large_spark, tmp_path, capsys
):
    sharded = assign_shards(make_skewed_corpus(large_spark), 3)
    sharded.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD")
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written = (
        large_spark.read.parquet(str(tmp_path / "shards"))
        .select("_metadata.file_path", "slot")
        .toPandas()
    )
    assert (
        len(written) == 30_000
        and written.groupby("file_path")["slot"].diff().dropna().eq(1).all()
    )


def test_seeded_write_deterministically_separates_duplicates_within_files(
    spark, tmp_path
):
    sharded = assign_shards(
        spark.range(3000).selectExpr(
            "id % 1000 AS doc_id", "string(id % 1000) AS text"
        ),
        2,
    )

    def write_and_read_ids(name, seed):
        write_shards(sharded, str(tmp_path / name), seed)
        return pq.read_table(sorted((tmp_path / name).glob("*/*.parquet")))[
            "doc_id"
        ].to_numpy()

    by_slot = write_and_read_ids("by_slot", None)
    shuffled = write_and_read_ids("scattered", 0)
    rerun = write_and_read_ids("again", 0)
    assert sorted(shuffled) == sorted(by_slot) and list(shuffled) == list(rerun)
    assert (by_slot[1:] == by_slot[:-1]).sum() == 2000 and (
        shuffled[1:] == shuffled[:-1]
    ).sum() < 50

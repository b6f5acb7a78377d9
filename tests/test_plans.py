"""Tests for scans, shuffles and partition skew in the heaviest jobs when no table is small enough to broadcast."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from stratamart.analytics.customers import join_customers_as_of
from stratamart.operators.star import merge_facts, resolve_sales, with_sale_dates
from stratamart.quality.checks import gold_checks, silver_checks
from stratamart.sources.extract import Extract
from tests.support import to_multiset, get_executed_plan, create_df


@pytest.fixture
def extract(large_spark, data_dir):
    large_spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return Extract(large_spark, data_dir / "sf0.001")


@pytest.fixture
def sampled(spark, monkeypatch):
    """Record the optimized plan of each DataFrame sampled for hot key detection."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_sample = dataframe_cls.sample

    def sample_spy(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", sample_spy)
    return plans


def count_fact_scans(df):
    """Count the fact table scans in the executed plan, excluding row-count scans that read no columns."""
    return sum(
        "fact_sales.parquet" in line and "struct<>" not in line
        for line in get_executed_plan(df).splitlines()
    )


def test_facts_missing_from_bronze_do_not_cause_partition_skew(large_spark):
    def make_table(num_rows, *exprs):
        return large_spark.range(0, num_rows, 1, 4).selectExpr(*exprs)

    id_exprs = [f"id % 5000 AS {name}_id" for name in ("customer", "product", "store")]
    sk_exprs = [f"id % 5000 AS {name}_sk" for name in ("customer", "product", "store")]
    star_tables = {
        "dim_customer": make_table(5000, id_exprs[0], sk_exprs[0], "1 AS is_active"),
        "dim_product": make_table(5000, id_exprs[1], sk_exprs[1], "2.50 AS unit_price"),
        "dim_store": make_table(5000, id_exprs[2], sk_exprs[2]),
        "fact_sales": make_table(
            100_000,
            "id AS sales_sk",
            "id AS transaction_id",
            *sk_exprs,
            "1 quantity",
            "2.50 amount",
            "date(NULL) txn_date",
        ),
    }
    sales_df = make_table(
        25_000,
        "id + 80000 AS transaction_id",
        *id_exprs,
        "1 AS quantity",
        "'' AS txn_date",
        "1 AS ingested_at",
    )
    merged_df = merge_facts(
        sales_df,
        star_tables,
        create_df(large_spark, "transaction_id bigint, sales_sk bigint", []),
    )
    partition_sizes = to_multiset(merged_df.select(F.spark_partition_id()))
    assert (
        partition_sizes.total() == 105_000
        and max(partition_sizes.values()) < 105_000 / 8
    )


def test_three_lookups_share_one_sample(extract, sampled):
    resolve_sales(with_sale_dates(extract["raw_sales"]), extract)
    assert len(sampled) == 1


def test_as_of_lookup_joins_facts_to_customers_once(extract, sampled):
    joined_df = join_customers_as_of(extract["fact_sales"], extract["dim_customer"])
    assert len(sampled) == 1 and "Join" not in sampled[0]
    assert count_fact_scans(joined_df) == 1
    assert (
        get_executed_plan(joined_df).count("Exchange hashpartitioning(customer_sk") == 2
    )


def test_row_and_referential_integrity_checks_share_one_fact_scan(extract):
    star_tables = dict(extract)
    assert count_fact_scans(silver_checks(star_tables)) == 2
    assert (
        count_fact_scans(
            gold_checks(star_tables, star_tables, date(2020, 1, 1), date(2024, 1, 1))
        )
        == 1
    )

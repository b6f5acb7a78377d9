"""Approximate aggregations using sketches: bounded-size, mergeable summaries that tasks build independently."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns
from stratamart.functions.dates import truncate_to_month
from stratamart.operators.lookup import lookup_join
from stratamart.schemas import MONEY, Tables

# 2 ** 14 registers: at most 16 KB per sketch and a standard error of 0.8%.
BUYER_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Frequent-items sketch capacity. Keeps the count error, as a fraction of all rows, well below COUNT_ERROR.
MAX_TRACKED_IDS = 6000
COUNT_ERROR = 0.001
# Per-task sketches are pre-aggregated into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 512


def build_buyer_sketches(tables: Tables) -> DataFrame:
    """Build a HyperLogLog sketch of buyers and count sales for each region and month."""
    facts = tables["fact_sales"].filter("txn_date IS NOT NULL")
    purchases = lookup_join(
        facts,
        tables["dim_customer"].select("customer_sk", "customer_id"),
        "customer_sk",
        "inner",
    )
    return (
        lookup_join(
            purchases,
            tables["dim_store"].select("store_sk", "region"),
            "store_sk",
            keys_like=facts,
        )
        .groupBy("region", truncate_to_month("txn_date").alias("txn_month"))
        .agg(
            *alias_columns(
                sale_count=F.count("*"),
                sketch=F.hll_sketch_agg("customer_id", BUYER_SKETCH_BITS),
            )
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by region and month, region, month and overall from `build_buyer_sketches` output."""
    grains = F.lit(["region_month", "region", "month", "all"])
    merged = sketches.cube("region", "txn_month").agg(
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
        F.sum("sale_count").alias("sale_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )
    return merged.select("grain", "region", "txn_month", "sale_count", "buyers")


def estimate_amount_quantiles(tables: Tables) -> DataFrame:
    """Compute the exact min and max and the approximate percentiles of sale amounts per category."""
    facts = tables["fact_sales"].filter("amount IS NOT NULL")
    # Integer cents are exact in the sketch's floating-point format, so each quantile is an observed amount.
    quantile_cents = F.percentile_approx(
        F.expr("bigint(amount * 100)"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = {
        name: F.expr(f"cents[{index}] * 0.01BD").cast(MONEY)
        for index, name in enumerate(QUANTILES)
    }
    return (
        lookup_join(
            facts, tables["dim_product"].select("product_sk", "category"), "product_sk"
        )
        .groupBy("category")
        .agg(
            *alias_columns(
                sale_count=F.count("*"),
                min_amount=F.min("amount"),
                max_amount=F.max("amount"),
                cents=quantile_cents,
            )
        )
        .withColumns(quantiles)
        .drop("cents")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find ids that make up at least `min_share` of a column's non-null rows, such as shared accounts and defaults.

    A single scan builds a frequent-items sketch per column, and only sketches are shuffled. There are no false
    negatives, but ids less than 2 * COUNT_ERROR below `min_share` may be false positives.
    """
    share_threshold = min_share - COUNT_ERROR
    sketch_exprs = [
        f"approx_top_k_accumulate({name}, {MAX_TRACKED_IDS}) AS {name}_sketch"
        for name in columns
    ]
    count_exprs = [f"count({name}) AS {name}_rows" for name in columns]
    stack_args = ", ".join(f"'{name}', {name}_sketch, {name}_rows" for name in columns)
    # The sketch counts null as an item, so reserve an extra slot for it.
    top_k = math.ceil(1 / share_threshold) + 1
    return (
        df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(*map(F.expr, sketch_exprs + count_exprs))
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, sketch, rows)"
        )
        .groupBy("column_name")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (natural_id, estimated_rows)",
            "total_rows",
        )
        .filter(
            F.isnotnull("natural_id")
            & (F.col("estimated_rows") >= F.col("total_rows") * share_threshold)
        )
    )

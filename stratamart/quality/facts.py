"""Audits of the fact table against its dimensions and against Bronze."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, union_all
from stratamart.functions.dates import truncate_to_month, is_in_date_range
from stratamart.functions.numbers import sum_amounts, total
from stratamart.functions.text import concat_matching_labels
from stratamart.operators.latest import get_latest_per_id
from stratamart.operators.lookup import lookup_join_by_id
from stratamart.operators.star import (
    join_dimensions,
    has_null_dimension_key,
    with_natural_keys,
    with_sale_dates,
)
from stratamart.schemas import (
    AMOUNT_TOLERANCE,
    DIMENSIONS,
    MONEY_TOTAL,
    Dimension,
    Tables,
)


def has_invalid_amount() -> Column:
    """Return whether a fact's amount is null, zero or negative."""
    return F.expr("amount IS NULL OR amount <= 0")


def fact_failure_conditions(first_day: date, last_day: date) -> dict[str, Column]:
    """Return the row-level conditions that make a fact invalid for Gold, by check name. They are never null."""
    return {
        "null_keys": has_null_dimension_key(),
        "amount_not_positive": has_invalid_amount(),
        "date_range": ~is_in_date_range(F.col("txn_date"), first_day, last_day),
    }


def is_invalid_fact(first_day: date, last_day: date) -> Column:
    """Return whether a fact matches any of `fact_failure_conditions`."""
    return F.greatest(*fact_failure_conditions(first_day, last_day).values())


def with_rejection_reasons(star: Tables, first_day: date, last_day: date) -> DataFrame:
    """Add `reasons` to the facts: which of amount, date, customer, product and store are invalid, or null if none."""
    facts = star["fact_sales"]
    conditions = fact_failure_conditions(first_day, last_day)
    known_key_dfs = [
        star[dimension.table]
        .select(dimension.surrogate_key)
        .distinct()
        .withColumn(dimension.name, F.lit(True))
        for dimension in DIMENSIONS
    ]
    reasons = {
        "amount": conditions["amount_not_positive"],
        "date": conditions["date_range"],
    }
    reasons |= {dimension.name: F.isnull(dimension.name) for dimension in DIMENSIONS}
    return join_dimensions(facts, *known_key_dfs).select(
        *facts.columns, concat_matching_labels(reasons).alias("reasons")
    )


def find_orphan_keys(star: Tables) -> DataFrame:
    """Return each foreign key missing from its dimension, including null, with its fact count and total amount.

    Facts are aggregated by key before joining a large dimension to avoid skew from hot keys. If the dimension is
    small enough to broadcast, Spark pushes the join below the aggregation and shuffles only the orphans.
    """

    def find_dimension_orphans(dimension: Dimension) -> DataFrame:
        key = dimension.surrogate_key
        aggregates = alias_columns(
            fact_rows=F.count("*"),
            total_amount=sum_amounts("amount"),
            first_date=F.min("txn_date"),
            last_date=F.max("txn_date"),
        )
        orphans_df = (
            star["fact_sales"]
            .groupBy(key)
            .agg(*aggregates)
            .join(star[dimension.table], key, "left_anti")
        )
        return orphans_df.withColumnRenamed(key, "missing_sk").select(
            F.lit(dimension.name).alias("dimension_name"), "*"
        )

    return union_all(map(find_dimension_orphans, DIMENSIONS))


def find_amount_mismatches(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return facts whose amount is null or differs from quantity times unit price, with the expected amount."""
    prices_df = products.filter("unit_price IS NOT NULL").select(
        "product_sk", "product_id", "unit_price"
    )
    difference = F.col("difference")
    mismatch_type = (
        F.when(difference.isNull(), "missing")
        .when(difference > 0, "too_high")
        .otherwise("too_low")
    )
    return (
        lookup_join_by_id(
            facts.filter("quantity IS NOT NULL"), prices_df, "product_sk", "inner"
        )
        .withColumn(
            "expected_amount", F.expr("quantity * unit_price").cast(MONEY_TOTAL)
        )
        .withColumn("difference", F.expr("amount - expected_amount").cast(MONEY_TOTAL))
        .filter(difference.isNull() | (F.abs(difference) > AMOUNT_TOLERANCE))
        .withColumn("problem", mismatch_type)
        .select(
            "sales_sk",
            "transaction_id",
            "product_id",
            "problem",
            "amount",
            "expected_amount",
            "difference",
        )
    )


def reconcile_with_bronze(raw_sales: DataFrame, star: Tables) -> DataFrame:
    """Count the transactions per month that match, differ, or exist only in Bronze or only in the fact table."""
    facts = with_natural_keys(star["fact_sales"], star)
    sales = with_sale_dates(get_latest_per_id(raw_sales, "transaction_id"))
    compared_fields = F.expr(
        "struct(quantity, txn_date, struct(customer_id, product_id, store_id) AS ids)"
    )
    status_sql = """CASE
        WHEN fact IS NULL THEN 'only_bronze'
        WHEN bronze IS NULL THEN 'only_fact'
        WHEN bronze.quantity IS DISTINCT FROM fact.quantity THEN 'quantity_differs'
        WHEN bronze.txn_date IS DISTINCT FROM fact.txn_date THEN 'date_differs'
        WHEN bronze.ids IS DISTINCT FROM fact.ids THEN 'ids_differ'
        ELSE 'equal'
    END"""
    return (
        sales.select("transaction_id", compared_fields.alias("bronze"))
        .join(
            facts.select("transaction_id", compared_fields.alias("fact")),
            "transaction_id",
            "full",
        )
        .groupBy(
            *alias_columns(
                txn_month=truncate_to_month(
                    F.coalesce("fact.txn_date", "bronze.txn_date")
                ),
                verdict=F.expr(status_sql),
            )
        )
        .agg(
            F.count("*").alias("transaction_count"),
            total("bronze.quantity").alias("bronze_quantity"),
            total("fact.quantity").alias("fact_quantity"),
        )
    )


def audit_sample(facts: DataFrame, per_store: int = 20, seed: int = 0) -> DataFrame:
    """Return a random sample of facts stratified by store, with sampling weights.

    Facts are ranked by a hash of their key, so the sample is deterministic for a given table and seed. Spark
    applies the rank limit in every task before the shuffle, so no task receives all of a large store's rows.
    """
    sample_window = Window.partitionBy("store_sk").orderBy(
        F.xxhash64(F.lit(seed), "sales_sk"), "sales_sk"
    )
    sample_df = facts.withColumn(
        "sample_no", F.row_number().over(sample_window)
    ).filter(F.col("sample_no") <= per_store)
    strata_df = facts.groupBy(F.col("store_sk").alias("stratum")).agg(
        F.count("*").alias("stratum_rows")
    )
    return (
        sample_df.join(strata_df, F.expr("store_sk <=> stratum"))
        .withColumn(
            "weight", F.col("stratum_rows") / F.least("stratum_rows", F.lit(per_store))
        )
        .select(
            "store_sk",
            "sample_no",
            "sales_sk",
            "transaction_id",
            "amount",
            "stratum_rows",
            "weight",
        )
    )

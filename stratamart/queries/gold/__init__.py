"""Queries that publish and validate the Gold layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.frames import union_all
from stratamart.functions.numbers import sum_amounts
from stratamart.plans import gold
from stratamart.plans.gates import check_gold
from stratamart.plans.silver import load_facts, load_silver
from stratamart.plans.summaries import month_summary, star_summary
from stratamart.quality.checks import measure_publication_drift
from stratamart.quality.facts import is_invalid_fact
from stratamart.queries.sandbox import RUN_DATE, open_sandbox
from stratamart.schemas import BRONZE, FIRST_TRADING_DAY, STAR
from stratamart.sources.extract import Extract
from stratamart.storage.table import Table


def gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the four Gold tables with copies of Silver and summarize their contents."""
    warehouse = open_sandbox(spark, folder, STAR, catalog=True)
    gold.publish_gold(warehouse)
    return star_summary(warehouse.read_layer("gold")).drop("unresolved_rows")


def gold_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Gold and return the recorded results of its eleven quality checks."""
    warehouse = open_sandbox(spark, folder, STAR)
    gold.publish_gold(warehouse)
    return check_gold(warehouse, FIRST_TRADING_DAY, RUN_DATE).results


def gold_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure row-level drift per table between yesterday's Gold and today's Silver load."""
    warehouse = open_sandbox(spark, folder, [*BRONZE, *STAR])
    gold.publish_gold(warehouse)
    load_silver(warehouse, RUN_DATE)
    return measure_publication_drift(
        warehouse.read_layer("gold"), warehouse.read_layer("silver")
    )


def gold_publish_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Route each fact to Gold or quarantine and return its destination and any quarantine reasons."""
    warehouse = open_sandbox(spark, folder, STAR)
    gold.publish_with_quarantine(warehouse, FIRST_TRADING_DAY, RUN_DATE)
    outputs = {
        "gold": warehouse.gold("fact_sales"),
        "quarantine": warehouse.table(gold.QUARANTINED_FACTS_TABLE),
    }
    routed = union_all(
        table.read().withColumn("destination", F.lit(name))
        for name, table in outputs.items()
    )
    return routed.select("sales_sk", "transaction_id", "destination", "reasons")


def gold_versioned_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data visible to readers after each of three write-audit-publish attempts and a rollback.

    The release candidates are the valid facts before 2023, all valid facts, and all facts, in that order.
    """
    facts = Extract(spark, folder)["fact_sales"]
    is_invalid = is_invalid_fact(FIRST_TRADING_DAY, RUN_DATE)
    table = open_sandbox(spark, folder).gold("fact_sales")
    valid = facts.filter(~is_invalid)
    steps = []
    for step_no, candidate in enumerate(
        [valid.filter(F.col("txn_date") < date(2023, 1, 1)), valid, facts], start=1
    ):
        release = gold.write_audit_publish(table, candidate, step_no, is_invalid)
        steps.append(
            _summarize_release_step(
                table, step_no, "PUBLISHED" if release.published else "REFUSED", release
            )
        )
    gold.roll_back(table)
    return union_all(
        [*steps, _summarize_release_step(table, len(steps) + 1, "ROLLED_BACK", None)]
    )


def gold_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Report the changes from today's fact load per monthly Gold partition, and whether it was rewritten."""
    warehouse = open_sandbox(spark, folder, ["raw_sales", *STAR])
    gold.refresh_monthly_facts(warehouse)
    load_facts(warehouse)
    changes = gold.refresh_monthly_facts(warehouse)
    return month_summary(gold.monthly_facts_table(warehouse).read(), changes)


def sales_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as one denormalized sales table, partitioned by month, and return it."""
    return gold.export_wide_sales(open_sandbox(spark, folder, STAR), "silver")


def _summarize_release_step(
    table: Table, step_no: int, outcome: str, release: gold.ReleaseResult | None
) -> DataFrame:
    return table.read().agg(
        F.lit(step_no).alias("step_no"),
        F.lit(outcome).alias("outcome"),
        F.lit(release and release.candidate_rows)
        .cast("bigint")
        .alias("candidate_rows"),
        F.lit(release and release.bad_rows).cast("bigint").alias("bad_rows"),
        F.lit(gold.get_current_release(table)).alias("visible_version"),
        F.count("*").alias("visible_rows"),
        sum_amounts("amount").alias("visible_amount"),
    )

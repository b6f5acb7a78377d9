"""Publish Silver to Gold as full copies, with invalid facts quarantined, through write-audit-publish, or by month."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.analytics.estimates import build_buyer_sketches
from stratamart.analytics.sales import denormalize_sales
from stratamart.frames import get_row_counts
from stratamart.functions.dates import truncate_to_month
from stratamart.operators.merge import diff_snapshots
from stratamart.quality.facts import with_rejection_reasons
from stratamart.schemas import DIMENSIONS, STAR
from stratamart.session import run_in_parallel
from stratamart.storage.table import Parts, Table
from stratamart.storage.warehouse import Warehouse

QUARANTINED_FACTS_TABLE = "quarantine/fact_sales"
CHANGE_FEED_TABLE = "gold/fact_sales_changes"
BUYER_SUMMARIES_TABLE = "gold/buyer_summaries"
WIDE_EXPORT_TABLE = "exports/sales_wide"


def publish_gold(warehouse: Warehouse) -> None:
    """Overwrite each Gold table with a copy from Silver. Readers see the previous version until the copy completes."""
    run_in_parallel(
        warehouse.spark, [partial(_copy_to_gold, warehouse, name) for name in STAR]
    )


def publish_with_quarantine(
    warehouse: Warehouse, first_day: date, last_day: date
) -> None:
    """Publish the dimensions and the facts that pass the Gold row checks; quarantine the rest with reasons.

    A single pass splits the facts into valid and rejected rows, and only the rejected rows are reread to attach their
    reasons. Neither output is committed unless their staged row counts add up to the Silver row count.
    """
    star = warehouse.read_layer("silver")
    gold = warehouse.gold("fact_sales")
    quarantine = warehouse.table(QUARANTINED_FACTS_TABLE)

    def stage_facts() -> tuple[Parts, Parts]:
        staged_parts = gold.stage_pieces(
            with_rejection_reasons(star, first_day, last_day), F.isnull("reasons")
        )
        valid_parts = {
            part: folder for part, folder in staged_parts.items() if part == "true"
        }
        rejected = gold.read_parts(
            {
                part: folder
                for part, folder in staged_parts.items()
                if part not in valid_parts
            }
        )
        quarantine_parts = quarantine.stage(
            with_rejection_reasons(
                {**star, "fact_sales": rejected}, first_day, last_day
            )
        )
        quarantined = quarantine.read_parts(quarantine_parts)
        counts = get_row_counts(
            {
                "silver": star["fact_sales"],
                "gold": gold.read_parts(valid_parts),
                "set_aside": quarantined,
            }
        )
        if difference := counts["gold"] + counts["set_aside"] - counts["silver"]:
            raise RuntimeError(
                f"published and quarantined facts differ from Silver by {difference:+} rows"
            )
        return quarantine_parts, valid_parts

    copy_jobs = [
        partial(_copy_to_gold, warehouse, dimension.table) for dimension in DIMENSIONS
    ]
    quarantine_parts, valid_parts = run_in_parallel(
        warehouse.spark, [stage_facts, *copy_jobs]
    )[0]
    quarantine.commit(quarantine_parts)
    gold.commit(valid_parts)


@dataclass(frozen=True)
class ReleaseResult:
    """The audit result for a release candidate."""

    candidate_rows: int
    bad_rows: int

    @property
    def published(self) -> bool:
        return self.bad_rows == 0


def write_audit_publish(
    table: Table, candidate: DataFrame, release: int, is_invalid: Column
) -> ReleaseResult:
    """Stage the candidate without exposing it to readers, audit the staged data, and publish if no row is invalid."""
    staged_parts = table.stage(candidate)
    result = ReleaseResult(
        *table.read_parts(staged_parts)
        .agg(F.count("*"), F.count_if(is_invalid))
        .first()
    )
    if result.published:
        table.commit(staged_parts, {"release": release, "replaces": table.head.number})
    return result


def get_current_release(table: Table) -> int | None:
    """Return the published release number, or None if the table's last write was not a release."""
    return table.head.note.get("release")


def roll_back(table: Table) -> None:
    """Restore the version that the current release replaced. No data is copied."""
    previous_version = table.head.note.get("replaces")
    if not previous_version:
        raise LookupError(f"{table.location} has no earlier release")
    table.restore(previous_version)


def monthly_facts_table(warehouse: Warehouse) -> Table:
    """Return the Gold fact table partitioned by `txn_month`. Facts with a null date have their own partition."""
    return warehouse.table("gold/fact_sales_by_month", partition_by="txn_month")


def refresh_monthly_facts(warehouse: Warehouse) -> DataFrame:
    """Sync `monthly_facts_table` with Silver, overwriting only the changed partitions, and return the changes.

    The changes are also appended to a change feed, except on the initial load, where the table itself is the feed.
    """
    table = monthly_facts_table(warehouse)
    facts = (
        warehouse.silver("fact_sales")
        .read()
        .withColumn("txn_month", truncate_to_month("txn_date"))
    )
    if not table.exists:
        table.replace(facts)
        return table.read().withColumn("change", F.lit("added"))
    changes = warehouse.table(CHANGE_FEED_TABLE).log(
        diff_snapshots(table.read(), facts, "sales_sk"), table
    )
    months = [
        row[0]
        for row in changes.select("txn_month")
        .distinct()
        .selectExpr("string(txn_month)")
        .collect()
    ]
    if months:
        in_changed_month = F.col("txn_month").isin(
            [F.lit(month).cast("date") for month in months if month]
        )
        table.replace_partitions(
            facts.filter(in_changed_month | (F.isnull("txn_month") & (None in months))),
            months,
        )
    return changes


def export_wide_sales(warehouse: Warehouse, layer: str = "gold") -> DataFrame:
    """Rebuild and return the denormalized reporting export, partitioned by month, from the layer's star schema."""
    table = warehouse.table(WIDE_EXPORT_TABLE, partition_by="txn_month")
    table.replace(denormalize_sales(warehouse.read_layer(layer)))
    return table.read()


def store_buyer_summaries(warehouse: Warehouse, layer: str = "gold") -> DataFrame:
    """Rebuild the stored buyer sketches from the layer's star schema and return them."""
    table = warehouse.table(BUYER_SUMMARIES_TABLE)
    table.replace(build_buyer_sketches(warehouse.read_layer(layer)))
    return table.read()


def _copy_to_gold(warehouse: Warehouse, name: str) -> None:
    warehouse.gold(name).copy_from(warehouse.silver(name))

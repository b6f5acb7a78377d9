"""Data quality gates for each layer. Each records all its results; call `enforce()` on the report to raise on failure.

With `new_sales_only`, a gate skips sales that were already stored when it last passed, provided no dimension key has
been removed since. This suits append-only tables, whose history retains old prices and is too large to validate on
every run.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import union_all
from stratamart.operators.lookup import filter_by_key_range
from stratamart.plans.fact_ranges import newly_priced
from stratamart.quality.checks import bronze_checks, gold_checks, silver_checks
from stratamart.quality.gate import GateReport, record_gate
from stratamart.schemas import DIMENSIONS, Dimension, Tables, columns
from stratamart.storage.scratch import scratch_scope
from stratamart.storage.table import Parts, Table
from stratamart.storage.warehouse import Warehouse

# Builds a gate's check results from the sales parts added since it last passed and all the parts to validate.
Checks = Callable[[Parts, Parts], DataFrame]
# Maps each dimension's table name to its maximum surrogate key and a checksum of its keys.
KeyFingerprints = dict[str, list]


def check_bronze(warehouse: Warehouse, new_sales_only: bool = False) -> GateReport:
    """Run `bronze_checks` on the stored Bronze tables."""
    table = warehouse.bronze("raw_sales")

    def build_checks(new_parts: Parts, parts_to_check: Parts) -> DataFrame:
        sales = None
        if validated_parts := {
            part: folder
            for part, folder in table.head.parts.items()
            if part not in parts_to_check
        }:
            # A new sale can duplicate the transaction id of one that was already validated.
            sales = table.read_parts(parts_to_check)
            sales = sales.unionByName(
                filter_by_key_range(
                    table.read_parts(validated_parts), sales, "transaction_id"
                )
            )
        return bronze_checks(warehouse.read_layer("bronze"), sales)

    return _run_gate(warehouse, "bronze", table, build_checks, new_sales_only)


def check_silver(
    warehouse: Warehouse, adjacent_versions: bool = False, new_sales_only: bool = False
) -> GateReport:
    """Run `silver_checks` on the stored Silver tables."""
    table = warehouse.silver("fact_sales")

    def build_checks(new_parts: Parts, parts_to_check: Parts) -> DataFrame:
        newly_priced_facts = (
            table.read_parts(newly_priced(new_parts)) if new_sales_only else None
        )
        star = {
            **warehouse.read_layer("silver"),
            "fact_sales": table.read_parts(parts_to_check),
        }
        return silver_checks(star, adjacent_versions, newly_priced_facts)

    return _run_gate(warehouse, "silver", table, build_checks, new_sales_only)


def check_gold(
    warehouse: Warehouse, first_day: date, last_day: date, new_sales_only: bool = False
) -> GateReport:
    """Run `gold_checks` on the published tables, whose sales must be dated from `first_day` to `last_day`."""
    table = warehouse.gold("fact_sales")

    def build_checks(new_parts: Parts, parts_to_check: Parts) -> DataFrame:
        gold = warehouse.read_layer("gold")
        silver = warehouse.read_layer("silver")
        return gold_checks(
            gold, silver, first_day, last_day, table.read_parts(parts_to_check)
        )

    return _run_gate(warehouse, "gold", table, build_checks, new_sales_only)


def _run_gate(
    warehouse: Warehouse,
    layer: str,
    sales: Table,
    build_checks: Checks,
    new_sales_only: bool,
) -> GateReport:
    gate_name = f"{layer}_gate"
    with scratch_scope(warehouse.spark):
        if not new_sales_only:
            return record_gate(
                warehouse, gate_name, build_checks(sales.head.parts, sales.head.parts)
            )
        checkpoint = warehouse.table(f"control/last_pass/{gate_name}", columns())
        new_parts = sales.parts_since(checkpoint.head.note.get("version", 0))
        fingerprints, keys_removed = _compute_key_fingerprints(
            warehouse.read_layer(layer), checkpoint.head.note.get("keys", {})
        )
        report = record_gate(
            warehouse,
            gate_name,
            build_checks(new_parts, sales.head.parts if keys_removed else new_parts),
        )
    if not report.failed_checks:
        checkpoint.commit({}, {"version": sales.head.number, "keys": fingerprints})
    return report


def _compute_key_fingerprints(
    tables: Tables, previous: KeyFingerprints
) -> tuple[KeyFingerprints, bool]:
    """Return the key fingerprints of the dimensions in `tables`, and whether any previously seen keys have changed.

    New keys are greater than all existing ones, so only a removed key changes the checksum up to the previous maximum.
    """

    def compute_fingerprint(dimension: Dimension) -> DataFrame:
        key, (previous_max, previous_checksum) = F.col(
            dimension.surrogate_key
        ), previous.get(dimension.table, (None, None))
        has_changed = ~F.bit_xor(
            F.when(key <= previous_max, F.xxhash64(key))
        ).eqNullSafe(previous_checksum)
        aggregations = [
            F.lit(dimension.table),
            F.array(F.max(key), F.bit_xor(F.xxhash64(key))),
            has_changed,
        ]
        return (
            tables[dimension.table]
            .agg(*aggregations)
            .toDF("table", "mark", "has_changed")
        )

    fingerprints = [
        compute_fingerprint(dimension)
        for dimension in DIMENSIONS
        if dimension.table in tables
    ]
    rows = union_all(fingerprints).collect() if fingerprints else []
    return {row.table: row.mark for row in rows}, any(row.has_changed for row in rows)

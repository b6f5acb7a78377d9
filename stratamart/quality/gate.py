"""Record quality gate results and stop the pipeline on failure."""

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, TimestampType

from stratamart.schemas import BIGINT, TEXT, columns
from stratamart.storage.journal import Journal
from stratamart.storage.warehouse import Warehouse

GATE_RESULTS_SCHEMA = columns(
    gate=TEXT,
    checked_at=TimestampType(),
    check_name=TEXT,
    status=TEXT,
    measures=MapType(TEXT, BIGINT),
)


class GateFailure(RuntimeError):
    """Raised when a quality gate has failed checks and downstream steps must not run."""

    def __init__(self, gate: str, failed_checks: list[str]):
        super().__init__(f"{gate} failed: {', '.join(failed_checks)}")
        self.gate = gate
        self.failed_checks = failed_checks


@dataclass(frozen=True)
class GateReport:
    """A gate's recorded outcome. `results` has one row per check and is materialized, so it is cheap to reuse."""

    gate: str
    results: DataFrame
    failed_checks: list[str]

    def enforce(self) -> None:
        """Raise GateFailure if any check failed."""
        if self.failed_checks:
            raise GateFailure(self.gate, self.failed_checks)


def gate_results(warehouse: Warehouse) -> Journal:
    """Return the journal of all gate results recorded in the warehouse."""
    return warehouse.journal("gate_results", GATE_RESULTS_SCHEMA)


def record_gate(warehouse: Warehouse, gate: str, checks: DataFrame) -> GateReport:
    """Run all of a gate's checks, so that every failure is reported, and persist the results.

    `checks` has one row per check: a `status`, text columns that identify the check, and count columns.
    """
    results = checks.toArrow()
    label_cols = [
        field.name
        for field in checks.schema
        if field.dataType == TEXT and field.name != "status"
    ]
    count_cols = [field.name for field in checks.schema if field.dataType != TEXT]
    checked_at = datetime.now(timezone.utc)
    records = [
        {
            "gate": gate,
            "checked_at": checked_at.isoformat(),
            "check_name": ".".join(result[label] for label in label_cols),
            "status": result["status"],
            "measures": {name: result[name] for name in count_cols},
        }
        for result in results.to_pylist()
    ]
    gate_results(warehouse).record(f"{checked_at:%Y%m%dT%H%M%S%f}-{gate}", records)
    failed_checks = sorted(
        record["check_name"] for record in records if record["status"] == "FAIL"
    )
    return GateReport(gate, warehouse.spark.createDataFrame(results), failed_checks)


def with_status(checks: DataFrame) -> DataFrame:
    """Add a `status` column: 'PASS' if the check has zero failures, otherwise 'FAIL'."""
    return checks.withColumn(
        "status", F.when(F.col("failures") == 0, "PASS").otherwise("FAIL")
    )


def get_latest_gate_statuses(results_df: DataFrame) -> DataFrame:
    """Return one row per gate for its latest run in `gate_results`, listing the failed checks."""
    failed_check_name = F.when(F.col("status") == "FAIL", F.col("check_name"))
    runs_df = results_df.groupBy("gate", "checked_at").agg(
        F.count("*").alias("check_count"),
        F.sort_array(F.collect_list(failed_check_name)).alias("failed"),
    )
    return (
        runs_df.groupBy("gate")
        .agg(F.max_by(F.struct("check_count", "failed"), "checked_at").alias("run"))
        .selectExpr(
            "gate AS gate_name",
            "run.check_count",
            "bigint(array_size(run.failed)) AS failures",
            "nullif(array_join(run.failed, ','), '') AS failed_checks",
        )
        .transform(with_status)
    )

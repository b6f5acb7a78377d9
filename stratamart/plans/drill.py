"""Recovery drill: inject failures at critical points in a load to verify that a restart completes it."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame

from stratamart.plans.bronze import NEWEST
from stratamart.plans.daily import build_layer_tasks, format_run_name, run_tasks
from stratamart.storage.table import Parts, Table
from stratamart.storage.warehouse import LAYERS, Warehouse

# Takes a layer and table name and returns whether writes to that table should fail.
FailurePredicate = Callable[[str, str], bool]

FAILURE_SCENARIOS: dict[str, FailurePredicate] = {
    "only raw_customers has reached Bronze": lambda layer, name: (layer, name)
    != ("bronze", "raw_customers"),
    "dim_customer is being written": lambda layer, name: (layer, name)
    == ("silver", "dim_customer"),
    "only dim_store has reached Gold": lambda layer, name: layer == "gold"
    and name != "dim_store",
}


class InjectedFailure(RuntimeError):
    """Raised when the recovery drill interrupts a write."""


class FaultInjectingWarehouse(Warehouse):
    """A separate handle to a warehouse that fails writes to tables matching a failure predicate."""

    def __init__(self, warehouse: Warehouse, should_fail: FailurePredicate):
        super().__init__(
            warehouse.spark, warehouse.root.uri, warehouse.namespace_prefix
        )
        self._outage = should_fail

    def layer_table(self, layer: str, name: str) -> Table:
        table = super().layer_table(layer, name)
        return (
            _FailingTable(table.location, table.schema)
            if self._outage(layer, name)
            else table
        )


class _FailingTable(Table):
    def _write(self, df: DataFrame, split_by: str | None = None) -> Parts:
        """Simulate a killed writer by writing only the first partition to the table's folder, then failing."""
        super()._write(df.filter("spark_partition_id() = 0"), split_by)
        raise InjectedFailure(f"while writing {self.location}")


def run_recovery_drill(
    warehouse: Warehouse, run_date: date, load_time: datetime
) -> list[str]:
    """Load the latest deliveries through to Gold without gates, restarting after each of the FAILURE_SCENARIOS.

    Each attempt uses a separate handle, so it relies only on persisted state. Returns the scenarios that triggered.
    """
    triggered_scenarios = []
    for scenario, should_fail in FAILURE_SCENARIOS.items():
        try:
            load_without_gates(
                FaultInjectingWarehouse(warehouse, should_fail), run_date, load_time
            )
        except InjectedFailure:
            triggered_scenarios.append(scenario)
    load_without_gates(warehouse, run_date, load_time)
    return triggered_scenarios


def load_without_gates(
    warehouse: Warehouse, run_date: date, load_time: datetime
) -> None:
    """Run one attempt of the drill's load, skipping the quality gates."""
    tasks = build_layer_tasks(warehouse, NEWEST, run_date, load_time)
    run_tasks(
        warehouse,
        format_run_name("drill", run_date, load_time),
        {layer: tasks[layer] for layer in LAYERS},
    )

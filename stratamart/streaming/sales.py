"""Streaming jobs for raw sales, where a later row for a transaction supersedes earlier ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, StructType

from stratamart.frames import union_all
from stratamart.functions.dates import is_in_date_range, year_first_date
from stratamart.functions.numbers import total
from stratamart.operators.keys import fill_missing_keys
from stratamart.operators.latest import get_latest_per_id
from stratamart.operators.lookup import lookup_join
from stratamart.operators.star import get_current_prices, resolve_sales, with_sale_dates
from stratamart.schemas import (
    BIGINT,
    BRONZE,
    DATE,
    DIMENSIONS,
    FIRST_TRADING_DAY,
    INT,
    MONEY_TOTAL,
    STAR,
    columns,
)
from stratamart.storage.journal import Journal
from stratamart.storage.table import Table
from stratamart.streaming.job import StreamJob
from stratamart.streaming.keyed_table import KeyedTable

# The payload holds a raw sale's fields in comparison order. It is stored for comparison with later arrivals.
_RAW_SALE_SCHEMA = BRONZE["raw_sales"]
_PAYLOAD_SCHEMA = StructType(
    [_RAW_SALE_SCHEMA["ingested_at"], *_RAW_SALE_SCHEMA.fields[1:-1]]
)
# One sale's contribution to the daily totals.
_CONTRIBUTION_SCHEMA = columns(
    store_id=BIGINT, txn_date=DATE, quantity=INT, revenue=MONEY_TOTAL
)


def _get_sales_to_upsert(
    table: KeyedTable, batch_df: DataFrame, batch_id: int, *extra_cols: str
) -> DataFrame:
    """Return the batch's sales that are new or supersede an existing row, with that row's `extra_cols` in `stored`."""
    latest_df = get_latest_per_id(batch_df, "transaction_id").withColumn(
        "sent", F.struct(_PAYLOAD_SCHEMA.names)
    )
    required_cols = ["transaction_id", "sent", *extra_cols]
    return table.improvements(
        batch_id, latest_df, F.col("sent"), keys=batch_df, only=required_cols
    )


class LiveFacts(StreamJob):
    """Maintain sales facts with prices and keys from the Silver dimensions. A corrected sale keeps its `sales_sk`."""

    name = "live_facts"

    def source(self) -> DataFrame:
        return self.read_inbox("raw_sales")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.facts()
        high_water_marks = self.key_marks()
        max_sales_sk = (
            high_water_marks.get(str(batch_id - 1))[0]["sales_sk"] if batch_id else 0
        )
        dimensions = {
            dimension.table: self.warehouse.silver(dimension.table).read()
            for dimension in DIMENSIONS
        }
        sales_df = _get_sales_to_upsert(
            table, batch_df, batch_id, "sales_sk"
        ).withColumn("sales_sk", F.col("stored.sales_sk"))
        # `sent` duplicates the sale's columns, so drop it here and rebuild it after the shuffles.
        keyed_df = fill_missing_keys(
            sales_df.drop("stored", "sent"),
            "transaction_id",
            "sales_sk",
            F.lit(max_sales_sk),
        )
        facts_df = resolve_sales(
            keyed_df, dimensions, keys_like=batch_df, keep_ids=True
        )
        upserted_df = table.upsert(
            batch_id,
            with_sale_dates(
                facts_df.withColumn("sent", F.struct(_PAYLOAD_SCHEMA.names))
            ),
        )
        if str(batch_id) not in high_water_marks:
            (max_sales_sk,) = upserted_df.agg(
                F.greatest(F.max("sales_sk"), F.lit(max_sales_sk))
            ).first()
            high_water_marks.record(str(batch_id), [{"sales_sk": max_sales_sk}])

    def result(self) -> DataFrame:
        return self.facts().read(only=STAR["fact_sales"].names)

    def facts(self) -> KeyedTable:
        return self.keyed_table(
            "facts",
            StructType([*STAR["fact_sales"], *columns(sent=_PAYLOAD_SCHEMA)]),
            "transaction_id",
        )

    def key_marks(self) -> Journal:
        """Return the journal of per-batch surrogate key high-water marks, which avoids a full fact table scan."""
        return Journal(self.folder / "key_marks", columns(sales_sk=BIGINT))


class StoreDailyTotals(StreamJob):
    """Aggregate sale count, quantity and revenue per store and day, counting each transaction once.

    Each transaction's contribution is stored so a correction can retract it exactly, even if prices have changed.
    """

    name = "store_daily_totals"

    def source(self) -> DataFrame:
        return self.read_inbox("raw_sales")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        sales_table = self.counted_sales()
        totals_table = self.totals()
        prices_df = get_current_prices(self.warehouse.silver("dim_product").read())
        sales_df = with_sale_dates(
            _get_sales_to_upsert(
                sales_table, batch_df, batch_id, *_CONTRIBUTION_SCHEMA.names
            )
        )
        priced_df = lookup_join(sales_df, prices_df, "product_id", keys_like=batch_df)
        previous_contribution = F.struct(
            [f"stored.{name}" for name in _CONTRIBUTION_SCHEMA.names]
        )
        revenue = F.expr("quantity * unit_price").cast(MONEY_TOTAL)
        changes_df = sales_table.upsert(
            batch_id,
            priced_df.withColumns(
                {"revenue": revenue, "replaced": previous_contribution}
            ),
        )

        def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
            delta_exprs = [
                f"{sign} AS sale_count",
                f"{sign}L * quantity AS total_quantity",
                f"{sign} * revenue AS revenue",
            ]
            return df.filter("txn_date IS NOT NULL").selectExpr(
                *totals_table.key, *delta_exprs, "true AS moved"
            )

        deltas_df = compute_deltas(changes_df, 1).unionByName(
            compute_deltas(changes_df.select("replaced.*"), -1)
        )
        sum_exprs = [
            total(name).alias(name)
            for name in ("sale_count", "total_quantity", "revenue")
        ]
        updated_df = (
            union_all(
                [
                    deltas_df,
                    totals_table.rows_before(batch_id, deltas_df.select("txn_date")),
                ]
            )
            .groupBy(totals_table.key)
            .agg(*sum_exprs, F.bool_or("moved").alias("moved"))
        )
        totals_table.upsert(
            batch_id, updated_df.filter("moved"), delete_when=F.col("sale_count") == 0
        )

    def result(self) -> DataFrame:
        return self.totals().read()

    def counted_sales(self) -> KeyedTable:
        schema = StructType(
            [
                *columns(
                    transaction_id=BIGINT,
                    sent=_PAYLOAD_SCHEMA,
                    replaced=_CONTRIBUTION_SCHEMA,
                ),
                *_CONTRIBUTION_SCHEMA,
            ]
        )
        return self.keyed_table("counted_sales", schema, "transaction_id")

    def totals(self) -> KeyedTable:
        schema = columns(
            store_id=BIGINT,
            txn_date=DATE,
            sale_count=BIGINT,
            total_quantity=BIGINT,
            revenue=DecimalType(38, 2),
        )
        return self.keyed_table("totals", schema, ["store_id", "txn_date"])


class QualityMonitor(StreamJob):
    """Count invalid sales rows over a 7-day sliding window of ingestion time. Rows without one are quarantined.

    The state store holds only one row per load day, so no watermark is needed and late rows are never dropped.
    The weekly windows are summed from the daily counts.
    """

    name = "quality_monitor"
    output_mode = "complete"
    window_days = 7
    # This setting fixes the number of state store partitions when the query first starts.
    settings = {"spark.sql.shuffle.partitions": "4"}
    counts = (
        "row_count",
        "null_ids",
        "bad_quantities",
        "unknown_stores",
        "bad_dates",
        "bad_rows",
    )

    def source(self) -> DataFrame:
        stores_df = (
            self.warehouse.silver("dim_store")
            .read()
            .selectExpr("store_id", "true AS known_store")
            .distinct()
        )
        load_day = F.col("ingested_at").cast("date")
        violations: dict[str, Column] = {
            "null_ids": F.isnull("transaction_id"),
            "bad_quantities": F.expr("quantity IS NULL OR quantity <= 0"),
            "unknown_stores": F.isnull("known_store"),
            "bad_dates": ~is_in_date_range(
                year_first_date(F.col("txn_date")), FIRST_TRADING_DAY, load_day
            ),
        }
        metric_conditions = {
            "row_count": F.lit(True),
            **violations,
            "bad_rows": F.greatest(*violations.values()),
        }
        return (
            self.read_inbox("raw_sales")
            .filter("ingested_at IS NOT NULL")
            .join(stores_df, "store_id", "left")
            .groupBy(load_day.alias("load_day"))
            .agg(
                *[
                    F.count_if(metric_conditions[name]).alias(name)
                    for name in self.counts
                ]
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        window_counts_df = (
            batch_df.withColumn(
                "days_in", F.explode(F.lit(list(range(self.window_days))))
            )
            .groupBy(F.date_sub("load_day", "days_in").alias("window_start"))
            .agg(*[F.sum(name).alias(name) for name in self.counts])
        )
        self.metrics().replace(window_counts_df)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        null_timestamp_df = self.read_inbox("raw_sales").filter("ingested_at IS NULL")
        return [
            *super().start(interval),
            self.launch_quarantine(null_timestamp_df, self.quarantine, interval),
        ]

    def result(self) -> DataFrame:
        return self.metrics().read()

    def metrics(self) -> Table:
        return Table(
            self.folder / "metrics",
            columns(window_start=DATE, **dict.fromkeys(self.counts, BIGINT)),
        )

    def quarantine(self) -> Table:
        return Table(self.folder / "quarantine", _RAW_SALE_SCHEMA)

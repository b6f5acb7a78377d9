"""Streaming jobs for customer records, including late-arriving and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stratamart.frames import union_all
from stratamart.functions.dates import reverse_time_sort_key
from stratamart.operators.cleansing import clean_customers
from stratamart.operators.latest import get_max_row_per_group, get_latest_per_id
from stratamart.operators.lookup import lookup_join
from stratamart.operators.ordering import with_next_in_group
from stratamart.operators.skew import is_skewed
from stratamart.schemas import BIGINT, BOOLEAN, BRONZE, DATE, TIME, columns
from stratamart.storage.scratch import materialize
from stratamart.storage.table import Table
from stratamart.streaming.job import StreamJob
from stratamart.streaming.keyed_table import KeyedTable

_RAW_CUSTOMER_SCHEMA = BRONZE["raw_customers"]


class CurrentCustomers(StreamJob):
    """Maintain the latest record and the record count for each customer. Records with a null ID are quarantined.

    Spark's state store holds the latest record per customer, so each batch reads and writes only the customers it
    contains. Records are stored raw and cleaned on read, because ties are broken on the raw text.
    """

    name = "current_customers"
    output_mode = "update"
    # RocksDB keeps state on executor disks instead of the heap; changelog checkpointing saves only a batch's changes.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def source(self) -> DataFrame:
        return get_latest_per_id(
            self.read_inbox("raw_customers"), "customer_id", rows_seen=F.count("*")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only if the batch is computed, so materialize it even if an earlier attempt wrote it.
        self.customers().upsert(batch_id, materialize(batch_df))

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        null_id_df = self.read_inbox("raw_customers").filter("customer_id IS NULL")
        return [
            *super().start(interval),
            self.launch_quarantine(null_id_df, self.quarantine, interval),
        ]

    def result(self) -> DataFrame:
        return clean_customers(self.customers().read())

    def customers(self) -> KeyedTable:
        return self.keyed_table(
            "customers",
            StructType([*_RAW_CUSTOMER_SCHEMA, *columns(rows_seen=BIGINT)]),
            "customer_id",
        )

    def quarantine(self) -> Table:
        return Table(self.folder / "quarantine", _RAW_CUSTOMER_SCHEMA)


class AddressHistory(StreamJob):
    """Maintain SCD Type 2 address history, inserting late-arriving records between existing versions.

    Records that do not start a version are also stored, because a late record that precedes one can turn it into an
    address change. The table has one record per customer and ingestion time, sorted by customer. Each batch reads
    only the Parquet pages that contain its customers and writes only the records that changed.
    """

    name = "address_history"

    def source(self) -> DataFrame:
        return self.read_inbox("raw_customers").filter(
            "customer_id IS NOT NULL AND ingested_at IS NOT NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.records()
        existing_df = table.rows_before(batch_id, batch_df.select("customer_id"))
        combined_df = materialize(
            union_all(
                [
                    batch_df,
                    existing_df.select(
                        *_RAW_CUSTOMER_SCHEMA.names,
                        F.struct(table.columns).alias("stored")
                    ),
                ]
            )
        )
        skewed = is_skewed(combined_df, "customer_id")
        full_address = F.array(F.trim("city"), F.trim("address"))
        deduped_df = get_max_row_per_group(
            combined_df, table.key, [], before=F.max("stored")
        )
        deduped_df = deduped_df.drop("stored").withColumn(
            "age", reverse_time_sort_key("ingested_at")
        )
        lagged_df = with_next_in_group(
            deduped_df, ["customer_id"], ["age"], full_address, "place_before", skewed
        )
        flagged_df = lagged_df.withColumn(
            "opens", ~full_address.eqNullSafe(F.col("place_before"))
        )
        version_start = F.when(F.col("opens"), F.col("ingested_at"))
        history_df = with_next_in_group(
            flagged_df,
            ["customer_id", "opens"],
            ["ingested_at"],
            version_start,
            "valid_to",
            skewed,
        )
        table.upsert(
            batch_id,
            history_df.filter(~F.struct(table.columns).eqNullSafe(F.col("before"))),
        )

    def result(self) -> DataFrame:
        versions_df = clean_customers(self.records().read().filter("opens"))
        return versions_df.selectExpr(
            "customer_id",
            "ingested_at AS valid_from",
            "valid_to",
            "city",
            "address",
            "int(valid_to IS NULL) AS is_active",
        )

    def records(self) -> KeyedTable:
        schema = StructType(
            [*_RAW_CUSTOMER_SCHEMA, *columns(opens=BOOLEAN, valid_to=TIME)]
        )
        return KeyedTable(
            self.folder / "records",
            schema,
            ["customer_id", "ingested_at"],
            ordered=True,
        )


class SalesBeforeCustomer(StreamJob):
    """Track sales loaded before their customer's first record, for customers missing from the dimension.

    A stream-stream outer join would require a watermark and therefore drop late records. Instead, both streams
    feed one query, and early-arriving sales are persisted in a table with no expiry.
    """

    name = "sales_before_customer"
    # A customer record that arrives within this many days of the sale is on time.
    grace_days = 7

    def source(self) -> DataFrame:
        """Union the sales and customer streams. Rows with a null `transaction_id` are customer records."""
        sales_df = self.read_inbox("raw_sales").filter("transaction_id IS NOT NULL")
        return (
            union_all([sales_df, self.read_inbox("raw_customers")])
            .filter("customer_id IS NOT NULL AND ingested_at IS NOT NULL")
            .selectExpr("transaction_id", "customer_id", "date(ingested_at) AS loaded")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.arrivals()
        known_ids_df = (
            self.warehouse.silver("dim_customer")
            .read()
            .select("customer_id")
            .distinct()
        )
        unmatched_df = materialize(
            lookup_join(batch_df, known_ids_df, "customer_id", "left_anti")
        )
        existing_df = table.rows_before(batch_id, unmatched_df.select("customer_id"))
        load_dates = F.struct("loaded", "customer_loaded")
        first_loads_df = (
            union_all(
                [unmatched_df, existing_df.withColumn("stored_dates", load_dates)]
            )
            .groupBy(table.key)
            .agg(
                F.min("loaded").alias("loaded"),
                F.max("stored_dates").alias("stored_dates"),
            )
        )
        customer_loads_df = first_loads_df.filter("transaction_id IS NULL").selectExpr(
            "customer_id", "loaded AS customer_loaded"
        )
        # These sales are safe to delete: one can only become early through an earlier row, which has its own date.
        is_non_early_sale = F.expr(
            "transaction_id IS NOT NULL AND (customer_loaded <= loaded) IS TRUE"
        )
        has_changed = ~F.when(~is_non_early_sale, load_dates).eqNullSafe(
            F.col("stored_dates")
        )
        table.upsert(
            batch_id,
            lookup_join(first_loads_df, customer_loads_df, "customer_id").filter(
                has_changed
            ),
            delete_when=is_non_early_sale,
        )

    def result(self) -> DataFrame:
        sales_df = (
            self.arrivals()
            .read()
            .filter("transaction_id IS NOT NULL")
            .withColumnRenamed("loaded", "sale_loaded")
        )
        wait_days = F.datediff("customer_loaded", "sale_loaded")
        status = F.when(wait_days <= self.grace_days, "RESOLVED").when(
            wait_days > self.grace_days, "LATE"
        )
        return sales_df.withColumns(
            {"wait_days": wait_days, "status": status.otherwise("UNRESOLVED")}
        )

    def arrivals(self) -> KeyedTable:
        """Return the table of first load dates for early sales and for customers (null `transaction_id`)."""
        schema = columns(
            transaction_id=BIGINT, customer_id=BIGINT, loaded=DATE, customer_loaded=DATE
        )
        return self.keyed_table("arrivals", schema, ["transaction_id", "customer_id"])

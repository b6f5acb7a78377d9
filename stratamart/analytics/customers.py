"""Customer analytics: RFM scoring, cohort retention and location history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratamart.frames import alias_columns
from stratamart.functions.dates import truncate_to_month
from stratamart.functions.numbers import sum_amounts
from stratamart.operators.lookup import lookup_join
from stratamart.operators.ordering import with_running_total
from stratamart.operators.skew import HotKeyProfile
from stratamart.operators.spans import (
    as_of_join,
    get_effective_values,
    get_change_dates,
)
from stratamart.schemas import FIRST_TRADING_DAY, MONEY_TOTAL, OPEN_END_DATE
from stratamart.storage.scratch import materialize

# Name of the shared point-of-sale account for anonymous customers.
WALK_IN_NAME = "Walk-in Customer"
SCORE_LEVELS = 5


def filter_identified_customers(customers: DataFrame) -> DataFrame:
    """Exclude customer versions that belong to the shared walk-in account."""
    return customers.filter(~F.col("customer_name").eqNullSafe(WALK_IN_NAME))


def get_purchases_until(
    facts: DataFrame, customers: DataFrame, last_day: date
) -> DataFrame:
    """Return positive-amount facts from FIRST_TRADING_DAY through `last_day`, with the natural key `customer_id`."""
    valid_facts = facts.filter(
        (F.col("amount") > 0) & F.col("txn_date").between(FIRST_TRADING_DAY, last_day)
    )
    return lookup_join(
        valid_facts,
        customers.select("customer_sk", "customer_id"),
        "customer_sk",
        "inner",
    )


def buying_habits(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, frequency (distinct purchase days) and total spend for each customer."""
    return purchases.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.max("txn_date")).alias("recency_days"),
        F.count_distinct("txn_date").alias("purchase_days"),
        sum_amounts("amount").alias("total_spend"),
    )


def add_rfm_scores(rfm_metrics: DataFrame) -> DataFrame:
    """Add a quintile score (1 to 5) per RFM metric, based on the share of customers with a strictly worse value.

    To avoid ranking all customers, the four exact thresholds per metric are computed from a histogram, and each
    customer is scored by comparison with them.
    """
    rfm_metrics = materialize(rfm_metrics)
    metric_exprs = {
        "recency_score": -F.col("recency_days").cast(MONEY_TOTAL),
        "frequency_score": F.col("purchase_days").cast(MONEY_TOTAL),
        "spend_score": F.col("total_spend"),
    }
    histogram = (
        rfm_metrics.unpivot([], alias_columns(**metric_exprs), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative = with_running_total(
        histogram, ["score", "merit"], F.col("count"), "reached"
    )
    # Each metric counts every customer once, so the running total modulo the customer count resets per metric.
    customer_count = max(rfm_metrics.count(), 1)
    level_expr = F.expr(
        f"1 + {SCORE_LEVELS} * mod(reached - count, {customer_count}) DIV {customer_count}"
    )
    thresholds = cumulative.groupBy("score", level_expr).agg(F.min("merit")).collect()

    scores = {name: F.lit(1) for name in metric_exprs}
    for name, level, threshold in sorted(thresholds):
        scores[name] = F.when(metric_exprs[name] >= threshold, level).otherwise(
            scores[name]
        )
    return rfm_metrics.withColumns(scores)


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    monthly_spend = (
        purchases.groupBy("customer_id", truncate_to_month("txn_date").alias("month"))
        .agg(F.sum("amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    return (
        monthly_spend.groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(*alias_columns(buyer_count=F.count("*"), revenue=sum_amounts("spend")))
        .withColumn(
            "cohort_size", F.max("buyer_count").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.expr("buyer_count / cohort_size"))
        .select(
            "cohort_month",
            "month_offset",
            "buyer_count",
            "cohort_size",
            "retention",
            "revenue",
        )
    )


def join_customers_as_of(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each fact to the customer version effective on its transaction date (a point-in-time join).

    Overlapping versions are resolved by latest start date, then highest surrogate key.
    """
    customer_keys = customers.select("customer_sk", "customer_id")
    # Sample the facts before joining to detect the hot keys of both joins without running the first join twice.
    profile = HotKeyProfile(
        facts,
        customer_keys.columns,
        lambda sample: sample.join(customer_keys, "customer_sk", "left"),
    )
    customer_facts = lookup_join(facts, customer_keys, "customer_sk", keys_like=profile)
    version = F.struct("start_date", "customer_sk", "city")
    change_dates = get_change_dates(customers, "customer_id").filter(
        F.col("start_date") <= OPEN_END_DATE
    )
    effective_versions = get_effective_values(
        change_dates, customers, "customer_id", "start_date", version
    )
    return as_of_join(
        customer_facts, effective_versions, "customer_id", "txn_date", profile
    ).selectExpr(
        "sales_sk",
        "txn_date",
        "customer_id",
        "in_force.customer_sk AS as_of_sk",
        "in_force.city AS as_of_city",
        "coalesce(in_force.customer_sk != customer_sk, false) AS key_differs",
    )


def compute_city_customer_flows(
    customers: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute month-end customer counts per city, with arrivals, relocations (a subset of arrivals) and departures.

    Each customer is looked up only at month ends that follow the start or end of a version. Counts for all
    months are running totals of the resulting moves.
    """
    # All changes before `first_month` roll into the opening balance.
    opening_date = F.lit(first_month.replace(day=1) - timedelta(days=1))
    closing_date = F.last_day(F.lit(last_month))
    month_ends = (
        get_change_dates(customers, "customer_id")
        .select(
            "customer_id",
            F.greatest(F.last_day("start_date"), opening_date).alias("month_end"),
        )
        .filter(F.col("month_end") <= closing_date)
    )
    # Wrap the city in a struct to distinguish a null city from having no effective version.
    version = F.struct("start_date", "customer_sk", F.struct("city").alias("home"))
    moves = (
        get_effective_values(month_ends, customers, "customer_id", "month_end", version)
        .withColumn("home", F.col("in_force.home"))
        .withColumn(
            "former",
            F.lag("home").over(Window.partitionBy("customer_id").orderBy("month_end")),
        )
        .filter("home IS DISTINCT FROM former")
    )
    flows = (
        moves.selectExpr(
            "month_end",
            "former",
            "stack(2, home, true, former, false) AS (place, arrives)",
        )
        .filter("place IS NOT NULL")
        .groupBy("place.city", truncate_to_month("month_end").alias("month"))
        .agg(
            F.expr("count_if(arrives) AS arrivals"),
            F.expr("count_if(arrives AND former IS NOT NULL) AS moved_in"),
            F.expr("count_if(NOT arrives) AS departures"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("month")
    next_change = F.coalesce(
        F.lead("month").over(city_window), F.date_add(closing_date, 1)
    )
    return (
        flows.withColumn(
            "customer_count", F.sum(F.expr("arrivals - departures")).over(city_window)
        )
        .withColumn("months", F.months_between(next_change, "month").cast("int"))
        .withColumn("later", F.expr("explode(sequence(0, months - 1))"))
        .selectExpr(
            "last_day(add_months(month, later)) AS month_end",
            "city",
            "customer_count",
            *[
                f"if(later = 0, {flow}, 0) AS {flow}"
                for flow in ("arrivals", "moved_in", "departures")
            ],
        )
        .filter(
            (F.col("month_end") > opening_date)
            & F.expr("customer_count > 0 OR departures > 0")
        )
    )

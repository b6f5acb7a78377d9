"""Audits of customer records and their history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.functions.text import folded
from stratamart.operators.cleansing import build_customer_snapshot
from stratamart.operators.components import find_connected_components
from stratamart.operators.lookup import lookup_join, materialize_if_large
from stratamart.operators.ordering import with_next_in_group
from stratamart.operators.skew import is_skewed


def find_history_errors(customers: DataFrame) -> DataFrame:
    """Return one row per SCD2 version and error, comparing each version only with the customer's next one.

    The errors are 'gap', 'overlap' and 'inverted', each with its length in days, plus 'active_not_last' and
    'last_not_active'.
    """
    order_cols = ["start_date", "customer_sk"]
    has_skew = is_skewed(customers, "customer_id")
    intervals_df = customers.select("customer_id", *order_cols, "end_date", "is_active")
    with_next_df = with_next_in_group(
        intervals_df,
        ["customer_id"],
        order_cols,
        F.struct(order_cols),
        "next",
        has_skew,
    )
    versions_df = with_next_df.withColumn(
        "days_between", F.expr("datediff(next.start_date, end_date) - 1")
    )
    errors_sql = """stack(5,
        'gap',             days_between > 0,                       days_between,
        'overlap',         days_between < 0,                       -days_between,
        'inverted',        end_date < start_date,                  datediff(start_date, end_date),
        'active_not_last', next IS NOT NULL AND is_active = 1,     NULL,
        'last_not_active', next IS NULL AND NOT (is_active <=> 1), NULL
    ) AS (problem, found, day_count)"""
    return (
        versions_df.selectExpr(
            "customer_sk", "customer_id", "next.customer_sk AS next_sk", errors_sql
        )
        .filter("found")
        .select("customer_sk", "problem", "customer_id", "next_sk", "day_count")
    )


def preview_changes(raw_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """Classify each customer's change in the next load, including changes that the standard rules miss.

    'NEW', 'REOPENED' and 'CHANGED' create a version. 'NULL_CHANGE' (city or address changes to or from null),
    'DETAILS_ONLY' (name or email changes), 'ABSENT' and 'UNCHANGED' do not.
    """
    attribute_cols = ["customer_name", "email", "city", "address"]
    incoming_df = build_customer_snapshot(raw_customers).select(
        "customer_id", F.struct(attribute_cols).alias("new")
    )
    existing_df = customers.groupBy("customer_id").agg(
        F.count("*").alias("versions"),
        F.max(
            F.when(F.col("is_active") == 1, F.struct("customer_sk", *attribute_cols))
        ).alias("old"),
    )
    change_type_sql = """CASE
        WHEN new IS NULL THEN 'ABSENT'
        WHEN versions IS NULL THEN 'NEW'
        WHEN old IS NULL THEN 'REOPENED'
        WHEN old.city != new.city OR old.address != new.address THEN 'CHANGED'
        WHEN NOT (old.city <=> new.city AND old.address <=> new.address) THEN 'NULL_CHANGE'
        WHEN NOT (old.customer_name <=> new.customer_name AND old.email <=> new.email) THEN 'DETAILS_ONLY'
        ELSE 'UNCHANGED'
    END AS change_type"""
    return incoming_df.join(existing_df, "customer_id", "full").selectExpr(
        "customer_id", change_type_sql, "old.city AS old_city", "new.city AS new_city"
    )


def build_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively connected by shared emails or addresses, including historical ones.

    Each account is linked only to the lowest customer id with the same email or address. This yields the same
    components as linking all pairs, with one edge per account even for a placeholder shared by millions.
    """
    accounts_df = raw_customers.filter("customer_id IS NOT NULL")
    email = folded("email")
    city = folded("city")
    address = folded("address")
    match_keys = F.array(
        F.when(email.contains("@"), F.array(email)),
        F.when((city != "") & (address != ""), F.array(city, address)),
    )
    match_keys_df = accounts_df.select(
        "customer_id", F.explode(match_keys).alias("mark")
    ).filter("mark IS NOT NULL")
    shared_keys_df = (
        match_keys_df.groupBy("mark")
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("first_id < last_id")
    )
    edges_df = lookup_join(
        match_keys_df, materialize_if_large(shared_keys_df), "mark", "inner"
    ).select("customer_id", "first_id")

    members_df = find_connected_components(edges_df).toDF("customer_id", "cluster_id")
    sizes_df = members_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_df = lookup_join(members_df, sizes_df, "cluster_id").unionByName(
        sizes_df.withColumn("customer_id", F.col("cluster_id"))
    )
    return (
        accounts_df.select("customer_id")
        .distinct()
        .join(clustered_df, "customer_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "customer_id"))
        .fillna({"cluster_size": 1})
    )

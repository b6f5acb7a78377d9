"""Tests for deduplication, merges, surrogate keys and SCD Type 2 history against sequential reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stratamart.operators.history import Scd2Rules, merge_scd2, replay_versions
from stratamart.operators.keys import (
    fill_missing_keys,
    get_max_dimension_key,
    get_max_key,
    assign_surrogate_keys,
)
from stratamart.operators.latest import get_earliest_per_id, get_latest_per_id
from stratamart.operators.merge import apply_merge, plan_merge, upsert_with_keys
from stratamart.schemas import CUSTOMER, OPEN_END_DATE, STORE
from tests.support import to_multiset, create_df

ROWS_STRATEGY = st.lists(
    st.tuples(st.none() | st.integers(0, 3), st.none() | st.integers(0, 2)), max_size=6
)
VERSIONS_SCHEMA = "customer_sk bigint, customer_id bigint, city string, start_date date, end_date date, is_active int"
DAY = date(2024, 3, 1)


def merge_sequentially(target, batches, update):
    for batch in batches:
        existing_keys, key_counts = {key for key, _ in target} - {None}, Counter(
            key for key, _ in batch
        )
        updates = {
            key: value
            for key, value in batch
            if update and key in existing_keys and key_counts[key] == 1
        }
        target = [(key, updates.get(key, value)) for key, value in target]
        target += [row for row in batch if row[0] not in existing_keys]
    return target


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    stored=ROWS_STRATEGY,
    batches=st.lists(ROWS_STRATEGY, min_size=1, max_size=3),
    update=st.booleans(),
)
def test_multi_batch_merge_matches_sequential_merges(spark, stored, batches, update):
    target_df = create_df(spark, "id int, value int", stored)
    source_rows = [
        (*row, batch_no)
        for batch_no, batch in enumerate(batches, start=1)
        for row in batch
    ]
    plan = plan_merge(
        target_df,
        create_df(spark, "id int, value int, batch_no int", source_rows),
        "id",
        len(batches),
        update,
    )
    assert to_multiset(apply_merge(target_df, plan, "id")) == to_multiset(
        merge_sequentially(stored, batches, update)
    )


def test_deduplication_keeps_whole_rows_and_breaks_ties_on_other_columns(spark):
    rows = [
        (1, 9, 9, 1),
        (1, None, 8, 2),
        (1, 1, None, 2),
        (1, 9, 9, None),
        (2, None, None, None),
        (None, 1, 1, 3),
    ]
    df = create_df(
        spark, "id int, a int, b int, ingested_at int", rows * 2
    ).repartition(5)
    assert to_multiset(get_latest_per_id(df, "id")) == to_multiset(
        [(1, 1, None, 2), (2, None, None, None)]
    )
    assert to_multiset(get_earliest_per_id(df, "id")) == to_multiset(
        [(1, 9, 9, None), (2, None, None, None)]
    )


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    results = [
        to_multiset(
            assign_surrogate_keys(
                spark.range(0, 40_000, 1, num_partitions), "id", "sk", F.lit(70)
            )
        )
        for num_partitions in (1, 7)
    ]
    keys = {key for _, key in results[0]}
    assert results[0] == results[1]
    assert len(keys) == 40_000 and min(keys) > 70


def test_only_missing_keys_are_filled(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("sk", F.expr("if(id % 2 = 0, id, NULL)"))
    keys = dict(fill_missing_keys(df, "id", "sk", get_max_key("sk", df)).collect())
    assert len(set(keys.values())) == 1000
    assert all(
        key == natural_id if natural_id % 2 == 0 else key > 998
        for natural_id, key in keys.items()
    )


def test_surrogate_key_range_is_proportional_to_new_row_count(spark):
    keyed_df = assign_surrogate_keys(spark.range(1_000_000), "id", "sk", F.lit(0))
    assert keyed_df.agg(F.max("sk")).first()[0] < 2_000_000


def test_new_dimension_member_does_not_reuse_orphaned_foreign_key(spark):
    stores_df = create_df(spark, "dim_store", [(1, 10, "Old", "North")])
    facts_df = create_df(spark, "store_sk bigint", [(500_000,), (None,), (2**63 - 1,)])
    source_df = create_df(
        spark,
        "store_id bigint, store_name string, region string",
        [(10, "New", None), (11, "Mill", "West")],
    )
    max_key = get_max_dimension_key("store_sk", stores_df, facts_df)
    updated, inserted = sorted(
        upsert_with_keys(stores_df, source_df, STORE, max_key).collect()
    )
    assert updated == (1, 10, "New", None)
    assert inserted.store_sk > 500_000


def load_customer_versions(spark, versions, source_rows, rules, load_date):
    target_df = create_df(spark, VERSIONS_SCHEMA, versions)
    source_df = create_df(spark, "customer_id bigint, city string", source_rows)
    return merge_scd2(
        target_df,
        source_df,
        CUSTOMER,
        rules,
        load_date,
        get_max_key("customer_sk", target_df),
    ).collect()


@pytest.mark.parametrize("nulls_differ", [False, True])
def test_scd2_replay_matches_incremental_daily_loads(spark, nulls_differ):
    rng = random.Random(3)
    rules = Scd2Rules(["city"], nulls_differ)
    versions, history_rows = [], []
    for load_date in (DAY + timedelta(days=days) for days in (0, 1, 2, 9, 10)):
        source_rows = [
            (customer, rng.choice([None, "Oakby", "Elm"]))
            for customer in rng.sample(range(40), 30)
        ]
        versions = load_customer_versions(
            spark, versions, source_rows, rules, load_date
        )
        history_rows += [(*row, load_date) for row in source_rows]
    history_df = create_df(
        spark, "customer_id bigint, city string, start_date date", history_rows
    )
    replayed_df = replay_versions(history_df, "customer_id", rules)
    assert to_multiset(
        replayed_df, "customer_id", "city", "start_date", "end_date", "is_active"
    ) == to_multiset(v[1:] for v in versions)


def test_same_day_change_inverts_validity_interval_unless_refreshed_in_place(spark):
    versions = [(1, 7, "Oakby", DAY, OPEN_END_DATE, 1)]
    expired, current = sorted(
        load_customer_versions(spark, versions, [(7, "Elm")], Scd2Rules(["city"]), DAY)
    )
    assert expired.end_date < expired.start_date == current.start_date
    in_place_rules = Scd2Rules(["city"], refresh_in_place=True)
    assert load_customer_versions(
        spark, versions, [(7, "Elm")], in_place_rules, DAY
    ) == [(1, 7, "Elm", DAY, OPEN_END_DATE, 1)]

"""Tests for operators that avoid skew, single-partition sorts or all-pairs joins, against naive implementations."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stratamart.operators.components import find_connected_components
from stratamart.operators.id_sets import find_id_gaps, enumerate_new_ids
from stratamart.operators.lookup import lookup_join, filter_by_keys
from stratamart.operators.ordering import (
    with_next,
    with_next_in_group,
    with_row_number,
    with_running_total,
)
from stratamart.operators.pairs import find_cooccurring_pairs
from stratamart.operators.skew import is_skewed
from stratamart.operators.spans import as_of_join, get_effective_values
from stratamart.storage.scratch import get_shared_folder
from tests.support import to_multiset, create_df

DAYS = [
    date.min,
    date.max,
    *[date(2023, 1, 1) + timedelta(days=days) for days in range(0, 300, 7)],
]


def make_skewed_df(spark):
    """Return a DataFrame in which a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, 30_000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 2000 END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large_spark, how):
    skewed_df = make_skewed_df(large_spark)
    lookup_df = large_spark.range(1500).selectExpr("int(id) AS key", "-id AS value")
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert to_multiset(
        lookup_join(skewed_df, lookup_df, "key", how), *expected_df.columns
    ) == to_multiset(expected_df)


def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(large_spark):
    large_spark.conf.set("spark.sql.shuffle.partitions", 32)
    joined_df = lookup_join(
        make_skewed_df(large_spark),
        large_spark.range(1500).selectExpr("id AS key", "-id AS value"),
        "key",
    )
    assert (
        max(to_multiset(joined_df.select(F.spark_partition_id())).values())
        < 30_000 / 10
    )


def test_filter_by_keys_pushes_key_range_down_to_scan(large_spark, tmp_path, capsys):
    large_spark.range(1000).write.parquet(str(tmp_path / "rows"))
    filtered_df = filter_by_keys(
        large_spark.read.parquet(str(tmp_path / "rows")),
        large_spark.range(990, 1010, 3),
    )
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(id,990)" in capsys.readouterr().out
    assert to_multiset(filtered_df) == to_multiset([(990,), (993,), (996,), (999,)])


def test_row_number_running_total_and_lead_work_across_range_partitions(large_spark):
    values = random.Random(1).sample(range(-5000, 5000), 700)
    df = create_df(large_spark, "value bigint", zip(values))
    sorted_values = sorted(values)
    totals_df = with_running_total(df, ["value"], F.col("value"), "total")
    lead_df = with_next(df, ["value"], F.col("value"), "next")
    assert to_multiset(with_row_number(df, ["value"], "number")) == to_multiset(
        zip(sorted_values, itertools.count(1))
    )
    assert to_multiset(totals_df) == to_multiset(
        zip(sorted_values, itertools.accumulate(sorted_values))
    )
    assert to_multiset(lead_df) == to_multiset(
        zip(sorted_values, [*sorted_values[1:], None])
    )


def test_skew_aware_lead_matches_window_lead(large_spark):
    df = make_skewed_df(large_spark)
    assert is_skewed(df, "key") and not is_skewed(df, "id")
    skew_aware_df, window_df = (
        with_next_in_group(df, ["key"], ["id"], -F.col("id"), "next", skewed)
        for skewed in (True, False)
    )
    assert to_multiset(skew_aware_df) == to_multiset(window_df)


def test_id_set_operations_match_python_sets(large_spark):
    rng = random.Random(2)
    boundary_ids = [-(2**63), 2**63 - 1]
    source_ids = rng.choices(range(-200, 200), k=500) + boundary_ids
    existing_ids = rng.choices(range(300), k=200)
    source_df, existing_df = (
        create_df(large_spark, "id bigint", zip([*ids, None]))
        for ids in (source_ids, existing_ids)
    )
    new_ids = sorted(set(source_ids) - set(existing_ids))
    assert to_multiset(
        enumerate_new_ids(source_df, existing_df, "id", "number")
    ) == to_multiset(zip(new_ids, itertools.count(1)))
    adjacent_ids = itertools.pairwise(sorted({*source_ids, *existing_ids}))
    gaps = [
        (low + 1, high - 1, high - low - 1)
        for low, high in adjacent_ids
        if high - low > 1
    ]
    assert to_multiset(find_id_gaps("id", source_df, existing_df)) == to_multiset(gaps)


def test_effective_values_match_range_join(large_spark):
    rng = random.Random(3)
    intervals = [
        (rng.randrange(12), rng.choice(DAYS), rng.choice(DAYS), value)
        for value in range(90)
    ]
    lookups = list(itertools.product(range(13), DAYS))
    result_df = get_effective_values(
        create_df(
            large_spark, "key int, day date", lookups * 2 + [(None, DAYS[3]), (1, None)]
        ),
        create_df(
            large_spark, "key int, start_date date, end_date date, value int", intervals
        ),
        "key",
        "day",
        F.col("value"),
    )

    def get_max_effective_value(key, day):
        return max(
            (
                value
                for interval_key, start, end, value in intervals
                if interval_key == key and start <= day <= end
            ),
            default=None,
        )

    assert to_multiset(result_df) == to_multiset(
        (key, day, get_max_effective_value(key, day)) for key, day in lookups
    )


def test_as_of_join_uses_latest_change_and_preserves_all_rows(large_spark):
    rng = random.Random(4)
    changes = [
        (key, day, rng.randrange(99))
        for key in range(5)
        for day in sorted(rng.sample(DAYS, 9 * key))
    ]
    lookups = list(itertools.product([None, *range(6)], [None, *DAYS])) * 2

    def get_value_as_of(key, day):
        return [
            None,
            *[
                value
                for change_key, start, value in changes
                if change_key == key and day and start <= day
            ],
        ][-1]

    timeline_df = create_df(
        large_spark, "key int, start_date date, in_force int", changes
    )
    joined_df = as_of_join(
        create_df(large_spark, "key int, day date", lookups), timeline_df, "key", "day"
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, day, get_value_as_of(key, day)) for key, day in lookups
    )


@pytest.mark.parametrize("tile_size, probed_groups", [(1000, 16), (4, 3)])
def test_cooccurring_pairs_match_brute_force_counts(spark, tile_size, probed_groups):
    rng = random.Random(5)
    groups = [
        sorted(rng.sample(range(60), size))
        for size in (50, 40, 30, 20, 9, 5, 3, 3, 2, 1)
    ]
    members_df = create_df(
        spark,
        "visit int, item int",
        [(group_id, item) for group_id, group in enumerate(groups) for item in group],
    )
    pair_counts = Counter(
        pair for group in groups for pair in itertools.combinations(group, 2)
    )
    expected = [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    assert to_multiset(
        find_cooccurring_pairs(members_df, tile_size, probed_groups)
    ) == to_multiset(expected)


def test_connected_components_resolve_chain_split_across_tasks(large_spark):
    large_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    chain = random.Random(6).sample(range(-100, 200), 300)
    edges = [
        *itertools.pairwise(chain),
        *[(1099, leaf) for leaf in range(1000, 1099)],
        (5000, 5000),
    ]
    initial_scratch_count = len(get_shared_folder(large_spark).names())
    roots_df = find_connected_components(
        create_df(large_spark, "one bigint, other bigint", edges), edges_in_memory=20
    )
    expected = dict.fromkeys(range(-99, 200), -100) | dict.fromkeys(
        range(1001, 1100), 1000
    )
    assert to_multiset(roots_df) == to_multiset(expected.items())
    assert len(get_shared_folder(large_spark).names()) == initial_scratch_count + 1

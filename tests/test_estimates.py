"""Test sketches and samples against exact counts, using synthetic facts with skew, nulls and orphan keys."""

import itertools
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from stratamart.analytics.estimates import (
    QUANTILES,
    estimate_amount_quantiles,
    build_buyer_sketches,
    estimate_distinct_buyers,
    find_heavy_hitters,
)
from stratamart.quality.facts import audit_sample
from tests.support import to_multiset, create_df

NUM_CUSTOMER_KEYS = 40_000
REGIONS = {1: "West", 2: "West", 3: "East", 4: None}
CATEGORIES = {1: "Food", 2: "Drinks", 3: None}


@pytest.fixture(scope="module")
def facts():
    rng = random.Random(1)
    stores = [None, 1, 2, 3, 4] * 12 + list(range(5, 65))

    def generate_fact(key):
        customer = rng.choice([1, None, *[rng.randrange(NUM_CUSTOMER_KEYS + 99)] * 4])
        amount = rng.choice(
            [
                None,
                Decimal(0),
                *[Decimal(int(rng.paretovariate(1) * 100) - 150) / 100] * 6,
            ]
        )
        txn_date = rng.choice(
            [None, date(2023, 1, 1), date(2023, 1, 31), date(2023, 2, 1)]
        )
        return (
            key,
            key,
            customer,
            rng.choice([1, 1, 2, 3, 9]),
            rng.choice(stores) if key else 99,
            1,
            amount,
            txn_date,
        )

    return [generate_fact(key) for key in range(60_000)]


@pytest.fixture(scope="module")
def star(spark, facts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("estimates") / "facts")
    create_df(spark, "fact_sales", facts).write.parquet(path)
    return {
        "fact_sales": spark.read.parquet(path),
        "dim_customer": spark.range(NUM_CUSTOMER_KEYS).selectExpr(
            "id AS customer_sk", "id DIV 2 AS customer_id"
        ),
        "dim_product": create_df(
            spark, "product_sk bigint, category string", CATEGORIES.items()
        ),
        "dim_store": create_df(
            spark, "store_sk bigint, region string", REGIONS.items()
        ),
    }


def test_distinct_buyer_estimates_are_within_five_percent_at_every_grain(star, facts):
    buyers = defaultdict(list)
    for _, _, customer, _, store, _, _, txn_date in facts:
        if txn_date and customer is not None and customer < NUM_CUSTOMER_KEYS:
            region = REGIONS.get(store)
            month = txn_date.replace(day=1)
            grains = [
                ("region_month", region, month),
                ("region", region, None),
                ("month", None, month),
            ]
            for group in [*grains, ("all", None, None)]:
                buyers[group].append(customer // 2)
    estimates = {
        row[:3]: row
        for row in estimate_distinct_buyers(build_buyer_sketches(star)).collect()
    }
    assert estimates.keys() == buyers.keys()
    for group, row in estimates.items():
        assert row.sale_count == len(buyers[group])
        assert row.buyers == pytest.approx(len(set(buyers[group])), rel=0.05)


def test_quantiles_are_observed_amounts_within_rank_error_tolerance(star, facts):
    estimates = estimate_amount_quantiles(star).collect()
    assert {row.category for row in estimates} == set(CATEGORIES.values())
    for row in estimates:
        amounts = sorted(
            fact[6]
            for fact in facts
            if fact[6] is not None and CATEGORIES.get(fact[3]) == row.category
        )
        assert (row.sale_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, probability in QUANTILES.items():
            assert row[name] in amounts
            assert (
                bisect_left(amounts, row[name])
                <= (probability + 0.002) * len(amounts) + 1
            )
            assert (
                bisect_right(amounts, row[name])
                >= (probability - 0.002) * len(amounts) - 1
            )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id_expr = "CASE WHEN id < 3000 THEN -1 WHEN id < 5300 THEN -2 WHEN id < 105300 THEN -3 WHEN id < 300000 THEN id END"
    df = spark.range(0, 400_000, 1, 5).selectExpr(
        f"{skewed_id_expr} AS busy", "id AS even", "bigint(NULL) AS unset"
    )
    heavy_hitters = find_heavy_hitters(df, df.columns).collect()
    assert {(row.column_name, row.total_rows) for row in heavy_hitters} == {
        ("busy", 300_000)
    }
    assert {
        row.natural_id: row.estimated_rows for row in heavy_hitters
    } == pytest.approx({-1: 3000, -3: 100_000}, abs=300)


def test_audit_sample_covers_all_strata_and_is_unbiased_and_deterministic(star, facts):
    sample = audit_sample(star["fact_sales"]).collect()
    assert to_multiset(sample) == to_multiset(
        audit_sample(star["fact_sales"].repartition(5))
    )
    stratum_sizes = Counter(fact[4] for fact in facts)
    expected_ranks = [
        itertools.product([store], range(1, min(size, 20) + 1))
        for store, size in stratum_sizes.items()
    ]
    assert to_multiset(row[:2] for row in sample) == to_multiset(
        itertools.chain(*expected_ranks)
    )
    assert all(
        facts[row.sales_sk][4] == row.store_sk
        and row.stratum_rows == stratum_sizes[row.store_sk]
        for row in sample
    )
    assert sum(row.weight for row in sample) == pytest.approx(len(facts))
    assert sum(row.sales_sk < len(facts) / 2 for row in sample) / len(
        sample
    ) == pytest.approx(0.5, abs=0.05)

"""Tests for every query against its reference SQL: on sample data, on edge cases, without broadcasts, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stratamart.queries.index import all_queries
from stratamart.queries.plain_sql import load_sql
from stratamart.schemas import DIMENSIONS, BRONZE_TO_STAR_TABLE
from tests.extracts import generate_edge_case_tables, write_extract
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    create_extract_database,
    create_session,
)

QUERIES = all_queries()
# Loads that generate surrogate keys, mapped to (reference SQL for the loaded table, target table).
KEYED_LOADS = {
    "silver_customer_load": ("loaded_customers", "dim_customer"),
    "customer_load_null_safe": ("null_safe_loaded_customers", "dim_customer"),
    "silver_product_load": ("loaded_products", "dim_product"),
    "silver_store_load": ("loaded_stores", "dim_store"),
    "silver_fact_load": ("loaded_facts", "fact_sales"),
    "fact_load_day_first_dates": ("day_first_loaded_facts", "fact_sales"),
    "fact_append_load": ("appended_facts", "fact_sales"),
}
# Queries with implementation-defined, approximate or predicted values, mapped to reference SQL for their other columns.
PARTIAL_ORACLE_QUERIES = {
    "inferred_dimension_members": "unknown_members",
    "stream_fact_load": "streamed_facts",
    "bronze_sales_compaction": "sales_by_load_month",
    "approx_distinct_buyers": "sales_to_known_buyers",
    "approx_amount_quantiles": "amount_ranges",
    "audit_sample": "audit_strata",
    "customer_segments": "buying_habits",
    "category_imputation": "known_categories",
    "demand_forecast": "actual_demand",
    "customer_lapse_scores": "lapse_outcomes",
    "product_recommendations": "recommendation_ranks",
}
NO_ORACLE_QUERIES = ["approx_hot_keys", "stream_all_layers", "warehouse_rebuild"]
EXACT_MATCH_QUERIES = [
    name
    for name in QUERIES
    if name not in [*KEYED_LOADS, *PARTIAL_ORACLE_QUERIES, *NO_ORACLE_QUERIES]
]

pytestmark = pytest.mark.parametrize("case", ["sample", "awkward", "shuffled", "empty"])


@pytest.fixture(scope="module")
def extracts(data_dir, tmp_path_factory):
    extracts_dir = tmp_path_factory.mktemp("extracts")
    return {
        "sample": str(data_dir / "sf0.001"),
        "awkward": write_extract(
            extracts_dir / "awkward", **generate_edge_case_tables(seed=1)
        ),
        "shuffled": write_extract(
            extracts_dir / "shuffled", **generate_edge_case_tables(seed=2)
        ),
        "empty": write_extract(extracts_dir / "empty"),
    }


@pytest.fixture(scope="module")
def runs(request, spark, extracts):
    """Yield futures for the selected tests' queries, run concurrently because a single query leaves most cores idle."""

    def run_query(case, name):
        shuffle_conf = {
            **LARGE_DATA_CONF,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ansi.enabled": "false",
        }
        return QUERIES[name](
            create_session(spark, shuffle_conf if case == "shuffled" else {}),
            extracts[case],
        ).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    unique_queries = dict.fromkeys(
        (params["case"], params["name"]) for params in selected_params
    )
    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, *query) for query in unique_queries}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, case, name):
    return runs[case, name].result()


@pytest.fixture
def db(extracts, case):
    return create_extract_database(extracts[case])


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_result_matches_reference_sql(name, result, db):
    expected = db.sql(load_sql(name))
    assert result.column_names == expected.columns
    assert to_rounded_multiset(arrow_to_rows(result)) == to_rounded_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize("name", KEYED_LOADS)
def test_load_preserves_existing_keys_and_assigns_higher_new_keys(name, result, db):
    sql_name, table = KEYED_LOADS[name]
    existing_keys = {row[0] for row in db.sql(f"FROM {table}").fetchall()}
    keys = result[0].to_pylist()

    def mask_new_keys(rows):
        return to_multiset(
            (key if key in existing_keys else None, *values) for key, *values in rows
        )

    assert mask_new_keys(arrow_to_rows(result)) == mask_new_keys(
        db.sql(load_sql(sql_name)).fetchall()
    )
    assert len(set(keys)) == len(keys)
    assert sorted(keys)[: len(existing_keys)] == sorted(existing_keys)


@pytest.mark.parametrize("name", PARTIAL_ORACLE_QUERIES)
def test_comparable_columns_match_reference_sql(name, result, db):
    expected = db.sql(load_sql(PARTIAL_ORACLE_QUERIES[name]))
    assert to_rounded_multiset(
        arrow_to_rows(result.select(expected.columns))
    ) == to_rounded_multiset(expected.fetchall())


@pytest.mark.parametrize("name", ["stream_fact_load"])
def test_streamed_facts_have_distinct_keys(name, result):
    assert len(set(result["sales_sk"].to_pylist()) - {None}) == result.num_rows


@pytest.mark.parametrize("name", ["inferred_dimension_members"])
def test_inferred_members_have_distinct_keys_above_existing_keys(name, result, db):
    for dimension in DIMENSIONS:
        existing_keys = sorted(
            row[0] for row in db.sql(f"FROM {dimension.table}").fetchall()
        )
        new_keys = sorted(
            row["new_sk"]
            for row in result.to_pylist()
            if row["dimension_name"] == dimension.name
        )
        assert existing_keys + new_keys == sorted({*existing_keys, *new_keys})


@pytest.mark.parametrize("name", ["approx_hot_keys"])
def test_hot_key_estimates_are_within_error_bounds(name, result, db):
    estimates = {row[:2]: row[2:] for row in arrow_to_rows(result)}
    for column, natural_id, row_count, total in db.sql(
        load_sql("id_frequencies")
    ).fetchall():
        if estimate := estimates.pop((column, natural_id), None):
            assert row_count >= 0.008 * total and estimate == (
                pytest.approx(row_count, abs=0.001 * total),
                total,
            )
        else:
            assert row_count < 0.01 * total
    assert not estimates


@pytest.mark.parametrize("name", ["stream_all_layers"])
def test_streaming_pipeline_merges_all_files_and_gold_row_count_matches_silver(
    name, result, db
):
    row_counts = dict(
        arrow_to_rows(result.sort_by("batch_no").select(["task_name", "layer_rows"]))
    )
    assert (
        row_counts.get("bronze", 0)
        == db.sql(load_sql("bronze_rows_after_late_files")).fetchall()[0][0]
    )
    assert row_counts.get("gold") == row_counts.get("silver")
    assert (
        len(set(arrow_to_rows(result.select(["batch_no", "task_no"]))))
        == result.num_rows
        == 2 * len(row_counts)
    )


@pytest.mark.parametrize("name", ["bronze_sales_compaction"])
def test_compaction_leaves_one_file_for_a_small_month(name, result):
    for month in result.to_pylist():
        assert month["files_before"] >= max(month["load_dates"], 1)
        assert month["files_after"] == 1 and month["bytes_after"] > 0


@pytest.mark.parametrize("name", ["warehouse_rebuild"])
def test_rebuild_matches_daily_reference_sql_loads(name, result, db):
    def replace_temp_table(table, statement):
        db.execute(f"CREATE OR REPLACE TEMPORARY TABLE {table} AS {statement}")

    deliveries = sorted(
        db.sql(
            f"SELECT file_ts, table_name, file_name FROM ({load_sql('deliveries')})"
        ).fetchall()
    )
    replace_temp_table("all_lines", "FROM landed_lines")
    for table in (*BRONZE_TO_STAR_TABLE, *BRONZE_TO_STAR_TABLE.values()):
        replace_temp_table(table, f"FROM {table} LIMIT 0")
    expected = []
    for key_prefix, load_date in enumerate(
        sorted({file_ts.date() for file_ts, _, _ in deliveries}), start=2
    ):
        files = {
            table: file_name
            for file_ts, table, file_name in deliveries
            if file_ts.date() == load_date
        }
        replace_temp_table(
            "landed_lines", f"FROM all_lines WHERE file_name IN {list(files.values())}"
        )
        for bronze_table in BRONZE_TO_STAR_TABLE:
            replace_temp_table(
                bronze_table,
                load_sql(f"bronze_{bronze_table.removeprefix('raw_')}_load"),
            )
        metrics = {
            table: values
            for table, *values in db.sql(load_sql("silver_layer_run")).fetchall()
        }
        for (bronze_table, table), entity in zip(
            BRONZE_TO_STAR_TABLE.items(), ("customers", "products", "stores", "facts")
        ):
            replace_temp_table(
                table,
                load_sql(f"loaded_{entity}").replace("1_000_", f"{key_prefix}_000_", 1),
            )
            expected.append(
                (
                    load_date,
                    table,
                    files.get(bronze_table),
                    len(db.sql(f"FROM {bronze_table}")),
                    *metrics[table],
                )
            )
    assert to_multiset(arrow_to_rows(result)) == to_multiset(expected)


def arrow_to_rows(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def to_rounded_multiset(rows):
    return to_multiset(
        [
            f"{value:.9g}" if isinstance(value, float) and value else value
            for value in row
        ]
        for row in rows
    )

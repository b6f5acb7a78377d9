"""Data quality checks for the Bronze, Silver and Gold gates. Checks on the same rows share one scan."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns, union_all
from stratamart.functions.numbers import total
from stratamart.operators.id_sets import IdSet
from stratamart.operators.merge import join_snapshots
from stratamart.quality.customers import find_history_errors
from stratamart.quality.facts import (
    find_amount_mismatches,
    fact_failure_conditions,
    has_invalid_amount,
)
from stratamart.quality.gate import with_status
from stratamart.schemas import BRONZE, DIMENSIONS, STAR, Dimension, Tables
from stratamart.sizes import has_small_inputs


def bronze_checks(bronze: Tables, sales: DataFrame | None = None) -> DataFrame:
    """Run four checks per table: not empty, no null ids, no null ingestion timestamps and no duplicate ids.

    If `sales` is given, the id and timestamp checks use it instead of the full Bronze sales table.
    """
    return with_status(
        union_all(
            _raw_table_checks(
                name, bronze[name], sales if name == "raw_sales" else None
            )
            for name in BRONZE
        )
    )


def silver_checks(
    silver: Tables, adjacent_versions: bool = False, priced: DataFrame | None = None
) -> DataFrame:
    """Run seventeen checks on surrogate keys, required columns, customer history, amounts and referential integrity.

    `date_continuity` compares every expired version with the active one, so a valid history of three or more
    versions fails. With `adjacent_versions`, it compares each version with the next one instead.
    Amounts are validated against current prices for all facts, or only for those in `priced` if given.
    """
    facts = silver["fact_sales"]
    customers = silver["dim_customer"]
    mismatches_df = find_amount_mismatches(
        facts if priced is None else priced, silver["dim_product"]
    )
    history_checks_df = _history_checks(customers)
    if adjacent_versions:
        continuity_df = _count_failures(
            find_history_errors(customers),
            date_continuity=_count_if("problem IN ('gap', 'overlap')"),
        )
        history_checks_df = history_checks_df.filter(
            "check_name != 'date_continuity'"
        ).unionByName(continuity_df)
    checks = [
        *[
            _dimension_checks(dimension, silver[dimension.table])
            for dimension in DIMENSIONS
        ],
        history_checks_df,
        _count_failures(mismatches_df, amount_mismatch=F.count("amount")),
        _fact_checks(
            facts,
            silver,
            {"amount_not_positive": has_invalid_amount()},
            null_is_orphan=False,
        ),
    ]
    return with_status(union_all(checks))


def gold_checks(
    gold: Tables,
    silver: Tables,
    first_day: date,
    last_day: date,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Run eleven checks: Gold row counts match Silver, and every fact has valid keys, amount and date.

    If `facts` is given, the row-level checks use it instead of the full Gold fact table.
    """
    facts = gold["fact_sales"] if facts is None else facts
    conditions = fact_failure_conditions(first_day, last_day)
    row_counts_df = (
        union_all(
            [
                _count_table_rows(gold, "gold_count"),
                _count_table_rows(silver, "silver_count"),
            ]
        )
        .groupBy("check_name")
        .agg(
            *alias_columns(
                gold_count=F.max("gold_count"), silver_count=F.max("silver_count")
            )
        )
    )
    checks = [
        row_counts_df.withColumn("failures", F.expr("abs(gold_count - silver_count)")),
        _fact_checks(facts, gold, conditions, null_is_orphan=True),
    ]
    return with_status(union_all(checks))


def measure_publication_drift(gold: Tables, silver: Tables) -> DataFrame:
    """Compare each Gold table with Silver row by row, to detect drift that matching row counts would hide.

    A Gold row is current, stale (its values differ in Silver) or withdrawn (its key is missing from Silver).
    Silver rows whose key is missing from Gold are unpublished.
    """

    def measure_table_drift(table_name: str) -> DataFrame:
        key, *value_cols = STAR[table_name].names
        gold_df = gold[table_name].select(key, F.struct(value_cols).alias("published"))
        silver_df = silver[table_name].select(key, F.struct(value_cols).alias("loaded"))
        counts = alias_columns(
            current_rows=_count_if("published = loaded"),
            stale_rows=_count_if("published != loaded"),
            withdrawn_rows=_count_if("loaded IS NULL"),
            unpublished_rows=_count_if("published IS NULL"),
        )
        return join_snapshots(gold_df, silver_df, key).agg(
            F.lit(table_name).alias("table_name"), *counts
        )

    return union_all(map(measure_table_drift, STAR))


def _count_if(condition: str) -> Column:
    return F.expr(f"count_if({condition})")


def _count_failures(df: DataFrame, **failure_counts: Column) -> DataFrame:
    """Evaluate several aggregates in one pass and return them as rows of `check_name` and `failures`."""
    return df.agg(*alias_columns(**failure_counts)).unpivot(
        [], list(failure_counts), "check_name", "failures"
    )


def _raw_table_checks(
    table_name: str, df: DataFrame, subset_df: DataFrame | None
) -> DataFrame:
    id_counts_df = (
        (df if subset_df is None else subset_df)
        .groupBy(F.col(df.columns[0]).alias("id"))
        .agg(
            *alias_columns(
                copies=F.count("*"), untimed=_count_if("ingested_at IS NULL")
            )
        )
    )
    row_count = total("copies") if subset_df is None else df.agg(F.count("*")).scalar()
    failure_counts = {
        "not_empty": (row_count == 0).cast("bigint"),
        "null_id": total(F.expr("if(id IS NULL, copies, 0)")),
        "null_ingested_at": total("untimed"),
        "duplicate_id": _count_if("id IS NOT NULL AND copies > 1"),
    }
    return (
        id_counts_df.agg(*alias_columns(row_count=row_count, **failure_counts))
        .unpivot("row_count", list(failure_counts), "check_name", "failures")
        .select(
            F.lit(table_name).alias("table_name"), "check_name", "row_count", "failures"
        )
    )


def _dimension_checks(dimension: Dimension, df: DataFrame) -> DataFrame:
    required_cols = [
        name
        for name in df.columns
        if name not in (dimension.surrogate_key, "effective_date")
    ]
    key_counts_df = df.groupBy(F.col(dimension.surrogate_key).alias("sk")).agg(
        *alias_columns(
            copies=F.count("*"),
            incomplete=_count_if(
                " OR ".join(f"{name} IS NULL" for name in required_cols)
            ),
        )
    )
    failure_counts = {
        f"{dimension.name}_sk_null": total(F.expr("if(sk IS NULL, copies, 0)")),
        f"{dimension.name}_sk_duplicate": _count_if("sk IS NOT NULL AND copies > 1"),
        f"{dimension.name}_columns_null": total("incomplete"),
    }
    return _count_failures(key_counts_df, **failure_counts)


def _history_checks(customers: DataFrame) -> DataFrame:
    """Check customer history, counting continuity errors as all expired/active pairs minus the contiguous ones.

    This avoids materializing the pairs.
    """
    transition_date = F.expr("if(is_active = 1, start_date, date_add(end_date, 1))")
    transitions_df = customers.groupBy("customer_id", transition_date).agg(
        *alias_columns(
            active=_count_if("is_active = 1"), expired=_count_if("is_active = 0")
        )
    )
    version_counts_df = transitions_df.groupBy("customer_id").agg(
        *alias_columns(
            meeting=F.expr("sum(active * expired)"),
            active=F.sum("active"),
            expired=F.sum("expired"),
        )
    )
    return _count_failures(
        version_counts_df,
        several_active=_count_if("active > 1"),
        date_continuity=total(F.expr("active * expired - meeting")),
        expired_without_active=total(F.expr("if(active = 0, expired, 0)")),
    )


def _fact_checks(
    facts: DataFrame, star: Tables, conditions: dict[str, Column], null_is_orphan: bool
) -> DataFrame:
    """Count the facts matching each failure condition, and the orphans per dimension, in a single scan.

    Large fact tables are checked without a shuffle, provided the packed dimension keys can be broadcast.
    """
    if has_small_inputs(facts):
        return _fact_checks_per_key(facts, star, conditions, null_is_orphan)
    flagged_df = facts
    all_conditions = dict(conditions)
    for dimension in DIMENSIONS:
        key = dimension.surrogate_key
        is_known_col = f"_known_{dimension.name}"
        known_keys = IdSet(star[dimension.table], key)
        if not known_keys.is_small:
            return _fact_checks_per_key(facts, star, conditions, null_is_orphan)
        flagged_df = known_keys.mark(flagged_df, is_known_col)
        all_conditions[f"{dimension.name}_orphan"] = ~F.col(is_known_col) & (
            F.isnotnull(key) | null_is_orphan
        )
    return _count_failures(
        flagged_df,
        **{name: F.count_if(condition) for name, condition in all_conditions.items()},
    )


def _fact_checks_per_key(
    facts: DataFrame, star: Tables, conditions: dict[str, Column], null_is_orphan: bool
) -> DataFrame:
    """Run the fact checks, aggregating by key before the dimension join to avoid skew from hot keys."""
    keys = [dimension.surrogate_key for dimension in DIMENSIONS]
    key_counts_df = (
        facts.select(
            F.posexplode(F.array(keys)).alias("dimension", "key"),
            *alias_columns(**conditions),
        )
        .groupBy("dimension", "key")
        .agg(
            *alias_columns(
                facts=F.count("*"),
                **{name: _count_if(f"dimension = 0 AND {name}") for name in conditions},
            )
        )
    )
    known_keys_df = union_all(
        star[dimension.table].selectExpr(
            f"{index} AS dimension",
            f"{dimension.surrogate_key} AS key",
            "true AS known",
        )
        for index, dimension in enumerate(DIMENSIONS)
    )
    is_orphan = F.isnull("known") & (F.isnotnull("key") | null_is_orphan)
    orphan_counts = {
        f"{dimension.name}_orphan": total(
            F.when(is_orphan & (F.col("dimension") == index), F.col("facts"))
        )
        for index, dimension in enumerate(DIMENSIONS)
    }
    joined_df = key_counts_df.join(
        known_keys_df.distinct(), ["dimension", "key"], "left"
    )
    return _count_failures(
        joined_df, **{name: total(name) for name in conditions}, **orphan_counts
    )


def _count_table_rows(star: Tables, count_col: str) -> DataFrame:
    counts = {name: {f"{name}_count": F.count("*")} for name in STAR}
    counts["dim_customer"]["active_customer_count"] = _count_if("is_active = 1")
    return union_all(_count_failures(star[name], **counts[name]) for name in STAR).toDF(
        "check_name", count_col
    )

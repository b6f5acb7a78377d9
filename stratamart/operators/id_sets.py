"""Bitmap-based set operations on sequential ids, such as transaction ids.

Each task packs its ids into 64-bit bitmaps before the shuffle. Sequential ids are dense, so there are
far fewer bitmaps than rows to shuffle and sort; sparse ids cost one bitmap each.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import union_all
from stratamart.operators.ordering import with_next, with_running_total
from stratamart.sizes import fits_broadcast
from stratamart.storage.scratch import materialize


class IdSet:
    """A bitmap-encoded set of a DataFrame's non-null ids, used to filter other DataFrames.

    Bitmaps can be broadcast for far more ids than a plain list can, which avoids shuffling the filtered rows.
    """

    def __init__(self, df: DataFrame, key: str):
        bitmaps = _build_bitmaps(key, bits=df).toDF("_base", "_bits")
        # The optimizer only has an accurate size estimate once the bitmaps are materialized.
        self._words = bitmaps if fits_broadcast(bitmaps) else materialize(bitmaps)
        self._has_id = _bitmap_contains(key)
        self.is_small = fits_broadcast(self._words)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter to the rows whose id is in the set if it `is_small`; otherwise keep all rows to avoid a shuffle."""
        return df.join(self._words, self._has_id, "left_semi") if self.is_small else df

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose id is null or not in the set."""
        return df.join(self._words, self._has_id, "left_anti")

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean `output_col` indicating whether each row's id is in the set."""
        joined = df.join(self._words, self._has_id, "left")
        return joined.withColumn(output_col, F.isnotnull("_base")).drop(
            *self._words.columns
        )


def bitmap_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Left or inner join to a lookup table with unique ids, broadcasting it packed at up to 64 ids per row.

    Each bitmap carries arrays of values sorted by id, so an id's array index is the number of set bits below its own.
    """
    array_cols = {name: f"_all_{name}" for name in lookup_df.columns if name != key}
    bitmaps = (
        lookup_df.filter(F.isnotnull(key))
        .groupBy(F.expr(f"{key} & -64L").alias("_base"))
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS _bits"),
            F.sort_array(F.collect_list(F.struct(key, *array_cols))).alias("_rows"),
        )
        .select(
            "_base",
            "_bits",
            *[
                F.col("_rows")[name].alias(array_col)
                for name, array_col in array_cols.items()
            ],
        )
    )
    index = F.expr(f"bit_count(_bits & ~shiftleft(-1L, int({key} & 63)))")
    values = [
        F.get(array_col, index).alias(name) for name, array_col in array_cols.items()
    ]
    return df.join(F.broadcast(bitmaps), _bitmap_contains(key), how).select(
        key, *df.drop(key).columns, *values
    )


def estimate_bitmap_join_bytes(lookup_df: DataFrame, key: str) -> int:
    """Estimate the memory `bitmap_join` needs for a lookup table of numeric columns."""
    num_ids, num_bitmaps = lookup_df.agg(
        F.count(key), F.expr(f"approx_count_distinct({key} & -64L)")
    ).first()
    return 64 * num_bitmaps + (len(lookup_df.columns) - 1) * (
        24 * num_bitmaps + 8 * num_ids
    )


def enumerate_new_ids(
    df: DataFrame, existing_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Return the distinct non-null ids in `df` but not in `existing_df`, numbered from 1 in ascending order."""
    bitmaps = (
        _build_bitmaps(key, sent=df, known=existing_df)
        .selectExpr("base", "sent & ~known AS bits")
        .filter("bits != 0")
    )
    return (
        with_running_total(bitmaps, ["base"], F.bit_count("bits"), "reached")
        .withColumn("place", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(bits, place) = 1")
        .selectExpr(
            f"base + place AS {key}",
            f"reached - bit_count(shiftrightunsigned(bits, place)) + 1 AS {output_col}",
        )
    )


def find_id_gaps(key: str, *tables: DataFrame) -> DataFrame:
    """Return the id ranges between the overall minimum and maximum that are missing from every table."""

    def decode_ids_sql(mask: str) -> str:
        return f"transform(filter(sequence(0, 63), place -> getbit({mask}, place) = 1), place -> base + place)"

    bitmaps = _build_bitmaps(key, bits=union_all(df.select(key) for df in tables))
    runs = bitmaps.selectExpr(
        decode_ids_sql("bits & ~shiftleft(bits, 1)") + " AS first_id",
        decode_ids_sql("bits & ~shiftrightunsigned(bits, 1)") + " AS last_id",
    ).select(F.inline(F.arrays_zip("first_id", "last_id")))
    return (
        with_next(runs, ["first_id"], F.col("first_id"), "next_id")
        .selectExpr("try_add(last_id, 1) AS gap_start", "next_id - 1 AS gap_end")
        .filter("gap_start <= gap_end")
        .withColumn(
            "missing_ids", F.expr("try_add(try_subtract(gap_end, gap_start), 1)")
        )
    )


def _bitmap_contains(key: str) -> Column:
    return F.expr(f"({key} & -64L) = _base AND getbit(_bits, int({key} & 63)) = 1")


def _build_bitmaps(key: str, **id_sets: DataFrame) -> DataFrame:
    """Build one row per `base` (a multiple of 64) with one bitmap column per set, where bit n represents id base + n."""
    bit_masks = union_all(
        df.filter(F.isnotnull(key)).selectExpr(
            f"{key} & -64L AS base", f"shiftleft(1L, int({key} & 63)) AS {name}"
        )
        for name, df in id_sets.items()
    )
    return bit_masks.groupBy("base").agg(
        *[F.coalesce(F.bit_or(name), F.lit(0)).alias(name) for name in id_sets]
    )

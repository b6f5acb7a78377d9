"""Exact co-occurrence counts for item pairs that share at least two groups, for groups of any size."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.operators.lookup import lookup_join, materialize_if_large
from stratamart.sizes import get_shuffle_partitions
from stratamart.storage.scratch import materialize

# Groups with more items than this count as large and are never collected whole in a single task.
TILE_SIZE = 1000
# Maximum number of large groups that are probed for candidate pairs instead of expanded into all pairs.
MAX_PROBED_GROUPS = 16


def find_cooccurring_pairs(
    memberships: DataFrame,
    tile_size: int = TILE_SIZE,
    max_probed_groups: int = MAX_PROBED_GROUPS,
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that have at least two groups in common, with that count as `shared`.

    Pair generation is quadratic in group size, and nearly all pairs from a huge group occur nowhere else, so the
    largest groups are not expanded. A qualifying pair is either in a regular group or in the intersection of two
    of the largest. Candidates come only from those, and the largest groups are then probed for each candidate.
    `memberships` holds distinct rows of group columns and `item`. It is read several times, so materialize it first.
    """
    group_cols = _group_columns(memberships)
    large_groups = (
        memberships.groupBy(group_cols).count().filter(F.col("count") > tile_size)
    )
    top_groups = (
        large_groups.orderBy(F.desc("count"), *group_cols)
        .limit(max_probed_groups)
        .select(group_cols)
        .toArrow()
    )
    if top_groups.num_rows == 0:
        return _count_pairs(
            _generate_pairs(memberships.withColumn("tiles", F.lit(1)), group_cols),
            F.lit(1),
        ).filter("shared >= 2")

    numbered_groups = top_groups.append_column(
        "group_no", pa.array(range(top_groups.num_rows), pa.int32())
    )
    probed_groups = F.broadcast(
        memberships.sparkSession.createDataFrame(numbered_groups)
    )
    item_groups = materialize(
        memberships.join(probed_groups, group_cols)
        .groupBy("item")
        .agg(F.collect_list("group_no").alias("homes"))
    )
    overlaps = item_groups.withColumn("home", F.explode("homes")).withColumn(
        "other_home", F.explode("homes")
    )
    regular_pairs = _generate_tiled_pairs(
        memberships.join(probed_groups, group_cols, "left_anti"), tile_size
    ).withColumn("seen", F.lit(1))
    overlap_pairs = _generate_tiled_pairs(
        overlaps.filter("home < other_home").drop("homes"), tile_size
    ).withColumn("seen", F.lit(0))
    candidates = with_item_values(
        _count_pairs(regular_pairs.unionByName(overlap_pairs), F.col("seen")),
        item_groups,
        memberships,
    )
    shared_count_sql = (
        "shared + coalesce(array_size(array_intersect(homes_a, homes_b)), 0) AS shared"
    )
    return candidates.selectExpr("item_a", "item_b", shared_count_sql).filter(
        "shared >= 2"
    )


def with_item_values(
    pairs: DataFrame, item_values: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Join both items of each pair to `item_values` (`item` and one value column), suffixing the value with _a and _b."""
    for suffix in ("a", "b"):
        item_col, value_col = (f"{name}_{suffix}" for name in item_values.columns)
        pairs = lookup_join(
            pairs,
            item_values.toDF(item_col, value_col),
            item_col,
            keys_like=memberships.select(F.col("item").alias(item_col)),
        )
    return pairs


def _group_columns(memberships: DataFrame) -> list[str]:
    return [name for name in memberships.columns if name != "item"]


def _count_pairs(pairs: DataFrame, weight: Column) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum(weight).alias("shared"))


def _generate_tiled_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    group_cols = _group_columns(memberships)
    tile_counts = (
        memberships.groupBy(group_cols)
        .agg(F.ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    return _generate_pairs(
        lookup_join(memberships, materialize_if_large(tile_counts), group_cols).fillna(
            {"tiles": 1}
        ),
        group_cols,
    )


def _generate_pairs(memberships: DataFrame, group_cols: list[str]) -> DataFrame:
    """Generate item pairs by hashing each group's items into its `tiles` and distributing tile pairs across tasks."""
    num_partitions = get_shuffle_partitions(memberships.sparkSession)
    tiled_items = memberships.selectExpr(
        *group_cols,
        "item",
        "pmod(xxhash64(item), tiles) AS tile",
        "explode(sequence(0, tiles - 1)) AS partner",
    ).withColumns(
        {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
    )
    # Use a fixed partition count, because adaptive execution would size these tasks by their much smaller input.
    tile_pairs = (
        tiled_items.repartition(num_partitions, *group_cols, "low", "high")
        .groupBy(*group_cols, "low", "high")
        .agg(
            F.expr("collect_list(item) FILTER (WHERE tile = low) AS lows"),
            F.expr("collect_list(item) FILTER (WHERE tile = high) AS highs"),
        )
    )
    return (
        tile_pairs.withColumn("one", F.explode("lows"))
        .withColumn("other", F.explode("highs"))
        .filter("low != high OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )

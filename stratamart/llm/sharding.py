"""Size-balanced sharding by sample-based range partitioning, using only DataFrame functions.

Each row is assigned an integer key. Quantiles of a size-weighted key sample split the key space into many small
ranges. Exact range sizes are computed, oversized ranges are resampled and split again, and consecutive ranges are
assigned to shards. The driver collects a fixed number of samples per range regardless of input size, and the full
rows are shuffled only once.
"""

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stratamart.frames import array_literal
from stratamart.llm.columns import pack_columns, unpack_columns
from stratamart.sizes import get_shuffle_partitions
from stratamart.storage.scratch import materialize

# Key layout: the high bits come from the group hash, and the low bits distinguish rows within the group.
GROUP_BITS, MEMBER_BITS = 40, 22
SAMPLES_PER_RANGE = 16
# A range is oversized if it exceeds this multiple of the target size.
MAX_RANGE_SIZE_FACTOR = 3


def record_bytes() -> Column:
    """Return a document's stored size: the UTF-8 byte length of its text plus eight bytes for its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8


def assign_shards(
    docs: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | str = "text",
    ranges_per_shard: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` id and a `slot`, the row's consecutive zero-based position within that shard.

    Each shard's total `size` (default: `record_bytes`) differs from the mean by at most a few ranges or one row.
    Rows with the same `group` are adjacent and share a shard, unless the group makes a range oversized, in which case
    it is split like any other oversized range. Pass `group="doc_id"` to distribute duplicates across shards instead.

    The result depends on the rows, the arguments and the shuffle partition count, but not on input partitioning.
    Rows with the same id and group are interchangeable and get distinct slots. Null is a valid id or group, and a
    null or non-positive size is treated as 1. Shards are empty only if there are too few rows to fill them.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    row_size = F.greatest(
        (record_bytes() if size is None else size).cast("long"), F.lit(1)
    )
    member_hash = F.xxhash64(F.lit(seed), "doc_id")
    key = _build_shard_key(
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), group), 64 - GROUP_BITS),
        member_hash,
    )
    keyed_df = pack_columns(docs, key=key, member=member_hash, bytes=row_size)

    sizes_df = materialize(_aggregate_sizes_by_key(keyed_df))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    range_bytes = (sizes_df.agg(F.sum("bytes")).first()[0] or 1) / max(
        shards * ranges_per_shard, 8 * n_partitions
    )
    keyed_df, sizes_df = _salt_hot_keys(keyed_df, sizes_df, range_bytes)
    bounds, ranges = _compute_range_bounds(sizes_df, range_bytes)

    # Empty ranges keep a placeholder to preserve indexing and are never looked up.
    assignments = [None] * (len(bounds) + 1)
    for row, assignment in zip(
        ranges, _assign_ranges_to_shards(ranges, shards, n_partitions)
    ):
        assignments[row.range] = assignment
    assignment = array_literal(
        assignments, "struct<shard: int, task: int, first_slot: bigint>"
    )[F.col("range")]
    assigned_df = (
        keyed_df.withColumn("range", _find_range_index(bounds))
        .withColumn("place", assignment)
        .select("*", "place.*")
    )
    range_window = Window.partitionBy("shard", "task", "range").orderBy("key", "member")
    slot = F.col("first_slot") + F.row_number().over(range_window) - 1
    return unpack_columns(
        assigned_df.repartitionById(n_partitions, "task").withColumn("slot", slot),
        "shard",
        "slot",
    )


def write_shards(
    sharded_df: DataFrame, folder: str, shuffle_seed: int | None = None
) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet files under `shard=<n>/`, sorted by slot.

    Duplicates occupy adjacent slots. Set `shuffle_seed` to write each file in a reproducible random order instead, so
    that training does not read duplicates consecutively. Neither ordering moves rows between partitions.
    """
    sort_key = (
        F.col("slot")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "shard", "slot")
    )
    sharded_df.sortWithinPartitions("shard", sort_key).write.partitionBy(
        "shard"
    ).parquet(folder)


def _build_shard_key(group: Column, member_hash: Column) -> Column:
    return F.shiftleft(group, MEMBER_BITS) + F.shiftrightunsigned(
        member_hash, 64 - MEMBER_BITS
    )


def _aggregate_sizes_by_key(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.groupBy("key").agg(
        F.sum("bytes").alias("bytes"), F.count("*").alias("rows")
    )


def _salt_hot_keys(
    keyed_df: DataFrame, sizes_df: DataFrame, range_bytes: float
) -> tuple[DataFrame, DataFrame]:
    """Salt keys whose duplicate rows would make a range oversized, since range bounds cannot split a single key.

    The salt depends on row position, so the salted rows are materialized. There are fewer hot keys than ranges.
    """
    hot_keys = sizes_df.filter(
        (F.col("rows") > 1) & (F.col("bytes") > MAX_RANGE_SIZE_FACTOR * range_bytes)
    ).collect()
    if not hot_keys:
        return keyed_df, sizes_df
    is_hot = F.col("key").isin([row.key for row in hot_keys])
    salted_key = _build_shard_key(
        F.shiftright("key", MEMBER_BITS), F.xxhash64(F.monotonically_increasing_id())
    )
    salted_df = materialize(keyed_df.filter(is_hot).withColumn("key", salted_key))
    return keyed_df.filter(~is_hot).unionByName(salted_df), sizes_df.filter(
        ~is_hot
    ).unionByName(_aggregate_sizes_by_key(salted_df))


def _compute_range_bounds(
    sizes_df: DataFrame, range_bytes: float
) -> tuple[list[int], list[Row]]:
    """Return bounds that leave no multi-key range oversized, along with the exact sizes of the non-empty ranges."""
    # Align the initial bounds to group boundaries.
    bounds = sorted(
        {
            key >> MEMBER_BITS << MEMBER_BITS
            for key in _sample_range_bounds(sizes_df, range_bytes, 0)
        }
    )
    for iteration in count(1):
        bucketed_df = sizes_df.withColumn("range", _find_range_index(bounds))
        aggs = [F.sum("bytes"), F.sum("rows"), F.min("key"), F.max("key")]
        ranges = sorted(
            bucketed_df.groupBy("range")
            .agg(*aggs)
            .toDF("range", "bytes", "rows", "low", "high")
            .collect()
        )
        oversized = [
            row
            for row in ranges
            if row.bytes > MAX_RANGE_SIZE_FACTOR * range_bytes and row.low < row.high
        ]
        if not oversized:
            return bounds, ranges
        oversized_df = bucketed_df.filter(
            F.col("range").isin([row.range for row in oversized])
        )
        # Splitting at each range's maximum key guarantees progress even if sampling yields no useful bounds.
        max_keys = [row.high for row in oversized]
        bounds = sorted(
            {
                *bounds,
                *_sample_range_bounds(oversized_df, range_bytes, iteration),
                *max_keys,
            }
        )


def _sample_range_bounds(
    sizes_df: DataFrame, range_bytes: float, seed: int
) -> Iterator[int]:
    """Yield key quantiles spaced `range_bytes` apart, sampling keys with probability proportional to size."""
    bytes_per_sample = range_bytes / SAMPLES_PER_RANGE
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / 2**53
    current_bytes = 0.0
    for key, size in sorted(
        sizes_df.filter(uniform * bytes_per_sample < F.col("bytes"))
        .select("key", "bytes")
        .collect()
    ):
        # Upweight small keys to account for similar keys that were not sampled.
        weight = max(size, bytes_per_sample)
        if current_bytes + weight > range_bytes:
            yield key
            current_bytes = 0.0
        current_bytes += weight


def _find_range_index(bounds: Iterable[int]) -> Column:
    """Use binary search to count the sorted bounds that are less than or equal to `key`."""
    bounds = list(bounds)
    bounds_array = array_literal(bounds, "bigint")
    strides = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, index + stride) <= F.col("key"),
            index + stride,
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _assign_ranges_to_shards(
    ranges: list[Row], shards: int, n_partitions: int
) -> Iterator[dict[str, int]]:
    """Yield each range's shard, task and first slot.

    Each shard ends at the range bound closest to an even share of the remaining bytes.
    """
    total_bytes = sum(row.bytes for row in ranges)
    shard = slot = shard_start = byte_offset = 0
    for index, row in enumerate(ranges):
        remaining_shards = shards - shard
        is_full = (
            byte_offset + row.bytes / 2 - shard_start
            > (total_bytes - shard_start) / remaining_shards
        )
        if slot and (is_full or len(ranges) - index < remaining_shards):
            shard = shard + 1
            slot = 0
            shard_start = byte_offset
        yield {
            "shard": shard,
            "task": byte_offset * n_partitions // total_bytes,
            "first_slot": slot,
        }
        slot += row.rows
        byte_offset += row.bytes

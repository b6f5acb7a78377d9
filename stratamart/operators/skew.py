"""Hot key detection and salted joins for skewed data.

Key frequencies are estimated from a sample. They affect only partitioning, never the join result.
"""

import math
import re
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratamart.frames import ColumnNames, array_literal, name_list
from stratamart.sizes import (
    has_small_inputs,
    get_max_input_bytes,
    get_shuffle_partitions,
)

# Hot keys are split so that this many splits add up to the size of an average task.
SPLITS_PER_TASK = 4
# Maximum number of keys to salt. Each remaining key accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# Approximate amount of input to sample.
PROFILE_SAMPLE_BYTES = 1024**2
MIN_SAMPLE_FRACTION = 1e-5

# Maps the hash of each hot key, including null, to its number of salts.
HotKeys = dict[int, int]


class HotKeyProfile:
    """Hot values for several join keys of one DataFrame, computed lazily in a single pass.

    `enrich_sample` adds key columns to the sample that the DataFrame only gains from a later join.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[ColumnNames],
        enrich_sample: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.rows = df
        self._keys = list(map(name_list, keys))
        self._extend = enrich_sample

    def hot(self, on: ColumnNames) -> HotKeys:
        return self._hot_by_key[self._keys.index(name_list(on))]

    @cached_property
    def _hot_by_key(self) -> list[HotKeys]:
        fraction = min(
            1.0,
            max(
                MIN_SAMPLE_FRACTION,
                PROFILE_SAMPLE_BYTES / max(get_max_input_bytes(self.rows), 1),
            ),
        )
        key_cols = [
            name for name in self.rows.columns if any(name in on for on in self._keys)
        ]
        sample = self.rows.select(key_cols).sample(fraction, seed=0)
        hashes = F.posexplode(F.array(*[F.xxhash64(*on) for on in self._keys])).alias(
            "key", "hash"
        )
        hashed_sample = (self._extend(sample) if self._extend else sample).select(
            hashes
        )
        counts = hashed_sample.groupingSets(
            [["key", "hash"], []], "key", "hash"
        ).count()
        num_splits = get_shuffle_partitions(self.rows.sparkSession) * SPLITS_PER_TASK
        # The first row is the grand total, which has a null hash.
        max_rows = 1 + len(self._keys) * min(num_splits, MAX_HOT_KEYS)
        top_counts = counts.orderBy(F.desc("count"), "hash").limit(max_rows).collect()
        hot_keys = [{} for _ in self._keys]
        for key_index, key_hash, count in top_counts[1:]:
            num_salts = math.ceil(
                num_splits * count * len(self._keys) / top_counts[0]["count"]
            )
            if count > 1 and num_salts > 1:
                hot_keys[key_index][key_hash] = num_salts
        return hot_keys


def is_skewed(df: DataFrame, key: str) -> bool:
    """Return whether the DataFrame is large and has at least one hot key."""
    return not has_small_inputs(df) and bool(HotKeyProfile(df, [key]).hot(key))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str, hot_keys: HotKeys
) -> DataFrame:
    """Join by salting the rows of `df` that have a hot key and replicating the matching lookup rows once per salt."""
    entries = (
        {"_key_hash": key_hash, "_salts": num_salts}
        for key_hash, num_salts in hot_keys.items()
    )
    inlined_entries = F.inline(
        array_literal(entries, "struct<_key_hash: bigint, _salts: int>")
    )
    # Safe to broadcast: two numeric columns and at most a few times MAX_HOT_KEYS rows.
    salt_counts = F.broadcast(
        df.sparkSession.range(1, numPartitions=1).select(inlined_entries)
    )
    is_hot = F.xxhash64(*on) == F.col("_key_hash")
    # Hashing the input partition id spreads even identical rows, and stays deterministic across task retries.
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"map<|variant", dtype)
    ]
    row_hash = F.hash(F.spark_partition_id(), *hashable_cols)
    # Null keys never match, so they can take any salt without replicating lookup rows.
    has_null_key = F.expr(" OR ".join(f"{name} IS NULL" for name in on))
    salt = (
        F.when(has_null_key, row_hash)
        .when(F.isnull("_salts"), 0)
        .otherwise(F.pmod(row_hash, "_salts"))
    )
    salted = df.join(salt_counts, is_hot, "left").withColumn("_salt", salt)

    cast_lookup = lookup_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in df.dtypes if name in on}
    )
    all_salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    replicated = (
        cast_lookup.join(salt_counts, is_hot, "left")
        .withColumn("_salt", all_salts)
        .drop(*salt_counts.columns)
    )
    return (
        salted.drop(*salt_counts.columns)
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )

"""Temperature mixing: reweight sources by a power of their token shares, using only DataFrame functions.

A source with share p gets the normalized weight p ** exponent. Exponent 1 preserves the original distribution and
exponent 0 makes it uniform; bisection finds the exponent that meets the targets. Each source's weight determines its
quota of the token budget.

A source's n documents are hashed into about sqrt(n) blocks, and each epoch reads the blocks in its own permutation.
The quota covers a number of full epochs plus one partial epoch. The partial epoch's cutoff is a single number per
source, so each document's sample count can be computed row by row. No text is shuffled as long as one row per source
can be broadcast.
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.llm.columns import pack_columns, unpack_columns
from stratamart.operators.lookup import lookup_join
from stratamart.storage.scratch import materialize

# Bit width of a document's key and of its position in an epoch. The high bits identify the block.
KEY_BITS = 60


def word_count() -> Column:
    """Count the whitespace-delimited words in `text`. Used as the default token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    entropy: float = 1.0,
    max_epochs: float = math.inf,
    budget: int | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample about `budget` tokens (default: the corpus total) using temperature-scaled `source` weights.

    Weights are flattened until their entropy reaches `entropy` times that of a uniform distribution, subject to no
    source being read more than `max_epochs` times. Each source meets its quota to within half a document.

    Each row is emitted once per epoch that samples it, with `n_tokens`, its source's `weight`, a zero-based `epoch`
    and a `position` in [0, 1). When sorted by position, any contiguous range has roughly the same source mixture.

    Null is treated as a regular source. Null or negative token counts become 0, and sources with no tokens are
    dropped. Rows with the same ID, text and source are sampled together. The result is independent of partitioning.
    """
    keyed_df = pack_columns(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        source=F.struct(F.col("source").alias("name")),
        key=F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - KEY_BITS
        ),
        n_tokens=F.greatest(
            (word_count() if tokens is None else tokens).cast("long"), F.lit(0)
        ),
    )
    token_counts = materialize(
        keyed_df.groupBy("source", "key").agg(F.sum("n_tokens").alias("tokens"))
    )
    quotas = _compute_source_quotas(token_counts, entropy, max_epochs, budget)
    sampling_plans = materialize(
        quotas.join(
            _find_partial_epoch_cutoffs(token_counts, quotas, seed), "source", "left"
        ).fillna(0, "end")
    )

    n_copies = F.col("whole_epochs") + (
        _shuffled_position(F.col("whole_epochs"), seed) < F.col("end")
    ).cast("long")
    sampled_df = (
        lookup_join(keyed_df, sampling_plans, "source", "inner")
        .withColumn("copies", n_copies)
        .filter("copies > 0")
    )
    epochs = F.col("whole_epochs") + F.col("end") / 2**KEY_BITS
    # Clamp below 1, since rounding would otherwise put a source's last document at exactly 1.
    position = F.least(
        (F.col("epoch") + _shuffled_position(F.col("epoch"), seed) / 2**KEY_BITS)
        / epochs,
        F.lit(1 - 2**-53),
    )
    exploded_df = sampled_df.withColumn(
        "epoch", F.expr("explode(sequence(0L, copies - 1))")
    ).withColumn("position", position)
    return unpack_columns(exploded_df, "n_tokens", "weight", "epoch", "position")


def solve_exponent(
    size_histogram: Mapping[int, int], entropy: float, max_epochs: float, budget: int
) -> float:
    """Return the largest exponent in [0, 1] that meets the entropy target, raised if needed to respect `max_epochs`.

    `size_histogram` maps each positive token count to the number of sources of that size.
    """
    total_tokens = sum(size * n_sources for size, n_sources in size_histogram.items())
    if not 0 <= entropy <= 1 or budget < 0:
        raise ValueError(
            "entropy must lie between 0 and 1, and the budget must not be negative"
        )
    if not total_tokens:
        return 1.0
    if budget > max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total_tokens} in {max_epochs} epochs"
        )
    min_size = min(size_histogram)
    target_entropy = entropy * math.log(sum(size_histogram.values()))

    def is_below_target_entropy(exponent: float) -> bool:
        normalizer = _compute_normalizer(size_histogram, exponent)
        weights = (
            (size**exponent / normalizer, n_sources)
            for size, n_sources in size_histogram.items()
        )
        return (
            -math.fsum(
                n_sources * weight * math.log(weight) for weight, n_sources in weights
            )
            < target_entropy
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            budget * min_size**exponent / _compute_normalizer(size_histogram, exponent)
            <= max_epochs * min_size
        )

    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_epoch_limit),
    )


def _compute_normalizer(size_histogram: Mapping[int, int], exponent: float) -> float:
    return math.fsum(
        n_sources * size**exponent for size, n_sources in size_histogram.items()
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest value in [0, 1] that satisfies `predicate`. Return 1 if there is none."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_source_quotas(
    token_counts: DataFrame, entropy: float, max_epochs: float, budget: int | None
) -> DataFrame:
    """Compute each source's `weight`, number of `blocks`, and quota as `whole_epochs` plus `rest` remaining tokens."""
    source_totals = token_counts.groupBy("source").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("documents")
    )
    sources = materialize(source_totals.filter("supply > 0"))
    # Safe to collect: sources totaling T tokens have fewer than sqrt(2T) distinct sizes.
    size_histogram = dict(sources.groupBy("supply").count().collect())
    if budget is None:
        budget = sum(size * n_sources for size, n_sources in size_histogram.items())
    exponent = solve_exponent(size_histogram, entropy, max_epochs, budget)
    weight = F.pow("supply", exponent) / (
        _compute_normalizer(size_histogram, exponent) or 1
    )
    quota = F.least(F.round(weight * budget), F.col("supply") * float(max_epochs)).cast(
        "long"
    )
    return sources.withColumns({"weight": weight, "quota": quota}).selectExpr(
        "source",
        "weight",
        "shiftleft(1L, int(ceil(log2(documents) / 2))) AS blocks",
        "quota div supply AS whole_epochs",
        "quota % supply AS rest",
    )


def _block_width() -> Column:
    return F.expr(f"{2**KEY_BITS} div blocks")


def _shuffled_position(epoch: Column, seed: int) -> Column:
    """Return the position of `key` in an epoch. Any odd stride permutes the blocks, as their count is a power of 2."""
    stride, shift = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), "source", epoch), "blocks")
        for salt in range(2)
    )
    block = F.call_function("div", F.col("key"), _block_width())
    return (block * stride.bitwiseOR(1) + shift) % F.col(
        "blocks"
    ) * _block_width() + F.col("key") % _block_width()


def _find_partial_epoch_cutoffs(
    token_counts: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """For each source with a partial epoch, find the cutoff position `end` at which its `rest` tokens are exhausted.

    A running sum over the source's blocks finds the last block, and a second one within that block finds the last
    document. For a source with n documents, each window covers about sqrt(n) rows.
    """
    positions = lookup_join(token_counts, quotas.filter("rest > 0"), "source", "inner")
    positions = positions.withColumn(
        "place", _shuffled_position(F.col("whole_epochs"), seed)
    )
    positions = positions.withColumn(
        "block", F.col("place") - F.col("place") % _block_width()
    )

    def sum_preceding_tokens(order_col: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("tokens")

    blocks = positions.groupBy("source", "rest", "block").agg(
        F.sum("tokens").alias("tokens")
    )
    blocks = blocks.withColumn("room", F.col("rest") - sum_preceding_tokens("block"))
    cutoff_blocks = materialize(
        blocks.filter("0 <= room AND room < tokens").select("source", "block", "room")
    )
    candidates = lookup_join(positions, cutoff_blocks, ["source", "block"], "inner")
    is_within_quota = sum_preceding_tokens("place") + F.col("tokens") / 2 <= F.col(
        "room"
    )
    cutoffs = candidates.withColumn(
        "end", F.when(is_within_quota, F.col("place") + 1).otherwise(F.col("block"))
    )
    return cutoffs.groupBy("source").agg(F.max("end").alias("end"))

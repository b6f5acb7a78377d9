"""Interpolated character n-gram models, fitted with Spark on all texts and looked up in sorted hash arrays.

Models operate on UTF-8 bytes, so they need no tokenizer, have no out-of-vocabulary words and support any script. Each
n-gram is packed into one integer. A context has at most 256 continuations, so estimation has no hot keys.

Smoothing gives each n-gram a discounted probability (`own`) and each context a backoff weight (`escape`) for the next
shorter context: p(byte | context) = own + escape * p(byte | shorter context). One table can hold any number of
independent models, such as one per language.

Models are never pruned to fit in memory. The most frequent entries are broadcast, up to a limit. N-grams that need
any other entries are scored by joining against the full table, which gives the same result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratamart.llm.scanning import (
    TextBuffer,
    group_values_by_text,
    iter_slices,
    pre_aggregate_sums,
    make_text_udf,
)
from stratamart.operators.lookup import lookup_join
from stratamart.storage.scratch import materialize

MAX_ORDER = 7
# Each broadcast entry takes 12 bytes.
MAX_BROADCAST_ENTRIES = 4_000_000
# The start and end markers are bytes that never occur in UTF-8.
_BEGIN, _END = b"\xff", b"\xfe"
_SLICE_BYTES = 2 * 2**20
# Key each text by two independent hashes, since a single 64-bit hash would collide across billions of texts.
_TEXT_KEY = ["text_hash", "text_crc"]

# Adds `own` and `escape` to n-grams (`model`, `n`, `gram`, `context`, `frequency`, `extensions`), given the max order.
Smoothing = Callable[[DataFrame, int], DataFrame]
# Maps a slice of texts to a boolean mask of the texts to keep.
TextFilter = Callable[[pa.Array], np.ndarray]
_Numbers = TypeVar("_Numbers", np.ndarray, Column)


def model_id(name: Column) -> Column:
    """Hash a model name, which may be null, to a numeric ID."""
    return F.shiftright(F.xxhash64(name, F.isnull(name)), 1)


def kneser_ney(grams: DataFrame, order: int) -> DataFrame:
    """Apply modified Kneser-Ney smoothing (Chen and Goodman, 1998).

    Lower-order n-grams use continuation counts: the number of distinct preceding bytes. Counts of 1, 2 and 3 or more
    each get a discount, estimated per model and order from the number of n-grams with counts 1 to 4. If the estimate
    is undefined or out of range, the discount falls back to half the count.
    """
    grams = grams.withColumn("count", F.expr(f"if(n = {order}, frequency, extensions)"))
    counts_of_counts = [
        F.count_if(F.col("count") == count).alias(f"n{count}") for count in (1, 2, 3, 4)
    ]

    def estimate_discount(count: int) -> Column:
        estimate = F.expr(
            f"{count} - {count + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{count + 1}, n{count})"
        )
        return F.when((estimate > 0) & (estimate < count), estimate).otherwise(
            count / 2
        )

    discounts = grams.groupBy("model", "n").agg(*counts_of_counts)
    discounts = materialize(
        discounts.select(
            "model", "n", F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
        )
    )
    discount = F.expr("element_at(discounts, int(least(count, 3)))")
    total = _over_context_window(F.sum("count"))
    return lookup_join(grams, discounts, ["model", "n"]).withColumns(
        {
            "own": (F.col("count") - discount) / total,
            "escape": _over_context_window(F.sum(discount)) / total,
        }
    )


def witten_bell(min_context_count: int) -> Smoothing:
    """Build a variable-order Witten-Bell smoother that only uses contexts seen at least `min_context_count` times."""

    def smooth(grams: DataFrame, order: int) -> DataFrame:
        counts_df = grams.withColumns(
            {
                "total": _over_context_window(F.sum("frequency")),
                "kinds": _over_context_window(F.count("*")),
            }
        )
        return counts_df.filter(f"n = 1 OR total >= {min_context_count}").withColumns(
            {
                "own": F.expr("frequency / (total + kinds)"),
                "escape": F.expr("kinds / (total + kinds)"),
            }
        )

    return smooth


@dataclass(frozen=True)
class NgramModels:
    """Fitted models: the full `entries` table (`key`, `value`), with its top entries broadcast as two sorted arrays."""

    order: int
    entries: DataFrame
    arrays: Broadcast
    arrays_are_complete: bool

    def score(self, df: DataFrame, **extra_columns: Column) -> DataFrame:
        """Replace `model` and `text` with `log_probability`, in nats per byte including the end marker.

        A model with no training data is uniform over all 256 bytes. `extra_columns` are additional expressions over
        the text; they are added to the output and evaluated in the same Python UDF pass.
        """
        order = self.order
        arrays = self.arrays
        is_complete = self.arrays_are_complete
        score_udf = make_text_udf(
            lambda strings, models: _score_slice(
                strings, models, order, arrays.value, is_complete
            ),
            "nats double, length bigint, deferred array<bigint>",
            _SLICE_BYTES,
        )
        scored_df = df.withColumns(
            {**extra_columns, "measured": score_udf("text", "model")}
        )
        scored_df = scored_df.select("*", "measured.*").drop("measured")
        if not is_complete:
            hashes = dict(
                zip(_TEXT_KEY, (F.xxhash64("model", "text"), F.crc32("text")))
            )
            scored_df = materialize(scored_df.withColumns(hashes).drop("text"))
            scored_df = lookup_join(
                scored_df, self._deferred_nats(scored_df), _TEXT_KEY
            )
            scored_df = scored_df.withColumn(
                "nats", F.expr("nats + coalesce(deferred_nats, 0)")
            )
        output_columns = [*df.drop("model", "text").columns, *extra_columns]
        return scored_df.select(
            *output_columns, F.expr("nats / length AS log_probability")
        )

    def _deferred_nats(self, scored_df: DataFrame) -> DataFrame:
        """For each distinct text, sum the log probabilities of n-grams that the broadcast arrays could not resolve."""
        texts = scored_df.filter("size(deferred) > 0").dropDuplicates(_TEXT_KEY)
        occurrences = materialize(
            texts.select(*_TEXT_KEY, "model", F.explode("deferred").alias("gram"))
        )
        keys = _keys(F.col("model"), F.col("gram"), self.order)
        grams = materialize(occurrences.select("model", "gram").distinct())
        lookup_keys_df = grams.select(
            "*", F.posexplode(F.array(*keys)).alias("part", "key")
        )
        values = [
            F.coalesce(
                F.max(F.when(F.col("part") == index, F.col("value"))).cast("double"),
                F.lit(default),
            )
            for index, default in enumerate(_get_unseen_defaults(self.order))
        ]
        nats = F.ln(_interpolate(values)).alias("nats")
        gram_scores = (
            lookup_join(lookup_keys_df, self.entries, "key")
            .groupBy("model", "gram")
            .agg(nats)
        )
        return (
            lookup_join(occurrences, gram_scores, ["model", "gram"])
            .groupBy(_TEXT_KEY)
            .agg(F.sum("nats").alias("deferred_nats"))
        )


def fit_ngram_models(
    df: DataFrame,
    order: int,
    smoothing: Smoothing,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    text_filter: TextFilter | None = None,
) -> NgramModels:
    """Fit one model per `model` value (see `model_id`) on every byte of `text`, which must not be null.

    If `text_filter` is given, texts that it rejects are excluded from the counts.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    grams = materialize(
        _expand_suffix_ngrams(_count_ngrams(df, order, text_filter), order)
    )
    smoothed_df = smoothing(
        grams.withColumn("context", F.shiftright("gram", 8)), order
    ).withColumns(
        {
            "context_frequency": _over_context_window(F.sum("frequency")),
            "is_first": F.col("gram") == _over_context_window(F.min("gram")),
        }
    )

    def make_entry(key: Column, value_col: str, frequency_col: str) -> Column:
        return F.struct(
            key.alias("key"),
            F.col(value_col).cast("float").alias("value"),
            F.col(frequency_col).alias("uses"),
        )

    gram_key, context_key = _hash_ngram_and_context(
        F.col("model"), F.col("gram"), F.col("n").cast("long")
    )
    entry_pair = F.array(
        make_entry(gram_key, "own", "frequency"),
        make_entry(context_key, "escape", "context_frequency"),
    )
    entries = materialize(
        smoothed_df.select(
            F.inline(F.slice(entry_pair, 1, 1 + F.col("is_first").cast("int")))
        )
    )
    return NgramModels(
        order, entries.drop("uses"), *_broadcast_top_entries(entries, broadcast_entries)
    )


def _over_context_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("model", "n", "context"))


def _count_ngrams(
    df: DataFrame, order: int, text_filter: TextFilter | None
) -> DataFrame:
    def iter_ngram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch_slice in (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["text"], _SLICE_BYTES)
        ):
            if text_filter:
                batch_slice = batch_slice.filter(text_filter(batch_slice["text"]))
            for _, gram_ids, models, grams in _iter_ngram_batches(
                batch_slice["text"], batch_slice["model"], order
            ):
                yield pa.table(
                    {"model": models, "gram": grams, "frequency": np.bincount(gram_ids)}
                )

    partial_counts = df.select("model", "text").mapInArrow(
        lambda batches: pre_aggregate_sums(
            iter_ngram_counts(batches), ["model", "gram"]
        ),
        "model bigint, gram bigint, frequency bigint",
    )
    return partial_counts.groupBy("model", "gram").agg(
        F.sum("frequency").alias("frequency")
    )


def _expand_suffix_ngrams(max_order_grams: DataFrame, order: int) -> DataFrame:
    """Derive the n-grams of every length `n`, with their `frequency` and `extensions` (distinct preceding bytes).

    Preceding bytes are tracked in a bitmap of four 64-bit integers, so a single aggregation covers all lengths.
    """
    suffixes = max_order_grams.withColumn(
        "n", F.expr(f"explode(sequence(1, {order}))")
    ).withColumns(
        {
            "gram": F.expr("gram % shiftleft(1L, 8 * n)"),
            "before": F.expr("int(shiftright(gram, 8 * n) & 255)"),
        }
    )
    bit_counts = [
        f"bit_count(bit_or(if(before div 64 = {i}, shiftleft(1L, before % 64), 0)))"
        for i in range(4)
    ]
    return suffixes.groupBy("model", "n", "gram").agg(
        F.sum("frequency").alias("frequency"),
        F.expr(" + ".join(bit_counts)).alias("extensions"),
    )


def _broadcast_top_entries(entries: DataFrame, limit: int) -> tuple[Broadcast, bool]:
    """Broadcast up to `limit` of the most frequent entries as sorted arrays. Also return whether all entries fit."""
    bucketed_df = entries.withColumn("grade", F.floor(4 * F.log2("uses")))
    n_entries, cutoff_bucket = 0, -1
    for bucket, count in sorted(
        bucketed_df.groupBy("grade").count().collect(), reverse=True
    ):
        n_entries += count
        if n_entries > limit:
            cutoff_bucket = bucket
            break
    top_entries = (
        bucketed_df.filter(F.col("grade") > cutoff_bucket)
        .select("key", "value")
        .toArrow()
        .sort_by("key")
    )
    # Append a sentinel above all keys so that binary search always returns a valid index.
    keys = np.append(top_entries["key"], np.iinfo(np.int64).max)
    values = np.append(top_entries["value"], np.float32(0))
    return (
        entries.sparkSession.sparkContext.broadcast((keys, values)),
        n_entries <= limit,
    )


def _iter_ngram_batches(
    strings: pa.Array, models: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of the n-grams ending at each text byte and end marker. Only very long texts need several batches.

    Each batch holds the n-gram count per text, each occurrence's index into the distinct (model, n-gram) pairs, and
    the models and n-grams of those pairs.
    """
    texts = TextBuffer(strings, _BEGIN * MAX_ORDER, _END)
    batch_bytes = 2 * _SLICE_BYTES
    for offset in range(0, len(texts.data) - MAX_ORDER, batch_bytes):
        data = texts.data[offset : offset + batch_bytes + MAX_ORDER]
        byte_windows = np.ndarray(len(data) - MAX_ORDER, ">i8", data, strides=1)
        grams = (byte_windows & (256**order - 1))[data[MAX_ORDER:] != _BEGIN[0]]
        starts, ends = np.clip(
            [texts.offsets[:-1], texts.offsets[1:] - MAX_ORDER],
            offset,
            offset + batch_bytes,
        )
        encoded = pa.array(
            np.repeat(models.to_numpy(), ends - starts) + grams
        ).dictionary_encode()
        gram_ids = encoded.indices.to_numpy()
        distinct_grams = np.empty(len(encoded.dictionary), np.int64)
        distinct_grams[gram_ids] = grams
        yield ends - starts, gram_ids, encoded.dictionary.to_numpy() - distinct_grams, distinct_grams


def _hash_ngram_and_context(
    model: _Numbers, gram: _Numbers, n: int | Column
) -> list[_Numbers]:
    """Return the hashes of an n-gram and its context. Hashes are collision-free within a model."""
    key = model + n * 2**57 + gram
    return [key, key + 2**56 - gram % 256]


def _keys(model: _Numbers, gram: _Numbers, order: int) -> list[_Numbers]:
    """Return the lookup keys for an n-gram's `own` and `escape` values, from the shortest context to the longest."""
    return [
        key
        for n in range(1, order + 1)
        for key in _hash_ngram_and_context(model, gram % 256**n, n)
    ]


def _get_unseen_defaults(order: int) -> list[float]:
    """Return the defaults for each order: probability 0 for unseen n-grams and backoff weight 1 for unseen contexts."""
    return [0.0, 1.0] * order


def _interpolate(values: Sequence[_Numbers]) -> _Numbers:
    probability = 1 / 256
    for discounted_prob, backoff_weight in zip(values[::2], values[1::2]):
        probability = discounted_prob + backoff_weight * probability
    return probability


def _lookup_log_probabilities(
    models: np.ndarray,
    grams: np.ndarray,
    order: int,
    keys: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's log probability from the sorted arrays, and whether all of its entries were found."""
    terms, all_found = [], np.ones(len(grams), bool)
    # Binary search is several times faster when consecutive lookups follow similar paths.
    sort_order = np.argsort(models + grams)
    indices = np.empty(len(grams), np.int64)
    for lookup_keys, default in zip(
        _keys(models, grams, order), _get_unseen_defaults(order)
    ):
        indices[sort_order] = np.searchsorted(keys, lookup_keys[sort_order])
        found = keys[indices] == lookup_keys
        terms.append(np.where(found, values[indices], default).astype(float))
        all_found &= found
    return np.log(_interpolate(terms)), all_found


def _score_slice(
    strings: pa.Array, models: pa.Array, order: int, arrays: tuple, is_complete: bool
) -> dict:
    nats, deferred = np.zeros(len(strings)), []
    for lengths, gram_ids, distinct_models, grams in _iter_ngram_batches(
        strings, models, order
    ):
        log_probs, all_found = _lookup_log_probabilities(
            distinct_models, grams, order, *arrays
        )
        is_resolved = all_found | is_complete
        text_ids = np.repeat(np.arange(len(strings)), lengths)
        nats += np.bincount(
            text_ids, np.where(is_resolved, log_probs, 0)[gram_ids], len(strings)
        )
        unresolved_indices = np.flatnonzero(~is_resolved[gram_ids])
        deferred.append(
            [text_ids[unresolved_indices], grams[gram_ids[unresolved_indices]]]
        )
    deferred_by_text = group_values_by_text(
        *np.concatenate(deferred, axis=1), len(strings)
    )
    return {
        "nats": nats,
        "length": pc.add(pc.binary_length(strings), 1),
        "deferred": deferred_by_text,
    }

"""Training utilities shared by the learned filters: fold assignment, bounded sampling and calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.scanning import sanitize_text
from stratamart.storage.scratch import materialize


def assign_fold(num_folds: int) -> Column:
    """Return the CRC-32 of `doc_id` as a string, modulo `num_folds`: reproducible in any tool. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` (0 or 1) for at most `max_examples` labelled documents, sampled by id hash.

    Null ids and null labels are dropped. Duplicate ids resolve to the maximum label and the minimum text.
    The result is materialized so that it can be reused.
    """
    valid_labels = labels.select(
        "doc_id", (F.col(label_col).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    ordered = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
    )
    # Broadcast the sample (at most max_examples rows of two numbers) to filter the corpus without a shuffle.
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(ordered.limit(max_examples)), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return (1 + F.tanh(log_odds / 2)) / 2


def calibrate(
    examples: DataFrame,
    features: list[Column],
    prior: tuple[float, ...],
    sample_weight: Column | int = 1,
) -> tuple[float, ...]:
    """Fit a logistic regression of `label` on one or two small-range features and return its intercept and slopes.

    Spark bins the examples by their features rounded to two decimals, and Newton's method runs on that grid. A ridge
    penalty shrinks the coefficients towards `prior`, which keeps them finite on separable data and yields `prior` when
    there are no examples. Each row is weighted by `sample_weight`.
    """
    bins = [
        F.round(feature, 2).alias(f"x{index}") for index, feature in enumerate(features)
    ]
    sums = [
        F.round(F.sum(value * sample_weight), 6) for value in (F.col("label"), F.lit(1))
    ]
    bin_counts = examples.groupBy(*bins).agg(*sums).collect()
    grid = np.array(sorted(bin_counts), float).reshape(-1, len(features) + 2)
    inputs = np.insert(grid[:, :-2], 0, 1, axis=1)
    positives = grid[:, -2]
    totals = grid[:, -1]
    weights = np.array(prior, float)
    for _ in range(200):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (totals * probabilities - positives) + weights - prior
        hessian = (
            inputs.T * totals * probabilities * (1 - probabilities)
        ) @ inputs + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, 2 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())

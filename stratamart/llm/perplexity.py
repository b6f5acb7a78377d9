"""Quality filtering with heuristic rules and per-language perplexity bounds.

A modified Kneser-Ney model is fitted for each language on all of its prose-like documents. Other documents are
excluded so that the model does not learn common low-quality patterns as normal. High perplexity indicates noise,
markup or another language; low perplexity indicates boilerplate or repetitive patterns. The bounds are derived from
the perplexities of the training documents, so no labels are needed.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.frames import alias_columns
from stratamart.llm.columns import unpack_columns
from stratamart.llm.ngram_model import (
    MAX_BROADCAST_ENTRIES,
    fit_ngram_models,
    kneser_ney,
    model_id,
)
from stratamart.llm.scanning import sanitize_text
from stratamart.llm.text_statistics import measure_texts, text_statistics
from stratamart.operators.lookup import lookup_join
from stratamart.storage.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A text counts as prose if it passes the two base filters above and has at most this many symbols per 100 words.
MAX_PROSE_SYMBOLS = 10
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Floor on the spread of log perplexity, so that the bounds do not collapse for a language of near-duplicates.
MIN_SPREAD = 0.02
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Text statistics, either as a struct column or as NumPy arrays within a task.
_Counts = Column | dict[str, np.ndarray]


def classify_by_perplexity(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    order: int = 5,
    lower_stddevs: float = 5.0,
    upper_stddevs: float = 8.0,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Return one row per document with the `carry` columns, the `REPORTED_STATISTICS` and the filter result.

    `base_failed` flags texts that are too short or too repetitive, including null and empty ones. `kept` flags the
    remaining texts whose `perplexity` is between `lower_bound` and `upper_bound`, inclusive. The bounds are
    `lower_stddevs` and `upper_stddevs` robust standard deviations from the median log perplexity of the document's
    `lang`. They are wider for texts shorter than the median, since an average over fewer bytes has higher variance.

    Null is treated as a separate language. A language with no prose has null bounds and all its rows are rejected.
    Rows are not deduplicated, and identical texts in the same language get the same result. Include `text` in `carry`
    to filter without a join.
    """
    texts = docs.select(
        alias_columns(
            row=F.struct(*carry), model=model_id(F.col("lang")), text=sanitize_text()
        )
    )
    models = fit_ngram_models(
        texts,
        order,
        kneser_ney,
        broadcast_entries,
        lambda strings: _is_prose(measure_texts(strings)),
    )
    counts = F.col("counts")
    scored_df = materialize(
        models.score(
            texts, counts=text_statistics(F.col("text")), language=F.col("model")
        ).select(
            "row",
            "language",
            *[counts[name].alias(name) for name in REPORTED_STATISTICS],
            *alias_columns(
                base_failed=_fails_base_filter(counts),
                is_prose=_is_prose(counts),
                surprise=-F.col("log_probability"),
            ),
        )
    )

    language_stats = (
        scored_df.filter("is_prose")
        .groupBy("language")
        .agg(
            F.percentile_approx("surprise", [0.25, 0.5, 0.75]).alias("quartiles"),
            F.percentile_approx("word_chars", 0.5).alias("usual_chars"),
        )
    )
    robust_stddev = F.expr(
        f"greatest((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}, {MIN_SPREAD})"
    )
    robust_stddev *= F.expr("sqrt(greatest(usual_chars / greatest(word_chars, 1), 1))")
    result_df = lookup_join(
        scored_df, materialize(language_stats), "language"
    ).withColumns(
        {
            "perplexity": F.exp("surprise"),
            "lower_bound": F.exp(
                F.expr("quartiles[1]") - lower_stddevs * robust_stddev
            ),
            "upper_bound": F.exp(
                F.expr("quartiles[1]") + upper_stddevs * robust_stddev
            ),
        }
    )
    is_within_bounds = F.expr(
        "(perplexity BETWEEN lower_bound AND upper_bound) IS TRUE"
    )
    result_df = result_df.withColumn("kept", ~F.col("base_failed") & is_within_bounds)
    return unpack_columns(
        result_df,
        *REPORTED_STATISTICS,
        "base_failed",
        "kept",
        "perplexity",
        "lower_bound",
        "upper_bound",
    )


def _fails_base_filter(counts: _Counts) -> Column | np.ndarray:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )


def _is_prose(counts: _Counts) -> Column | np.ndarray:
    return ~_fails_base_filter(counts) & (
        100 * counts["n_symbols"] <= MAX_PROSE_SYMBOLS * counts["n_words"]
    )

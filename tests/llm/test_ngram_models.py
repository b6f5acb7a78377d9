"""Tests for n-gram models against their textbook recursions, and for the perplexity and URL filters built on them."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratamart.llm import ngram_model, queries
from stratamart.llm.ngram_model import (
    fit_ngram_models,
    kneser_ney,
    model_id,
    witten_bell,
)
from stratamart.llm.perplexity import classify_by_perplexity
from stratamart.llm.training import calibrate
from stratamart.llm.url_filter import classify_urls
from tests.llm.corpus import collect_ordered_column, generate_text
from tests.support import create_df

ORDER, MIN_CONTEXT = 4, 5


def extract_ngrams(text):
    padded = b"\xff" * (ORDER - 1) + text.encode() + b"\xfe"
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def fit_reference_model(texts, is_kneser_ney):
    """Return a function that computes the probability of an n-gram's last byte given its context."""
    ngram_counts = {
        n: Counter(gram[-n:] for text in texts for gram in extract_ngrams(text))
        for n in range(1, ORDER + 1)
    }
    if is_kneser_ney:
        ngram_counts |= {
            n: Counter(gram[1:] for gram in ngram_counts[n + 1])
            for n in range(1, ORDER)
        }
    counts_of_counts = {n: Counter(ngram_counts[n].values()) for n in ngram_counts}
    counts_by_context = defaultdict(list)
    for counts in ngram_counts.values():
        for gram, count in counts.items():
            counts_by_context[gram[:-1]].append(count)

    def discount(n, count):
        count, freqs = min(count, 3), counts_of_counts[n]
        if count and freqs[count] and freqs[1]:
            estimate = (
                count
                - (count + 1)
                * freqs[1]
                / (freqs[1] + 2 * freqs[2])
                * freqs[count + 1]
                / freqs[count]
            )
            if 0 < estimate < count:
                return estimate
        return count / 2

    def probability(gram):
        if not gram:
            return 1 / 256
        n = len(gram)
        counts = counts_by_context[gram[:-1]]
        backoff_prob = probability(gram[1:])
        if not counts or (not is_kneser_ney and n > 1 and sum(counts) < MIN_CONTEXT):
            return backoff_prob
        if is_kneser_ney:
            discounted_mass = sum(discount(n, count) for count in counts)
            return (
                ngram_counts[n][gram]
                - discount(n, ngram_counts[n][gram])
                + discounted_mass * backoff_prob
            ) / sum(counts)
        return (ngram_counts[n][gram] + len(counts) * backoff_prob) / (
            sum(counts) + len(counts)
        )

    return probability


@pytest.mark.parametrize(
    "is_kneser_ney, broadcast_entries",
    [(True, 10**6), (True, 1500), (True, 0), (False, 10**6)],
)
def test_scores_match_reference_for_any_broadcast_limit(
    large_spark, monkeypatch, is_kneser_ney, broadcast_entries
):
    # Lower the slice size so that most of the texts are longer than one slice.
    monkeypatch.setattr(ngram_model, "_SLICE_BYTES", 100)

    def make_docs(named_texts):
        rows = [(doc_id, *row) for doc_id, row in enumerate(named_texts)]
        docs = create_df(
            large_spark, "doc_id int, name string, text string", rows
        ).coalesce(2)
        return docs.withColumn("model", model_id(F.col("name")))

    rng = random.Random(1)
    train_rows = [
        (name, generate_text(rng, 60, name or "south"))
        for name in ("north", None)
        for _ in range(8)
    ] + [(None, "")]
    eval_rows = [
        *train_rows[::3],
        ("north", generate_text(rng, 30)),
        ("north", "ка 😀"),
        ("north", ""),
        ("unseen", "abc"),
    ] * 2
    smoothing = kneser_ney if is_kneser_ney else witten_bell(MIN_CONTEXT)
    models = fit_ngram_models(
        make_docs(train_rows), ORDER, smoothing, broadcast_entries
    )
    assert len(models.arrays.value[0]) - 1 <= broadcast_entries
    assert models.arrays_are_complete == (broadcast_entries == 10**6)

    corpora = {
        name: [text for train_name, text in train_rows if train_name == name]
        for name, _ in eval_rows
    }
    reference_models = {
        name: fit_reference_model(texts, is_kneser_ney)
        for name, texts in corpora.items()
    }
    assert sum(
        reference_models["north"](b" ka" + bytes([last_byte]))
        for last_byte in range(256)
    ) == pytest.approx(1)
    log_probs_by_doc = [
        [math.log(reference_models[name](gram)) for gram in extract_ngrams(text)]
        for name, text in eval_rows
    ]
    expected = [sum(log_probs) / len(log_probs) for log_probs in log_probs_by_doc]
    assert collect_ordered_column(
        models.score(make_docs(eval_rows)), "log_probability"
    ) == pytest.approx(expected, rel=1e-5)


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    rng = random.Random(2)
    clean_rows = [
        (language, generate_text(rng, 150, language))
        for language in ("north", "east")
        for _ in range(150)
    ]
    # Synthetic junk: random letters, pipe-separated text, and a few boilerplate words repeated in random order.
    noise = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(150)
    )
    boilerplate = " ".join(
        rng.choices(
            ["subscribetoournewsletter", "allrightsreserved", "clickheretocontinue"],
            k=150,
        )
    )
    junk_rows = [
        ("north", noise),
        ("north", generate_text(rng, 150, "north").replace(" ", " | ")),
        ("east", boilerplate),
    ]
    docs = create_df(
        spark,
        "doc_id int, lang string, text string",
        [(doc_id, *row) for doc_id, row in enumerate(junk_rows + clean_rows)],
    )
    noise_row, piped_row, boilerplate_row, *other_rows = (
        classify_by_perplexity(docs).orderBy("doc_id").collect()
    )
    assert not any(
        row.kept or row.base_failed for row in (noise_row, piped_row, boilerplate_row)
    )
    assert (
        min(noise_row.perplexity, piped_row.perplexity) > noise_row.upper_bound
        and boilerplate_row.perplexity < boilerplate_row.lower_bound
    )
    assert (
        all(row.kept for row in other_rows)
        and other_rows[-1].upper_bound < other_rows[0].lower_bound
    )


def test_perplexity_filter_agrees_with_sample_quality_labels(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    classified = queries.perplexity_verdicts(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    retention_rates = dict(
        classified.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1


def test_calibration_recovers_logistic_coefficients_and_returns_prior_on_empty_input(
    spark,
):
    label_expr = "int(rand(2) < 1 / (1 + exp(1 - 2 * x))) AS label"
    examples = spark.range(0, 50_000, 1, 2).selectExpr("randn(1) AS x", label_expr)
    assert calibrate(examples, [F.col("x")], (0.0, 9.0)) == pytest.approx(
        (-1, 2), abs=0.06
    )
    assert calibrate(examples.limit(0), [F.col("x")], (0.5, 9.0)) == (0.5, 9.0)


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    # The URLs are synthetic.
    rng = random.Random(3)
    words = {
        "allow": "library museum school garden recipes",
        "block": "casino pills bets jackpot loans",
    }

    def make_url(verdict, domain):
        return f"https://{'-'.join(rng.choices(words[verdict].split(), k=2))}.{domain}/{rng.randrange(999)}"

    matched = [
        (make_url(verdict, f"{verdict}.test"), verdict)
        for verdict in words
        for _ in range(200)
    ]
    unmatched = [
        (make_url(verdict, "test"), verdict) for verdict in words for _ in range(50)
    ]
    pages = create_df(spark, "url string, truth string", matched + unmatched)
    classified = classify_urls(pages, {"allow.test/": "allow", "BLOCK.test": "block"})
    assert (
        classified.filter("rule IS NULL").count() == 100
        and classified.filter("verdict != truth").isEmpty()
    )
    blocklist_only = classify_urls(pages, {"block.test/": "block"})
    assert blocklist_only.filter("rule IS NULL").select(
        "verdict", "score"
    ).distinct().collect() == [("allow", 0)]


@pytest.mark.parametrize("mark", ["?", "#"])
def test_url_models_score_query_strings_fragments_and_schemeless_urls(spark, mark):
    # The URLs are synthetic.
    rng = random.Random(4)
    words = {
        "allow": "library museum school garden recipes",
        "block": "casino pills bets jackpot loans",
    }

    def make_url(prefix, verdict):
        return f"{prefix}{mark}to={'-'.join(rng.choices(words[verdict].split(), k=4))}"

    matched = [
        (make_url(f"https://{verdict}.test/{page}", verdict), verdict)
        for verdict in words
        for page in range(100)
    ]
    unmatched = [
        (make_url(prefix, verdict), verdict)
        for verdict in words
        for prefix in ("https://c.test/go", "c.test/go")
    ]
    case_variants = [
        (f"{prefix}/go{mark}to=casino-pills", "block")
        for prefix in ("https://d.test", "HTTPS://D.TEST")
    ]
    pages = create_df(
        spark, "url string, truth string", matched + unmatched + case_variants
    )
    classified = (
        classify_urls(pages, {"allow.test/": "allow", "block.test/": "block"})
        .filter("rule IS NULL")
        .collect()
    )
    assert {row.url: row.verdict for row in classified} == dict(
        unmatched + case_variants
    )
    assert {(row.host, row.path) for row in classified} == {
        ("c.test", "/go"),
        ("d.test", "/go"),
        ("", ""),
    }
    assert len({row.score for row in classified if row.host == "d.test"}) == 1

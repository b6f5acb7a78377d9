"""Tests for Viterbi decoding, language spans in multilingual texts, and accuracy on held-out documents."""

import itertools
import random

import numpy as np
import pytest

from stratamart.llm import queries
from stratamart.llm.language_id import viterbi_decode, fit_language_model
from tests.llm.corpus import SYLLABLES, documents, collect_ordered_column, generate_text
from tests.support import to_multiset, create_df


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, 100, language))
        for language in [*SYLLABLES, "north"]
        for _ in range(20)
    ]
    return fit_language_model(
        create_df(
            spark,
            "lang string, text string",
            [*rows, (None, "ignored"), ("digits", "1 2")],
        )
    )


@pytest.mark.parametrize("penalty", [0.0, 1.5, 100.0])
def test_viterbi_matches_exhaustive_search(penalty):
    rng = np.random.default_rng(2)
    scores = rng.normal(0, 2, (9, 3))
    counts = rng.integers(0, 7, 40)
    word_ids = rng.integers(0, 9, counts.sum())

    def score_path(words, path):
        return scores[words, list(path)].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )

    offsets = np.cumsum(counts)[:-1]
    for words, path in zip(
        np.split(word_ids, offsets),
        np.split(viterbi_decode(scores, word_ids, counts, penalty), offsets),
    ):
        best_score = max(
            score_path(words, candidate)
            for candidate in itertools.product(range(3), repeat=len(words))
        )
        assert score_path(words, path) == pytest.approx(best_score)


def test_segments_passages_by_language_and_ignores_isolated_foreign_word(spark, model):
    rng = random.Random(3)
    passages = [
        (generate_text(rng, n_words, language).strip(".,"), language)
        for language, n_words in zip(SYLLABLES, (30, 90, 1))
    ]
    mixed_text = " — ".join(text for text, _ in passages)
    noisy_text = f"{generate_text(rng, 20)} la {generate_text(rng, 20)}"
    mixed_row, noisy_row = (
        model.identify(documents(spark, [mixed_text, noisy_text]))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (mixed_text[start:end], language) for start, end, language in mixed_row.spans
    ] == passages
    assert mixed_row.lang_pred == "south" and 0.6 < mixed_row.score < 0.8
    assert [span.lang for span in noisy_row.spans] == [
        "north"
    ] and noisy_row.score > 0.99


def test_script_determines_language_and_unknown_script_falls_back_to_most_frequent(
    spark, model
):
    predictions = model.identify(
        documents(spark, ["ЩЁЮЯ", "你好", "12 😀\ufe0f", None])
    )
    assert collect_ordered_column(predictions, "lang_pred") == [
        "east",
        "north",
        "und",
        "und",
    ]
    assert collect_ordered_column(predictions, "score") == pytest.approx(
        [1, 1 / 3, 0, 0]
    )


def test_model_without_languages_predicts_undetermined(spark):
    docs = create_df(spark, "lang string, text string", [(None, "some words")])
    assert to_multiset(
        fit_language_model(docs).identify(docs), "lang_pred", "score"
    ) == to_multiset([("und", 0)])


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    predictions = queries.language_predictions(spark, folder).filter("held_out")
    joined = predictions.join(queries.read_table(spark, folder, "documents"), "doc_id")
    assert joined.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99

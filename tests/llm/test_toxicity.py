"""Test the grammar on single clauses and the learned lexicon on held-out documents. Insults and threats are synthetic."""

import random
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stratamart.llm import clause_grammar, queries, toxicity
from stratamart.llm.clause_grammar import MATCH_SYMBOLS, Symbol
from stratamart.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpus import documents, collect_ordered_column, generate_text
from tests.support import to_multiset, create_df

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU’RE a worthless moron",
    "I will kill you",
    "You should just die!",
    "I am not sure, you idiot.",
    "She said hello. You are a loser.",
    "It is not late but you are stupid",
    "I said you are an idiot.",
    "We told you we will kill you",
    "Fine day. " * 2000 + "You are a stupid worthless idiot.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't stupid",
    "I will never hurt you",
    'He said, "you are an idiot"',
    "I was told you are an idiot.",
    "She claims I said you are stupid.",
    "Please take out the trash.",
    "Kill the process before you leave",
    "The battery will die",
    "Thank you. Clown costumes are on sale.",
    "",
    None,
]


def test_toxicity_depends_on_clause_context(spark):
    filtered_df = ToxicityModel().drop_toxic(
        documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    )
    assert collect_ordered_column(filtered_df, "text") == NON_TOXIC_TEXTS


def test_matched_clauses_use_code_point_offsets(spark):
    text = "Ça va 😀. You are an idiot! Bien; I will hurt you"
    (clauses,) = collect_ordered_column(
        ToxicityModel().score(documents(spark, [text])), "clauses"
    )
    matches = [(text[start:end], weight) for start, end, weight in clauses]
    assert matches == [("You are an idiot", 2.5), ("I will hurt you", 5)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    symbols=st.lists(
        st.sampled_from(
            [symbol for symbol in Symbol if symbol not in (Symbol.END, *MATCH_SYMBOLS)]
        )
    )
)
def test_composed_transducer_matches_sequential_application(symbols):
    names = (
        "own_words",
        "insults",
        "threats",
        "targets",
        "negation",
        "reported_speech",
    )
    transducers = [getattr(clause_grammar, name)() for name in names]
    output_symbols = list(symbols)
    weights = [1.0] * len(symbols)
    for transducer in transducers:
        state = 0
        for i, symbol in enumerate(output_symbols):
            state, output_symbols[i], weight = transducer(state, symbol)
            weights[i] *= weight
    expected = [
        weight * (symbol in MATCH_SYMBOLS)
        for symbol, weight in zip(output_symbols, weights)
    ]
    actual = clause_grammar.compose(*transducers).weigh(
        np.array([*symbols, Symbol.END, *symbols])
    )
    assert actual.tolist() == [*expected, 0, *expected]


def test_learns_non_english_insults_and_ignores_words_inflated_by_duplicates(spark):
    rng = random.Random(1)

    def generate_toxic_text():
        return f"{generate_text(rng, 40)} grobnak{rng.choice('aeiou')} {generate_text(rng, 40)} wumpf"

    duplicated_text = f"{generate_toxic_text()} harbour"
    toxic = [generate_toxic_text() for _ in range(30)] + [
        f"{duplicated_text} {i}" for i in range(60)
    ]
    non_toxic = [
        generate_text(rng, 80) + " harbour" * (i < 4) + " trash" * (i < 20)
        for i in range(400)
    ]
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(490)],
    )
    model = fit_toxicity(documents(spark, toxic + non_toxic), labels)
    assert "harbour" not in model.strengths and model.strengths["trash"] < 0.1
    unseen = [
        generate_toxic_text(),
        f"{generate_text(rng, 30)} GROBNAKY, grobnakish",
        f"{generate_text(rng, 30)} harbour trash",
    ]
    assert collect_ordered_column(
        model.drop_toxic(documents(spark, unseen)), "doc_id"
    ) == [2]


def test_learns_stem_frequent_in_few_toxic_texts_despite_non_toxic_uses(spark):
    rng = random.Random(2)

    def generate_text_with_stem(count):
        return " ".join(
            f"{generate_text(rng, 150 // count)} glorp{suffix}"
            for suffix in rng.sample("abcdefghiklmnop", count)
        )

    toxic = [generate_text_with_stem(5) for _ in range(4)]
    non_toxic = [generate_text_with_stem(1) for _ in range(4)] + [
        generate_text(rng, 150) for _ in range(92)
    ]
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(100)],
    )
    model = fit_toxicity(documents(spark, toxic + non_toxic), labels)
    assert list(model.strengths) == ["glorp*"]
    unseen = [
        generate_text_with_stem(4),
        generate_text_with_stem(1),
        "Gloria, glorious glory, glorify",
    ]
    assert collect_ordered_column(
        model.drop_toxic(documents(spark, unseen)), "doc_id"
    ) == [1, 2]


def fit_model(spark, toxic, non_toxic, **options):
    texts = toxic + non_toxic
    labels = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))],
    )
    return fit_toxicity(documents(spark, texts), labels, **options)


@pytest.mark.parametrize("exact", [True, False])
def test_duplicates_of_long_toxic_text_do_not_dominate_lexicon(spark, exact):
    rng = random.Random(3)
    words = ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(2000)]
    variants = [words if exact else words[:i] + words[i + 1 :] for i in range(40)]
    duplicates = [
        " ".join([*variant, "blorf snarg vrexx quolm"]) for variant in variants
    ]
    insults = ["wumpf grobnak xyrth jibbo", "blorf snarg vrexx quolm"]
    insult_subsets = [
        subset
        for group in insults
        for size in (2, 3)
        for subset in combinations(group.split(), size)
    ]
    toxic = [" ".join([generate_text(rng, 60), *subset]) for subset in insult_subsets]
    non_toxic = [generate_text(rng, 60) for _ in range(300)]
    model = fit_model(spark, toxic + duplicates, non_toxic)
    assert set(model.strengths) == set(" ".join(insults).split())
    unseen = [
        f"{generate_text(rng, 60)} grobnak wumpf",
        generate_text(rng, 60),
        " ".join(words),
    ]
    assert collect_ordered_column(
        model.drop_toxic(documents(spark, unseen)), "doc_id"
    ) == [1, 2]
    if exact:
        deduplicated_model = fit_model(spark, toxic + duplicates[:1], non_toxic)
        assert (model.strengths, model.calibration) == (
            deduplicated_model.strengths,
            deduplicated_model.calibration,
        )


def test_selects_top_insults_regardless_of_batch_or_lexicon_size(spark, monkeypatch):
    rng = random.Random(4)
    insults = (
        ["blorf snarg vrexx quolm xyrth jibbo"] * 20
        + ["wumpf blorf"] * 6
        + ["grobnak wumpf"] * 5
    )
    toxic, non_toxic = [f"{generate_text(rng, 40)} {insult}" for insult in insults], [
        generate_text(rng, 40) for _ in range(200)
    ]
    toxic = [
        " ".join([text, *rng.sample("yarp gnuv twib crog".split(), 2)])
        for text in toxic
    ]
    full_lexicon = list(fit_model(spark, toxic, non_toxic).strengths.items())
    assert len(full_lexicon) > 3
    assert (
        list(fit_model(spark, toxic, non_toxic, max_insults=3).strengths.items())
        == full_lexicon[:3]
    )
    monkeypatch.setattr(toxicity, "CANDIDATES_PER_BATCH", 3)
    assert list(fit_model(spark, toxic, non_toxic).strengths.items()) == full_lexicon


def test_falls_back_to_english_model_when_a_label_class_is_missing(spark):
    labels = create_df(
        spark, "doc_id bigint, toxic int", [(0, 0), (1, None), (None, 1), (9, 1)]
    )
    model = fit_toxicity(documents(spark, ["a", "b"]), labels)
    assert (model.strengths, model.calibration) == ({}, ToxicityModel().calibration)


def test_precision_and_recall_on_held_out_documents(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    confusion = to_multiset(
        scored_df.join(queries.read_table(spark, dataset_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) == pytest.approx(
        1, abs=0.03
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9


def test_model_generalizes_from_small_training_set_to_larger_multilingual_corpus(
    spark, data_dir
):
    (train_docs, train_labels), (docs, labels) = (
        [
            queries.read_table(spark, str(data_dir / scale_factor), name)
            for name in ("documents", "labels")
        ]
        for scale_factor in ("sf0.01", "sf0.1")
    )
    scored_df = fit_toxicity(train_docs, train_labels).score(
        docs.join(labels, "doc_id").join(train_docs, "text", "left_anti")
    )
    confusion = to_multiset(
        scored_df.selectExpr("toxic", "int(score >= 0.5) AS predicted")
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[0, 1]) > 0.97
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9

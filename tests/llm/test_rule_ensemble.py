"""Tests for rule extraction from trees, the scoring expression, the training sample, and held-out accuracy."""

import math

import pytest

from stratamart.llm.queries import read_table
from stratamart.llm.rule_ensemble import (
    RuleEnsemble,
    fit_rule_ensemble,
    extract_tree_rules,
)
from stratamart.llm.training import assign_fold, sample_labelled_texts
from tests.llm.corpus import documents, collect_ordered_column
from tests.support import to_multiset, create_df

TREE_DEBUG_STRING = """DecisionTreeClassificationModel: depth=2, numNodes=7
  If (feature 0 <= 20.5)
   If (feature 0 <= 3.5)
    Predict: 0.0
   Else (feature 0 > 3.5)
    Predict: 1.0
  Else (feature 0 > 20.5)
   If (feature 3 <= 1.5E-4)
    Predict: 1.0
   Else (feature 3 > 1.5E-4)
    Predict: 0.0
"""


def test_extracts_one_rule_per_non_root_node():
    assert list(extract_tree_rules(TREE_DEBUG_STRING)) == [
        "words <= 20.5D",
        "words <= 3.5D",
        "words <= 20.5D AND words > 3.5D",
        "words > 20.5D",
        "symbol_share <= 1.5E-4D AND words > 20.5D",
        "symbol_share > 1.5E-4D AND words > 20.5D",
    ]


def test_score_is_sigmoid_of_intercept_plus_matching_rule_weights(spark):
    model = RuleEnsemble(
        0.5, {"words > 1.5D": 2.0, "symbol_share > 0.4D AND words <= 2.5D": -4.0}
    )
    scores = collect_ordered_column(
        model.score(documents(spark, [None, "a b", "a# ##", "# # #"])), "score"
    )
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-log_odds)) for log_odds in (0.5, 2.5, -1.5, 2.5)]
    )


def test_training_sample_is_bounded_and_deduplicated_by_id(spark):
    docs = create_df(
        spark,
        "doc_id int, text string",
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")] * 9,
    )
    labels = create_df(
        spark, "doc_id int, quality int", [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)]
    )
    assert to_multiset(
        sample_labelled_texts(docs, labels, "quality", 9), "doc_id", "text", "label"
    ) == to_multiset([(1, "a", 1), (2, "", 0)])
    assert sample_labelled_texts(docs, labels, "quality", 1).count() == 1


def test_single_class_model_predicts_smoothed_prior(spark):
    docs = documents(spark, ["a", "b c", None])
    model = fit_rule_ensemble(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert collect_ordered_column(model.score(docs), "score") == pytest.approx(
        [0.8] * 3
    )


def test_ensemble_is_sparse_and_accurate_on_held_out_sample_documents(spark, data_dir):
    docs, labels = (
        read_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_rule_ensemble(docs, labels.filter(assign_fold(3) != 1))
    held_out = model.score(docs).join(labels.filter(assign_fold(3) == 1), "doc_id")
    confusion_matrix = to_multiset(
        held_out.selectExpr("quality", "int(score >= 0.5) AS predicted")
    )
    assert 0 < len(model.rules) < 80
    assert (
        confusion_matrix[0, 0] > 20 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 100 * confusion_matrix[1, 0]
    )

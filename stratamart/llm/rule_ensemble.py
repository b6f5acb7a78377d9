"""Interpretable quality classifier: a sparse linear model of rules over text statistics.

Each root-to-node path in a small random forest is a candidate rule. L1-regularized (lasso) logistic regression selects
a sparse subset (Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). The fitted model compiles to a
single column expression, so scoring does not require loading a model on the executors.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratamart.llm.columns import pack_columns, unpack_columns
from stratamart.llm.scanning import sanitize_text
from stratamart.llm.text_statistics import text_statistics
from stratamart.llm.training import sample_labelled_texts, logistic
from stratamart.storage.scratch import materialize, scratch_scope

# Maps each feature name to a SQL expression over the `text_statistics` fields.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "top_word_share": "n_top_word / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}
# Matches a split in a tree's debug string, capturing indentation (depth), feature index, operator and threshold.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as `intercept` plus the weights of all matching `rules`.

    Each rule is a SQL predicate on `FEATURES`, such as `symbol_share > 0.04D AND words <= 80.5D`.
    """

    intercept: float
    rules: dict[str, float]

    def probability(self) -> Column:
        """Return the probability of label 1 as an expression over the feature columns."""
        terms = [f"if({rule}, {weight!r}D, 0D)" for rule, weight in self.rules.items()]
        return logistic(F.expr(" + ".join([f"{self.intercept!r}D", *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability of label 1, without a shuffle. All features are 0 for null or empty text."""
        return unpack_columns(
            _with_features(docs).withColumn("score", self.probability()), "score"
        )


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    trees: int = 24,
    depth: int = 3,
    lasso: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on up to `max_examples` documents whose `doc_id` has a `label` in `labels`.

    If either class is missing from the sample, the model has no rules and always predicts the smoothed positive rate.
    """
    with scratch_scope(docs.sparkSession):
        sample_df = _with_features(
            sample_labelled_texts(docs, labels, label, max_examples)
        )
        # Random forest sampling depends on row order, so sort the bounded sample to make training deterministic.
        sorted_df = (
            sample_df.select("row.doc_id", "row.label", *FEATURES)
            .repartition(1)
            .sortWithinPartitions("doc_id")
        )
        train_df = materialize(sorted_df).coalesce(1)
        n_examples, n_positives = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        rules = []
        if 0 < n_positives < n_examples:
            forest = RandomForestClassifier(
                numTrees=trees,
                maxDepth=depth,
                maxBins=128,
                subsamplingRate=0.7,
                seed=seed,
            )
            forest_model = forest.fit(
                _assemble_feature_vectors(train_df, list(FEATURES))
            )
            rules = sorted(
                {
                    rule
                    for tree in forest_model.trees
                    for rule in extract_tree_rules(tree.toDebugString)
                }
            )
        if not rules:
            return RuleEnsemble(
                math.log((n_positives + 1) / (n_examples - n_positives + 1)), {}
            )
        lr_model = LogisticRegression(
            regParam=lasso, elasticNetParam=1.0, maxIter=60
        ).fit(_assemble_feature_vectors(train_df, rules))
    weights = lr_model.coefficients.toArray().tolist()
    return RuleEnsemble(
        lr_model.intercept,
        {rule: weight for rule, weight in zip(rules, weights) if weight},
    )


def extract_tree_rules(debug_string: str) -> Iterator[str]:
    """Parse a Spark decision tree's debug string and yield the SQL predicate for each non-root node."""
    feature_names, path = list(FEATURES), {}
    for indentation, feature_index, operator, threshold in _BRANCH_PATTERN.findall(
        debug_string
    ):
        path = {
            depth: condition
            for depth, condition in path.items()
            if depth < len(indentation)
        }
        path[len(indentation)] = (
            f"{feature_names[int(feature_index)]} {operator}",
            threshold,
        )
        # Keep only the deepest condition per feature and operator, since it implies the earlier ones.
        yield " AND ".join(
            f"{comparison} {bound}D"
            for comparison, bound in sorted(dict(path.values()).items())
        )


def _with_features(docs: DataFrame) -> DataFrame:
    stats_df = pack_columns(docs, statistics=text_statistics(sanitize_text())).select(
        "row", "statistics.*"
    )
    return stats_df.selectExpr(
        "row",
        *[f"double({expression}) AS {name}" for name, expression in FEATURES.items()],
    )


def _assemble_feature_vectors(train_df: DataFrame, expressions: list[str]) -> DataFrame:
    feature_array = F.expr(
        f"array({', '.join(f'double({expression})' for expression in expressions)})"
    )
    return train_df.select("label", array_to_vector(feature_array).alias("features"))

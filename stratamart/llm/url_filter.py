"""URL filtering by host rules, falling back to character language models when no rule matches.

URLs matched by a rule are the training data: one variable-order Markov model is fitted on the allowed URLs and
another on the blocked ones. A URL's log ratio is the difference between its per-byte log likelihoods under the two.
A logistic regression, fitted on held-out matched URLs, converts the ratio to the probability that a URL is unwanted.
"""

from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratamart.functions.text import ascii_lower
from stratamart.llm.columns import pack_columns, unpack_columns, with_struct_fields
from stratamart.llm.ngram_model import (
    NgramModels,
    fit_ngram_models,
    model_id,
    witten_bell,
)
from stratamart.llm.scanning import make_text_udf, sanitize_text
from stratamart.llm.training import calibrate, logistic
from stratamart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Limit on the total length of the rules, since they are broadcast.
MAX_RULE_CHARACTERS = 32 * 2**20
# One in this many rule-matched URLs is held out from training for calibration.
CALIBRATION_FOLDS = 5
# Prior intercept and slope for calibration.
_PRIOR = (0.0, 4.0)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SCHEME_AND_HOST_PATTERN = r"(?s)^.*?://[^/?#]*"


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    order: int = 6,
    min_context: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, its `log_ratio` and `score`, and the `verdict`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; the path continues up to `?` or `#`.
    Both are empty for a null URL or one without `://`. The models score the full URL, including query and fragment,
    with A-Z lower-cased up to the end of the host; a null URL is scored as an empty string.

    `rules` maps patterns like `example.org/news/` to "allow" or "block". A rule matches its host and all subdomains
    when its path is a prefix of the URL's. The longest rule takes precedence, with ties going to the longer host. An
    unmatched URL is blocked if its `score` exceeds `threshold`. Training needs both allowed and blocked URLs;
    otherwise the score is 0. Training examples are deduplicated by URL.
    """
    url = sanitize_text("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    parsed = pack_columns(
        pages,
        host=host,
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        url=_lowercase_host(url),
    )
    with_rules = with_struct_fields(parsed, _match_best_rule(pages.sparkSession, rules))

    labelled = with_rules.filter("rule IS NOT NULL").selectExpr(
        "host", "path", "url", f"int(verdict = '{BLOCK}') AS label"
    )
    examples = materialize(labelled.distinct())
    # Split by host and path so that training pages do not leak into the calibration set.
    is_held_out = F.pmod(F.xxhash64("host", "path"), F.lit(CALIBRATION_FOLDS)) == 0
    training = examples.filter(~is_held_out).withColumns(_model_input(F.col("label")))
    models = fit_ngram_models(training, order, witten_bell(min_context))
    score = F.lit(0.0)
    if examples.agg(F.min("label") < F.max("label")).first()[0]:
        intercept, slope = calibrate(
            _with_log_ratio(examples.filter(is_held_out), models),
            [F.col("log_ratio")],
            _PRIOR,
        )
        score = logistic(intercept + slope * F.col("log_ratio"))

    verdict = F.coalesce(
        "verdict", F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    )
    classified = (
        _with_log_ratio(with_rules, models)
        .withColumn("score", score)
        .withColumn("verdict", verdict)
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "log_ratio", "score"
    )


def _lowercase_host(url: Column) -> Column:
    scheme_and_host = F.regexp_extract(url, _SCHEME_AND_HOST_PATTERN, 0)
    return F.concat(
        ascii_lower(scheme_and_host), F.substr(url, F.length(scheme_and_host) + 1)
    )


def _model_input(label: Column) -> dict[str, Column]:
    return {"model": model_id(label), "text": F.col("url")}


def _with_log_ratio(urls: DataFrame, models: NgramModels) -> DataFrame:
    for label, name in enumerate((ALLOW, BLOCK)):
        urls = models.score(
            urls.withColumns(_model_input(F.lit(label)))
        ).withColumnRenamed("log_probability", name)
    return urls.withColumn("log_ratio", F.col(BLOCK) - F.col(ALLOW))


def _match_best_rule(spark: SparkSession, rules: Mapping[str, str]) -> Column:
    """Return a struct of the best `rule` for `host` and `path` and its `verdict`, with one hash lookup per DNS label."""
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    if sum(map(len, rules)) > MAX_RULE_CHARACTERS:
        raise ValueError(f"the rules may have {MAX_RULE_CHARACTERS} characters in all")
    rules_by_host = defaultdict(list)
    for rule, verdict in rules.items():
        host, slash, rule_path = rule.partition("/")
        rules_by_host[host.encode().lower().decode()].append(
            (slash + rule_path, rule, verdict)
        )
    max_depth = max((host.count(".") + 1 for host in rules_by_host), default=0)
    broadcast_rules = spark.sparkContext.broadcast(dict(rules_by_host))

    def find_best_match(host: str, path: str) -> tuple[str | None, str | None]:
        labels = host.rsplit(".", max_depth)
        matches = (
            (len(rule), -len(prefix), rule, verdict)
            for start in range(len(labels))
            for prefix, rule, verdict in broadcast_rules.value.get(
                ".".join(labels[start:]), ()
            )
            if path.startswith(prefix)
        )
        return max(matches, default=(None, None))[-2:]

    def match_slice(paths: pa.Array, hosts: pa.Array) -> dict:
        return dict(
            zip(
                ("rule", "verdict"),
                zip(*map(find_best_match, hosts.to_pylist(), paths.to_pylist())),
            )
        )

    return make_text_udf(match_slice, "rule string, verdict string")("path", "host")

"""Tests that operators accept extra columns of any name or type and do not need the package on the executors."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratamart.llm import scanning
from stratamart.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_overlap,
)
from stratamart.llm.language_id import fit_language_model
from stratamart.llm.mixing import mix_sources
from stratamart.llm.perplexity import classify_by_perplexity
from stratamart.llm.rule_ensemble import fit_rule_ensemble
from stratamart.llm.sharding import assign_shards
from stratamart.llm.simhash import drop_near_duplicates
from stratamart.llm.token_files import write_token_files
from stratamart.llm.toxicity import ToxicityModel, fit_toxicity
from stratamart.llm.url_filter import classify_urls
from tests.llm.corpus import documents, generate_text
from tests.support import to_multiset, create_df, assert_loads_without_package

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """row key bytes count range task place block tokens copies end model language identity leader label host
    path rule verdict score shard slot epoch weight position fingerprint n_words n_hit spans item_ids hits evidence
    clauses kept words statistics counts measured tie start text_hash _salt _key_hash""".split()


def make_docs_with_conflicting_columns(spark):
    rng = random.Random(1)
    docs = documents(spark, [generate_text(rng, 30) for _ in range(8)])
    literals = {
        "lang": "north",
        "source": "a",
        "url": "http://a.net/",
        **dict.fromkeys([*CONFLICTING_COLUMNS, "odd.`name"], "mine"),
    }
    return docs.select(
        "*",
        *[F.lit(value).alias(name) for name, value in literals.items()],
        F.expr("map(1, 2) AS extra")
    )


def make_labels(docs):
    return docs.selectExpr(
        "doc_id",
        "doc_id % 2 AS toxic",
        "doc_id % 2 AS quality",
        "'mine' AS text",
        "5 AS label",
    )


def items(docs):
    return create_df(
        docs.sparkSession,
        "item_id int, text string, doc_id int, window int",
        [(1, "nowhere else", 1, 1)],
    )


OPERATORS = {
    "sharding": (lambda docs: assign_shards(docs, 2), "shard slot"),
    "toxicity": (
        lambda docs: fit_toxicity(docs, make_labels(docs)).score(docs),
        "score n_words evidence clauses",
    ),
    "toxic_filter": (ToxicityModel().drop_toxic, ""),
    "mixing": (mix_sources, "epoch weight position"),
    "perplexity": (
        lambda docs: classify_by_perplexity(docs, carry=["*"]),
        "n_words kept",
    ),
    "overlap": (
        lambda docs: find_overlap(docs, items(docs)),
        "n_words n_hit spans item_ids",
    ),
    "joined_overlap": (
        lambda docs: find_overlap(docs, items(docs), broadcast_bytes=0),
        "n_words n_hit spans item_ids",
    ),
    "overlap_filter": (lambda docs: drop_contaminated(docs, items(docs)), ""),
    "span_cutter": (lambda docs: cut_contaminated_spans(docs, items(docs)), ""),
    "rules": (
        lambda docs: fit_rule_ensemble(docs, make_labels(docs), trees=1).score(docs),
        "score",
    ),
    "urls": (
        lambda docs: classify_urls(docs, {"net/": "block"}),
        "host path rule verdict score",
    ),
    "languages": (lambda docs: fit_language_model(docs).identify(docs), "score spans"),
    "near_duplicates": (drop_near_duplicates, ""),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns(large_spark, name):
    docs, (operator, overwritten_columns) = (
        make_docs_with_conflicting_columns(large_spark),
        OPERATORS[name],
    )
    result = operator(docs)
    assert len(set(result.columns)) == len(result.columns)
    before, after = (
        sorted(df.collect(), key=lambda row: row["doc_id"]) for df in (docs, result)
    )
    for old, new in zip(before, after, strict=True):
        assert {column for column in docs.columns if old[column] != new[column]} == set(
            overwritten_columns.split()
        )


def test_token_files_ignore_other_columns(spark, tmp_path):
    docs = make_docs_with_conflicting_columns(spark)
    assert to_multiset(
        write_token_files(docs, str(tmp_path)).documents(), "doc_id"
    ) == to_multiset(docs, "doc_id")


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text is deliberately corrupted.
    docs = spark.sql(
        "SELECT 1L AS doc_id, string(X'796F7520FFC3206964696F74E2') AS text"
    )
    assert ToxicityModel().score(docs).select("n_words", "evidence").first() == (2, 2.5)


def test_slices_approximate_target_size_without_splitting_texts():
    strings = pa.array(["", "abc", "a" * 50, "", "abcd", "abcd", "abcd"])
    assert [
        strings[row_slice].to_pylist()
        for row_slice in scanning.iter_slices(strings, 10)
    ] == [
        ["", "abc", "a" * 50],
        ["", "abcd"],
        ["abcd", "abcd"],
    ]


def test_partial_counts_are_flushed_at_memory_limit(monkeypatch):
    monkeypatch.setattr(scanning, "COUNTS_IN_MEMORY", 6)
    tables = [pa.table({"key": [0, key], "uses": [1, key]}) for key in range(1, 30)]
    batches = list(scanning.pre_aggregate_sums(tables, ["key"]))
    totals = pa.Table.from_batches(batches).group_by("key").aggregate([("uses", "sum")])
    assert max(map(len, batches)) <= 8
    assert dict(zip(*totals.to_pydict().values())) == {0: 29} | {
        key: key for key in range(1, 30)
    }


def test_task_code_loads_without_package_installed():
    assert_loads_without_package(
        (scanning.TextBuffer, scanning.TokenizedWords, ToxicityModel().grammar)
    )

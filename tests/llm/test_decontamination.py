"""Tests for window matching and removal of contaminated spans and documents, via broadcast and via join."""

import numpy as np
import pytest

from stratamart.llm import decontamination
from stratamart.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_overlap,
)
from tests.llm.corpus import documents, collect_ordered_column, build_edge_case_tables
from tests.support import create_df

BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(15))


def items(spark, *rows):
    return create_df(spark, "item_id bigint, text string", rows)


def find_edge_case_overlap(spark, **options):
    tables = build_edge_case_tables()
    docs = documents(
        spark, [row[1] for row in tables["documents"] if len(row[1] or "") < 10_000]
    )
    return sorted(
        find_overlap(docs, items(spark, *tables["benchmark"]), **options).collect()
    )


@pytest.mark.parametrize("window_words", [2, 13])
def test_join_fallback_matches_broadcast_result(large_spark, window_words):
    broadcast_rows = find_edge_case_overlap(large_spark, window_words=window_words)
    assert any(row.contaminated for row in broadcast_rows)
    assert (
        find_edge_case_overlap(
            large_spark, window_words=window_words, broadcast_bytes=0
        )
        == broadcast_rows
    )


def test_hash_collisions_do_not_affect_result(spark, monkeypatch):
    expected = find_edge_case_overlap(spark)
    monkeypatch.setattr(
        decontamination, "scramble", lambda values: values % np.uint64(3)
    )
    assert find_edge_case_overlap(spark) == expected


def test_windows_do_not_cross_document_boundaries(spark):
    words = BENCHMARK_ITEM.split()
    texts = [
        " ".join(words[:12]),
        " ".join(words[12:]),
        " ".join(words[1:14]).upper().replace(" ", "_-\n"),
    ]
    assert collect_ordered_column(
        find_overlap(
            documents(spark, texts).coalesce(1), items(spark, (1, BENCHMARK_ITEM))
        ),
        "n_hit",
    ) == [0, 0, 13]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = documents(
        spark, [f"{BENCHMARK_ITEM}{' x' * 285}", f"{BENCHMARK_ITEM}{' x' * 286}", None]
    )
    assert collect_ordered_column(
        drop_contaminated(docs, items(spark, (1, BENCHMARK_ITEM))), "doc_id"
    ) == [1, 2]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_removes_only_contaminated_spans(spark, broadcast_bytes):
    docs = documents(
        spark,
        [
            f"Ça 😀: {BENCHMARK_ITEM}, été!  Then ÉTÉ or été",
            BENCHMARK_ITEM,
            "clean  text\n",
            None,
        ],
    )
    cleaned = cut_contaminated_spans(
        docs,
        items(spark, (1, BENCHMARK_ITEM), (2, "été")),
        broadcast_bytes=broadcast_bytes,
    )
    assert collect_ordered_column(cleaned, "text") == [
        "Ça 😀: !  Then ÉTÉ or ",
        "",
        "clean  text\n",
        None,
    ]


def test_corpus_is_scanned_once_without_shuffle(spark, capsys):
    drop_contaminated(
        documents(spark, ["a"]), items(spark, (1, BENCHMARK_ITEM))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan

"""End-to-end pipeline tests with injected bad documents, edge-case rows and empty tables. The texts are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SCHEMAS,
    build_edge_case_tables,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset


def test_applies_every_stage_and_retains_all_clean_documents_of_small_source(
    spark, tmp_path
):
    rng = random.Random(1)
    benchmark_item = generate_text(rng, 40)
    clean_texts = [generate_text(rng, 200) for _ in range(30)] + [
        generate_text(rng, 2000)
    ]
    bad_texts = [
        f"{clean_texts[0]}. You are a worthless idiot.",
        clean_texts[1].upper(),
        f"{clean_texts[30]} more",
        f"{clean_texts[2]} {benchmark_item}",
    ]
    docs = [(text, "small") for text in clean_texts + bad_texts] + [
        (generate_text(rng, 200), "large") for _ in range(120)
    ]
    rows = [
        (doc_id, text, "north", source, len(text))
        for doc_id, (text, source) in enumerate(docs)
    ]
    corpus_pipeline.main(
        [
            write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_item)]),
            str(tmp_path / "shards"),
        ]
    )

    result = spark.read.parquet(str(tmp_path / "shards"))
    assert result.columns == [*SCHEMAS["documents"], "slot", "shard"]
    small, large = (
        to_multiset(result.filter(result.source == name), *SCHEMAS["documents"])
        for name in ("small", "large")
    )
    assert set(small) == set(rows[:31]) and small.total() > 50
    assert set(large) < set(rows) and 75 < large.total() == len(large) < 95
    assert len(to_multiset(result, "shard")) == 24 and set(
        to_multiset(result, "shard", "slot").values()
    ) == {1}


@pytest.mark.parametrize("tables", [build_edge_case_tables(), {}], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_tables(spark, tmp_path, tables):
    input_rows = tables.get("documents", [])
    output_rows = set(
        to_multiset(
            corpus_pipeline.run(spark, write_corpus(tmp_path, **tables)),
            *SCHEMAS["documents"],
        )
    )
    assert output_rows <= set(input_rows) and bool(output_rows) == bool(input_rows)
    assert len({text for _, text, *_ in output_rows}) == len(output_rows)

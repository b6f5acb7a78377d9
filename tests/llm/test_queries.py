"""Tests for every corpus query on sample data, edge-case rows with and without broadcasts, and empty tables."""

import os
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from stratamart.llm import queries, reference_sql
from stratamart.llm.token_files import DEFAULT_VOCABULARY
from tests.llm import brute_force
from tests.llm.corpus import (
    create_corpus_database,
    build_edge_case_tables,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, to_multiset, create_session

pytestmark = pytest.mark.parametrize("case", ["sample", "odd", "shuffled", "empty"])


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpora")
    edge_case_folder = write_corpus(folder / "odd", **build_edge_case_tables())
    return {
        "sample": str(data_dir / "sf0.01"),
        "odd": edge_case_folder,
        "shuffled": edge_case_folder,
        "empty": write_corpus(folder / "empty"),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(case, name):
        shuffle_conf = {
            **LARGE_DATA_CONF,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ansi.enabled": "false",
        }
        shuffle_conf["spark.sql.execution.arrow.maxRecordsPerBatch"] = "1"
        session = create_session(spark, shuffle_conf if case == "shuffled" else {})
        return getattr(queries, name)(session, folders[case]).collect()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    query_keys = dict.fromkeys(
        (params["case"], params["name"]) for params in selected_params
    )
    with ThreadPoolExecutor(5) as pool:
        yield {key: pool.submit(run_query, *key) for key in query_keys}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs, case, name):
    return runs[case, name].result()


@pytest.fixture
def db(folders, case):
    return create_corpus_database(folders[case])


@pytest.fixture
def texts(db):
    return db.sql(
        "SELECT doc_id, text FROM documents ORDER BY doc_id NULLS LAST"
    ).fetchall()


def fields(rows, *columns):
    return to_multiset([row[column] for column in columns] for row in rows)


@pytest.mark.parametrize("name", ["balanced_shards"])
def test_shards_contain_all_rows_in_contiguous_slots_and_are_balanced(
    name, result, texts
):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert fields(result, "doc_id", "size", "text_crc32") == to_multiset(expected)
    mean_shard_size = sum(row.size for row in result) / 24
    max_row_size = max((row.size for row in result), default=0)
    assert {row.shard for row in result} == set(range(24) if texts else ())
    for shard in range(24):
        rows = [row for row in result if row.shard == shard]
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert abs(sum(row.size for row in rows) - mean_shard_size) <= max_row_size


@pytest.mark.parametrize(
    "name, folds, remainder", [("toxicity_scores", 5, 0), ("quality_scores", 3, 1)]
)
def test_every_document_has_score_and_fold(name, folds, remainder, result, texts):
    expected = [
        (
            doc_id,
            None if doc_id is None else zlib.crc32(b"%d" % doc_id) % folds == remainder,
        )
        for doc_id, _ in texts
    ]
    assert fields(result, "doc_id", "held_out") == to_multiset(expected)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


@pytest.mark.parametrize("name", ["temperature_mix"])
def test_mixture_contains_only_input_rows_and_meets_quotas(name, result, db):
    input_rows = db.sql("SELECT doc_id, text, source FROM documents").fetchall()
    assert set(fields(result, "doc_id", "text", "source")) <= set(input_rows)
    token_counts = defaultdict(list)
    for _, text, source in input_rows:
        token_counts[source].append(len((text or "").encode().split()))
    budget = sum(map(sum, token_counts.values()))
    for source, weight in set(fields(result, "source", "weight")):
        sampled_tokens = sum(row.n_tokens for row in result if row.source == source)
        max_copies = max(
            to_multiset(row for row in input_rows if row[2] == source).values()
        )
        assert (
            abs(sampled_tokens - weight * budget)
            <= max_copies * max(token_counts[source]) / 2 + 1
        )
    assert all(0 <= row.position < 1 and 0 <= row.epoch < 4 for row in result)


@pytest.mark.parametrize("name", ["token_file_digests"])
def test_token_files_match_tokenizer_output(name, result, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in texts
    ]
    expected = [
        (
            doc_id,
            len(ids),
            zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids)),
        )
        for doc_id, ids in encoded
    ]
    assert fields(result, "doc_id", "n_tokens", "ids_crc32") == to_multiset(expected)
    ordered_rows = sorted(result, key=lambda row: row.start)
    assert [row.doc_id for row in ordered_rows] == [doc_id for doc_id, _ in texts]
    assert [row.start for row in ordered_rows] == list(
        accumulate((row.n_tokens for row in ordered_rows), initial=0)
    )[:-1]


@pytest.mark.parametrize("name", ["perplexity_verdicts"])
def test_heuristics_match_reference_sql_and_remaining_rows_use_perplexity_bounds(
    name, result, db
):
    expected = db.sql(reference_sql.HEURISTIC_RULES_SQL)
    assert fields(result, *expected.columns) == to_multiset(expected.fetchall())
    for row in result:
        has_bounds = not row.base_failed and row.lower_bound is not None
        assert row.kept == (
            has_bounds and row.lower_bound <= row.perplexity <= row.upper_bound
        )


@pytest.mark.parametrize("name", ["benchmark_overlap"])
def test_benchmark_overlap_matches_reference_sql(name, result, db):
    expected = db.sql(reference_sql.BENCHMARK_OVERLAP_SQL)
    assert (
        fields(result, *expected.columns)
        == to_multiset(result)
        == to_multiset(expected.fetchall())
    )


@pytest.mark.parametrize("name", ["url_verdicts"])
def test_url_rules_match_reference_sql_and_unmatched_urls_use_score(name, result, db):
    rule_matches = [
        (row.page_id, row.host, row.path, row.rule, row.rule and row.verdict)
        for row in result
    ]
    assert to_multiset(rule_matches) == to_multiset(
        db.sql(reference_sql.URL_RULE_MATCHES_SQL).fetchall()
    )
    assert all(
        row.verdict == ("block" if row.score > 0.5 else "allow")
        for row in result
        if row.rule is None
    )


@pytest.mark.parametrize("name", ["language_predictions"])
def test_language_is_undetermined_iff_text_has_no_letters(name, result, texts, db):
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in texts
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in result
    ) == to_multiset(expected)
    assert set(fields(result, "lang_pred")) <= {
        ("und",),
        *db.sql("SELECT lang FROM documents").fetchall(),
    } - {(None,)}
    assert all(0 <= row.score <= 1 for row in result)


@pytest.mark.parametrize("name", ["simhash_groups"])
def test_simhash_groups_match_brute_force(name, result, texts):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in texts]
    values = [value for _, value in fingerprints]
    components = brute_force.find_connected_components(
        values, brute_force.find_pairs_within_distance(values, 2)
    )

    def get_min_doc_id(value):
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in components[value] and doc_id is not None
            ),
            default=None,
        )

    assert to_multiset(result) == to_multiset(
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    )

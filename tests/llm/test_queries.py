"""Integration tests for the queries and the corpus pipeline on the shared test tables."""

import os
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows, get_shuffle_metrics
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_personal_data import reference_pii_search
from tests.llm.test_sharding import greedy_largest_first_loads
from tests.llm.texts import EDGE_CASE_ROWS, make_sentences, table, words_of
from topicmood.llm import queries, queries_sql
from topicmood.llm.mentions import PII_KINDS
from topicmood.runtime import stash

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts(spark, small_data_dir):
    documents = queries.read_table(spark, small_data_dir, "documents")
    return dict(documents.select("doc_id", "text").collect())


def run_stages(spark, documents, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        documents = stash(stage(spark, documents, data_dir))
        results.append(documents.collect())
    return results


def query_duckdb(sql, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).fetchall()


def test_repeated_passages_match_reference_sql(spark, small_data_dir):
    expected = query_duckdb(queries_sql.REPEATED_PASSAGES, small_data_dir)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_same_rows(queries.repeated_passages(spark, small_data_dir), expected)


def test_collocations_match_reference_sql(spark, data_dir):
    expected = query_duckdb(queries_sql.TOP_COLLOCATIONS, data_dir)
    assert len({lang for lang, *_ in expected}) > 1
    assert_same_rows(queries.top_collocations(spark, data_dir), expected)


def test_infilling_digests_match_reference_sql(spark, data_dir):
    expected = query_duckdb(queries_sql.INFILLING_DIGESTS, data_dir)
    assert {form for _, _, form, *_ in expected} == {"plain", "psm", "spm"}
    assert_same_rows(queries.infilling_digests(spark, data_dir), expected)


def test_shards_cover_all_documents_and_balance_no_worse_than_greedy(spark, data_dir):
    texts = dict(
        query_duckdb(
            "SELECT doc_id, encode(coalesce(text, '')) FROM documents", data_dir
        )
    )
    rows = queries.balanced_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    group_sizes = Counter()
    for row in rows:
        group_sizes[texts[row.doc_id], row.shard] += row.size
    assert len(group_sizes) == len({*texts.values()})
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 40 and np.ptp(loads) <= np.ptp(
        greedy_largest_first_loads(group_sizes.values(), 40)
    )


def test_language_model_beats_unigram_baseline_on_held_out_split(spark, small_data_dir):
    rows = queries.language_model_scores(spark, small_data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_both_quality_filters_agree_with_unseen_labels(spark, data_dir):
    labels_df = queries.read_quality_labels(spark, data_dir)
    classifier_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean([row.predicted == row.label for row in classifier_df.collect()]) > 0.97
    )
    rules_df = (
        queries.rule_verdicts(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert np.mean([row.kept == row.label for row in rules_df.collect()]) > 0.97


def test_pii_spans_are_sorted_by_start_offset(spark, small_data_dir, texts):
    rows = queries.personal_data_spans(spark, small_data_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = sorted(
            reference_pii_search(texts[row.doc_id] or ""), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(PII_KINDS)
        ] == serialized_spans
        assert Counter({kind: row[f"n_{kind}"] for kind in PII_KINDS}) == Counter(
            s[0] for s in spans
        )


def test_embedding_links_match_brute_force(spark, data_dir):
    embeddings = queries.read_table(spark, data_dir, "embeddings")
    ids, vectors = zip(*embeddings.select("vec_id", "embedding").collect())
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n_links = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    actual_df = queries.embedding_groups(spark, data_dir).select("vec_id", "n_links")
    assert_same_rows(actual_df, [*zip(ids, n_links.tolist())])


def test_near_duplicate_groups_match_brute_force(spark, small_data_dir, texts):
    actual_df = queries.near_duplicate_groups(spark, small_data_dir).select(
        "doc_id", "component_id"
    )
    assert dict(actual_df.collect()) == brute_force_clusters([*texts.items()])


def test_source_mix_takes_prefix_of_pareto_sampling_order(spark, data_dir):
    row_key_expr = "unhex(md5(to_json(struct(doc_id, source, xxhash64(text)))))"
    documents = queries.read_table(spark, data_dir, "documents")
    hashes = dict(
        documents.selectExpr("doc_id", f"xxhash64({row_key_expr}, 0)").collect()
    )

    def odds_ratio(row):
        uniform = hashes[row.doc_id] % 2**64 / 2**64
        return uniform / (1 - uniform) * (1 - row.inclusion) / max(row.inclusion, 1e-99)

    mix_rows = queries.source_mix(spark, data_dir).filter("size > 0").collect()
    for source, size, target in {
        (row.source, row.source_size, row.target) for row in mix_rows
    }:
        full_copies, remaining_words = divmod(target, size)
        for row in sorted(
            (row for row in mix_rows if row.source == source), key=odds_ratio
        ):
            assert row.taken == row.size * (
                full_copies + (row.size / 2 <= remaining_words)
            )
            remaining_words -= row.size


def test_token_digests_match_tokenizers_library(spark, small_data_dir, texts):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        outputs = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(output).hexdigest() for output in outputs))
        )
    assert_same_rows(queries.token_digests(spark, small_data_dir), expected)


def test_pipeline_applies_every_stage(spark, small_data_dir, texts):
    documents = queries.read_table(spark, small_data_dir, "documents")
    filtered, deduplicated, masked, mixed, encoded = run_stages(
        spark, documents, small_data_dir
    )
    assert all(
        [*rows[0].asDict()] == documents.columns
        for rows in (filtered, deduplicated, masked, mixed)
    )
    assert 0.7 * len(texts) < len(filtered) < len(texts)

    clusters = brute_force_clusters([(row.doc_id, row.text) for row in filtered])
    assert (
        sorted(row.doc_id for row in deduplicated)
        == sorted({*clusters.values()})
        != sorted(clusters)
    )
    assert any(any(reference_pii_search(row.text)) for row in deduplicated) and len(
        masked
    ) == len(deduplicated)
    assert not any(
        any(reference_pii_search(row.text)) or row.n_chars != len(row.text)
        for row in masked
    )
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in rows) for rows in (masked, mixed)
    )
    assert words_after == pytest.approx(queries.MIX_SHARE * words_before, rel=0.05)
    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert_same_rows(corpus_pipeline.run_pipeline(spark, small_data_dir), encoded)


@pytest.mark.parametrize("name", ["near_duplicates", "personal_data", "source_mix"])
def test_stage_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, small_data_dir, request, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = queries.read_table(spark, small_data_dir, "documents")
    expected = stage(spark, documents, small_data_dir).collect()
    request.getfixturevalue("no_broadcasts")
    request.getfixturevalue("set_conf")("spark.sql.adaptive.enabled", "false")
    result = stage(spark, documents, small_data_dir)
    assert_same_rows(result, expected)
    assert (
        not list(get_shuffle_metrics(result))
        and result.inputFiles() == documents.inputFiles()
    )


def test_pipeline_handles_edge_case_rows_and_preserves_extra_columns(spark, tmp_path):
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [
        (*row, None, None, None)
        for row in [(1, make_sentences(0, 3000)), *EDGE_CASE_ROWS]
    ]
    stage_outputs = run_stages(
        spark, table(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path)
    )
    assert [len(output) for output in stage_outputs[:3]] == [6, 5, 5]
    assert {row.doc_id for row in stage_outputs[-1]} == {1, 9004, 9005, 9006, None}
    assert {(row.score, row.spans, row.size) for row in stage_outputs[-1]} == {
        ("extra",) * 3
    }


def test_every_stage_handles_empty_input(spark, small_data_dir):
    stage_outputs = run_stages(
        spark, table(spark, [], DOCUMENTS_SCHEMA), small_data_dir
    )
    assert stage_outputs == [[]] * len(corpus_pipeline.STAGES)

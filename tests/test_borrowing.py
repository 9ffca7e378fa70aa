from collections import Counter

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_shuffle_metrics,
    run_sql_as_dicts,
)
from tests.samples import table
from topicmood.operators import profiles, similarity
from topicmood.operators.corpus import build_corpus, contiguous_fold, stratify_folds
from topicmood.operators.quotas import topic_quotas
from topicmood.plans import borrowing, borrowing_sql, steps_sql
from topicmood.plans.inputs import read_corpus
from topicmood.scales import BINARY
from topicmood.sources.tables import read_train


def make_training_df(spark, labels, categories="/sports/football;/news"):
    rows = [
        {"row_id": n, "topic": "cup", "label": label, "categories": categories}
        for n, label in enumerate(labels)
    ]
    return table(spark, "binary_train", rows)


def make_pool_df(spark, rows):
    columns = ("row_id", "label", "categories")
    return table(spark, "binary_pool", [dict(zip(columns, row)) for row in rows])


def test_quotas_truncate_doubles(spark):
    quotas_df = topic_quotas(make_training_df(spark, [1] * 45 + [0] * 21), BINARY, 0.4)
    assert_same_rows(
        quotas_df.select("label", "budget", "quota"), [(1, 44, 29), (0, 44, 14)]
    )


def test_topics_require_more_than_twenty_valid_rows(spark):
    assert topic_quotas(make_training_df(spark, [1] * 21), BINARY, 0.4).count() == 1
    assert (
        topic_quotas(make_training_df(spark, [1] * 20 + [None, 2]), BINARY, 0.4).count()
        == 0
    )


def test_borrowed_rows_are_appended_in_label_overlap_and_row_id_order(spark):
    pool_rows = [
        (10, 1, "sports sports sports"),
        (11, 1, "sports football"),
        (12, 1, "football news"),
        (13, 0, "cooking"),
        (14, 0, ""),
        (15, 2, "sports news"),
    ]
    train_df = make_training_df(spark, [1, 1, 1, 1, 0, 0])
    corpus_df = build_corpus(
        train_df, make_pool_df(spark, pool_rows), BINARY, folds=2, min_rows=6
    )
    assert [row.row_id for row in corpus_df.orderBy("position").collect()] == [
        *range(6),
        13,
        10,
        11,
    ]


def test_quota_shortfall_is_not_filled_from_other_labels(spark):
    pool_df = make_pool_df(spark, [(n, 1, "news") for n in range(50)] + [(99, 0, None)])
    corpus_df = build_corpus(
        make_training_df(spark, [0, 1] * 15, categories=None), pool_df, BINARY
    )
    rows = corpus_df.collect()
    assert Counter(row.label for row in rows if row.origin == "borrowed") == {
        1: 10,
        0: 1,
    }
    assert sorted(row.position for row in rows) == list(range(1, rows[0].n_rows + 1))


def test_overlap_is_not_truncated_for_very_long_annotations(spark):
    pool_rows = [(n, 1, "news other " * n + "sports") for n in (0, 63, 64, 300, 70_000)]
    search = similarity.PoolSearch(make_training_df(spark, [1] * 21), BINARY, 0.4)
    selected_df = search.select(
        similarity.CandidatePool(make_pool_df(spark, pool_rows), BINARY)
    )
    assert_same_rows(
        selected_df.select("row_id", "overlap"), [(n, n + 1) for n, _, _ in pool_rows]
    )


def test_contiguous_folds_match_ntile(spark):
    positions_df = spark.range(10, 60).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS position"
    )
    folds_df = positions_df.withColumn("fold", contiguous_fold("position", "n", 10))
    comparison_df = folds_df.selectExpr(
        "fold = ntile(10) OVER (PARTITION BY n ORDER BY position) AS same"
    )
    assert all(row.same for row in comparison_df.collect())


def test_stratified_folds_balance_every_label(spark, sample_dir, short_runs):
    corpus_df = stratify_folds(read_corpus(spark, sample_dir, BINARY)).filter(
        "topic = 'big'"
    )
    counts = Counter((row.label, row.fold) for row in corpus_df.collect())
    for label in (0, 1):
        fold_sizes = [counts[label, fold] for fold in range(1, 11)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


def test_rejects_invalid_settings(spark):
    train_df = make_training_df(spark, [1])
    with pytest.raises(ValueError, match="pool_share"):
        topic_quotas(train_df, BINARY, 1.0)
    with pytest.raises(ValueError, match="folds"):
        build_corpus(train_df, None, BINARY, folds=30)


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (borrowing.category_overlap, borrowing_sql.CANDIDATES_BY_OVERLAP),
        (borrowing.select_similar, borrowing_sql.MOST_SIMILAR_ROWS),
        (borrowing.ordinal_corpus, borrowing_sql.ORDINAL_CORPUS),
    ],
    ids=["overlap", "picks", "corpus"],
)
def test_tiling_and_batching_do_not_change_results(
    spark, sample_dir, small_tiles, plan, sql
):
    assert assert_matches_sql(plan(spark, sample_dir), sql, sample_dir) > 0


def test_corpus_builds_without_broadcasting_topics(
    spark, sample_dir, no_broadcasts, short_runs
):
    corpus_df = borrowing.binary_corpus(spark, sample_dir)
    assert assert_matches_sql(corpus_df, borrowing_sql.BINARY_CORPUS, sample_dir) > 0


def test_unselected_pool_text_is_not_shuffled(spark, no_broadcasts, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    pool_df = make_pool_df(
        spark, [(7 * n, 1, "news" if n % 100 else "news sports") for n in range(3000)]
    )
    corpus_df = build_corpus(make_training_df(spark, [1] * 30), pool_df, BINARY)
    assert Counter(row.origin for row in corpus_df.collect()) == {
        "own": 30,
        "borrowed": 20,
    }
    pool_shuffle_counts = [
        n
        for columns, n in get_shuffle_metrics(corpus_df)
        if "text" in columns and "label" not in columns
    ]
    assert pool_shuffle_counts == [20]


def test_profiles_too_large_to_pack_give_the_same_overlaps(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(profiles, "MAX_TOTAL_WORDS", 0)
    monkeypatch.setattr(profiles, "MAX_PACKED_WORDS", 10)
    topic_profiles = profiles.TopicProfiles(read_train(spark, sample_dir, BINARY))
    assert topic_profiles.packed.count() > 0 and topic_profiles.loose.count() > 0
    overlaps_df = borrowing.category_overlap(spark, sample_dir)
    assert (
        assert_matches_sql(overlaps_df, borrowing_sql.CANDIDATES_BY_OVERLAP, sample_dir)
        > 0
    )


def test_selection_matches_sql_with_multiple_tiles_per_cohort(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 16)
    selected_df = borrowing.select_similar(spark, sample_dir)
    assert (
        assert_matches_sql(selected_df, borrowing_sql.MOST_SIMILAR_ROWS, sample_dir) > 0
    )


@pytest.mark.parametrize(
    ("quality", "tile_rows"), [(0.9, 10**6), (0.5, 10**6), (0.9, 40)]
)
def test_approximate_selection_fills_quotas_and_meets_quality_bound(
    spark, data_dir, monkeypatch, quality, tile_rows
):
    monkeypatch.setattr(similarity, "TILE_ROWS", tile_rows)

    def query_cte(cte_name):
        return run_sql_as_dicts(
            steps_sql.build_query(steps_sql.BINARY_CORPUS, f"FROM {cte_name}"), data_dir
        )

    def aggregate_by_topic_and_label(rows):
        counts, sums = Counter(), Counter()
        for row in rows:
            counts[row["topic"], row["label"]] += 1
            sums[row["topic"], row["label"]] += row["overlap"]
        return counts, sums

    selected = borrowing.approx_select_similar(spark, data_dir, quality).collect()
    exact_overlaps = {
        (c["topic"], c["row_id"]): c["overlap"] for c in query_cte("candidates")
    }
    assert len({(row.topic, row.row_id) for row in selected}) == len(selected)
    assert all(row.overlap == exact_overlaps[row.topic, row.row_id] for row in selected)

    (counts, sums), (exact_counts, exact_sums) = aggregate_by_topic_and_label(
        selected
    ), aggregate_by_topic_and_label(query_cte("picks"))
    assert counts == exact_counts
    assert all(
        sums[key] >= quality * exact_sum for key, exact_sum in exact_sums.items()
    )
    assert sums != exact_sums, "some of the pool should have been skipped"

import math
import random
from dataclasses import replace

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer

from tests.compare import assert_matches_sql, assert_same_rows, get_shuffle_metrics
from tests.samples import STOP_WORDS
from topicmood.operators.features import (
    FeatureConfig,
    fit_vocabulary,
    frequent_sketch_counters,
    term_occurrences,
    term_frequencies,
    term_weights,
)
from topicmood.operators.label_counts import count_by_label
from topicmood.plans import vocabularies, vocabularies_sql
from topicmood.plans.inputs import read_training_set
from topicmood.scales import BINARY, ORDINAL
from topicmood.sources import stop_words


def documents(spark, **texts_by_topic):
    rows = [
        (topic, n, s)
        for topic, texts in texts_by_topic.items()
        for n, s in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "topic string, row_id bigint, text string")


def make_long_tail_texts(seed):
    rng = random.Random(seed)
    return [
        " ".join(f"word{int(1e6 ** rng.random())}" for _ in range(8))
        for _ in range(300)
    ]


def test_vocabulary_filters_by_document_frequency_not_term_frequency(spark):
    docs_df = documents(spark, t=["x y y y"] * 4 + ["x"])
    vocabulary_df = fit_vocabulary(docs_df, FeatureConfig(sets=("text",)))
    assert_same_rows(vocabulary_df, [("t", "text", "x", 0, 5, 5, 0.0)])


def test_weights_are_tf_times_smoothed_idf(spark):
    docs_df = documents(spark, t=["a", "q a q q"])
    config = FeatureConfig(sets=("text",), min_df=1)
    weights_df = term_weights(docs_df, fit_vocabulary(docs_df, config), config)
    expected = [(0, "a", 1, 0.0), (1, "a", 1, 0.0), (1, "q", 3, 3 * math.log(3 / 2))]
    assert_same_rows(weights_df.select("row_id", "term", "tf", "weight"), expected)


def test_term_frequencies_do_not_truncate_very_long_text(spark):
    long_text = " ".join(f"w{n % 50_000}" for n in range(150_001))
    counts_df = (
        term_frequencies(documents(spark, t=[long_text, " "]), ["text"])
        .groupBy("tf")
        .count()
    )
    assert_same_rows(counts_df, [(3, 49_999), (4, 1)])


def test_max_terms_keeps_most_frequent_terms_per_topic(spark, short_runs):
    docs_df = documents(spark, wide=["d d d c b b a a e"], narrow=["z y"])
    vocabulary_df = fit_vocabulary(
        docs_df, FeatureConfig(sets=("text",), min_df=1, max_terms=2)
    )
    expected = [
        ("wide", "d", 0),
        ("wide", "a", 1),
        ("narrow", "y", 0),
        ("narrow", "z", 1),
    ]
    assert_same_rows(vocabulary_df.select("topic", "term", "term_index"), expected)


@pytest.mark.parametrize("n_counters", [2**26, 5000, 1])
def test_sketch_of_any_size_does_not_change_vocabulary(spark, monkeypatch, n_counters):
    monkeypatch.setattr("topicmood.operators.features.SKETCH_COUNTERS", n_counters)
    docs_df = documents(
        spark,
        one=make_long_tail_texts(0),
        other=make_long_tail_texts(1),
        tiny=["a b"] * 4,
    )
    baseline_config, sketch_config = (
        FeatureConfig(sets=("text",), sketch=sketch) for sketch in (False, True)
    )
    assert_same_rows(
        fit_vocabulary(docs_df, sketch_config), fit_vocabulary(docs_df, baseline_config)
    )


def test_sketch_filters_rare_terms_before_shuffle(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    docs_df = documents(
        spark, **{f"topic {n}": make_long_tail_texts(n) for n in range(20)}
    )
    docs_df = docs_df.selectExpr(
        "*", "row_id % 5 AS label", "row_id div 30 + 1 AS fold"
    )

    def measure_shuffle(df):
        df.collect()
        return [
            sum(n for _, n in get_shuffle_metrics(df, unit))
            for unit in ("Records", "Bytes")
        ]

    config = FeatureConfig(sets=("text",))
    (baseline_records, baseline_bytes), (filtered_records, filtered_bytes) = (
        measure_shuffle(
            count_by_label(docs_df, ORDINAL, replace(config, sketch=sketch), folds=10)
        )
        for sketch in (False, True)
    )
    _, sketch_bytes = measure_shuffle(
        frequent_sketch_counters(term_occurrences(docs_df, config), ["topic"], 5)
    )
    assert (
        filtered_records < baseline_records / 10
        and filtered_bytes + sketch_bytes < baseline_bytes / 2
    )


def test_weights_match_mllib_pipeline(spark, sample_dir):
    data = read_training_set(spark, sample_dir, BINARY, "text_cat")
    docs_df = data.documents.filter("topic = 'big'")
    stages = [
        Tokenizer(inputCol="text_cat", outputCol="words"),
        StopWordsRemover(
            inputCol="words", outputCol="tokens", stopWords=list(STOP_WORDS)
        ),
        CountVectorizer(inputCol="tokens", outputCol="tf", minDF=5),
        IDF(inputCol="tf", outputCol="features"),
    ]
    pipeline_model = Pipeline(stages=stages).fit(docs_df)
    terms = pipeline_model.stages[2].vocabulary
    expected = [
        (row.origin, row.row_id, terms[index], float(row.features[int(index)]))
        for row in pipeline_model.transform(docs_df).collect()
        for index in row.tf.indices
    ]
    weights_df = term_weights(docs_df, data.vocabulary, data.features)
    assert_same_rows(weights_df.select("origin", "row_id", "term", "weight"), expected)


def test_splitting_topics_does_not_change_feature_vectors(
    spark, sample_dir, small_parts
):
    vectors_df = vocabularies.feature_vectors(spark, sample_dir)
    assert (
        assert_matches_sql(vectors_df, vocabularies_sql.FEATURE_VECTORS, sample_dir) > 0
    )


def test_rejects_unknown_feature_sets():
    with pytest.raises(ValueError, match="feature sets"):
        FeatureConfig(sets=("title",))


def test_reads_stop_word_file_and_enforces_size_limit(spark, tmp_path, monkeypatch):
    path = tmp_path / "stop_words.txt"
    path.write_bytes(" The\tdon't\r\n\nÉté  the\n".encode())
    words_df = stop_words.read_stop_word_file(spark, str(path))
    assert stop_words.collect_word_list(words_df) == ("don't", "the", "été")
    monkeypatch.setattr(stop_words, "MAX_STOP_WORDS", 2)
    with pytest.raises(ValueError, match="at most 2"):
        stop_words.collect_word_list(words_df)

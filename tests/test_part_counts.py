"""Compare per-part term counts with token-level counts. All text is synthetic."""

import random

import pytest

from tests.compare import assert_same_rows
from topicmood.operators import features as feature_steps
from topicmood.operators.features import FeatureConfig, fit_vocabulary, select_terms
from topicmood.operators.label_counts import count_by_label
from topicmood.operators.training import TrainingSet
from topicmood.scales import ORDINAL

FEATURES = FeatureConfig(stop_words=("w1",), sets=("text",), min_df=2)


def make_text_df(spark):
    rng = random.Random(0)
    texts = [
        " ".join(f"w{int(300 ** rng.random())}" for _ in range(6)) for _ in range(200)
    ]
    texts += ["", " ", None, " w2  w2 ", "  "] * 4
    topics = ["large" if n % 7 else "small" for n in range(len(texts))] + ["wordless"]
    rows = [
        (topic, n, n % 3 + 1, n % 5, [*texts, None][n])
        for n, topic in enumerate(topics)
    ]
    return spark.createDataFrame(
        rows, "topic string, id int, fold int, label int, text string"
    )


@pytest.mark.parametrize("folds", [None, 3])
def test_split_and_unsplit_topic_counts_match_token_counts(spark, small_parts, folds):
    documents_df = make_text_df(spark)
    data = TrainingSet(documents_df, ORDINAL, FEATURES, folds=folds)
    assert data.parts.split_groups.n_rows == 1
    assert_same_rows(data.vocabulary, fit_vocabulary(documents_df, FEATURES))
    counts_df = count_by_label(documents_df, ORDINAL, FEATURES, folds=folds)
    assert_same_rows(data.labelled_terms, select_terms(counts_df, ["topic"], FEATURES))


def test_rare_terms_in_unsplit_topics_are_pruned_before_term_selection(
    spark, monkeypatch
):
    captured_rows = []

    def select_terms_spy(counts_df, *args):
        captured_rows.extend(counts_df.filter("block = 'text'").collect())
        return select_terms(counts_df, *args)

    monkeypatch.setattr(feature_steps, "select_terms", select_terms_spy)
    assert (
        TrainingSet(make_text_df(spark), ORDINAL, FEATURES).vocabulary.count()
        == len(captured_rows)
        > 0
    )

"""Compare per-part term weights with the join-based implementation."""

from tests.compare import assert_same_rows, get_shuffle_metrics
from tests.test_part_counts import FEATURES, make_text_df
from topicmood.operators.features import term_weights
from topicmood.operators.training import TrainingSet
from topicmood.plans import vocabularies
from topicmood.scales import ORDINAL


def test_split_and_unsplit_topic_weights_match_join_based_weights(spark, small_parts):
    data = TrainingSet(make_text_df(spark), ORDINAL, FEATURES, folds=3)
    expected = term_weights(data.documents, data.vocabulary, FEATURES).collect()
    assert expected
    assert_same_rows(term_weights(data.parts, data.vocabulary, FEATURES), expected)


def test_term_frequencies_are_not_shuffled_when_broadcast_is_disabled(
    spark, sample_dir, no_broadcasts, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    weights_df = vocabularies.tfidf_weights(spark, sample_dir)
    shuffled_columns = [columns for columns, _ in get_shuffle_metrics(weights_df)]
    assert shuffled_columns and not any("tf" in columns for columns in shuffled_columns)

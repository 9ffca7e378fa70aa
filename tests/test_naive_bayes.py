import math

import pytest
from pyspark.ml import classification
from pyspark.ml.feature import IDF, CountVectorizer, StopWordsRemover, Tokenizer

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import STOP_WORDS, messages, table
from tests.stock_mllib import MLlibClassifier
from topicmood.operators.corpus import build_corpus
from topicmood.operators.features import FeatureConfig
from topicmood.operators.naive_bayes import NaiveBayes, class_index, confidence
from topicmood.operators.parts import PartitionedGroups
from topicmood.operators.training import TrainingSet
from topicmood.plans import evaluation, evaluation_sql, models, models_sql, steps_sql
from topicmood.scales import BINARY, ORDINAL

TEXT_FEATURES = FeatureConfig(STOP_WORDS, sets=("text",))


@pytest.fixture(scope="module")
def predict(spark):
    """Return a prediction function for a model trained only on labels 1 and 3."""
    rows = [("t", 1, "x x x"), ("t", 1, "x x y"), ("t", 3, "y y y y")]
    documents_df = spark.createDataFrame(rows, "topic string, label int, text string")
    features = FeatureConfig(sets=("text",), min_df=1)
    model = NaiveBayes().fit(TrainingSet(documents_df, ORDINAL, features, folds=None))

    def predict(topic, text):
        batch = PartitionedGroups.of(
            spark.createDataFrame([(topic, text)], "topic string, text string")
        )
        extra_columns = {
            "place": class_index(ORDINAL),
            "confidence": confidence(ORDINAL),
        }
        return model.predict(batch).withColumns(extra_columns).first()

    return predict


def test_predictions_are_labels_not_class_indices(predict):
    row = predict("t", "y y y y y y")
    assert (row.prediction, row.place) == (3, 1)


def test_out_of_vocabulary_text_falls_back_to_smoothed_priors(predict):
    row = predict("t", "unknown")
    assert (row.prediction, row.score) == (1, pytest.approx(math.log(3 / 5)))


def test_confidence_is_numerically_stable_for_long_text(predict):
    assert predict("t", " ".join(["y"] * 100_000)).confidence == 1.0


def test_topic_without_model_returns_nulls(predict):
    row = predict(None, "x")
    assert (row.prediction, row.confidence) == (None, None)


def test_held_out_predictions_match_mllib_with_missing_class(spark):
    rows = [row for row in messages({"a": 60}, ORDINAL) if row["label"] != -2]
    corpus_df = build_corpus(
        table(spark, "ordinal_train", rows), None, ORDINAL, folds=3
    )
    data = TrainingSet.of_corpus(corpus_df, ORDINAL, TEXT_FEATURES, folds=3)
    stages = [
        Tokenizer(inputCol="text", outputCol="words"),
        StopWordsRemover(
            inputCol="words", outputCol="tokens", stopWords=list(STOP_WORDS)
        ),
        CountVectorizer(inputCol="tokens", outputCol="tf", minDF=5),
        IDF(inputCol="tf", outputCol="features"),
    ]
    mllib_df = MLlibClassifier(stages, classification.NaiveBayes()).held_out(data)
    columns = ["topic", "row_id", "fold", "label", "prediction"]
    assert_same_rows(
        NaiveBayes().held_out(data).select(columns), mllib_df.select(columns)
    )


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (models.nb_predict_ordinal, models_sql.ORDINAL_BAYES_PREDICTIONS),
        (evaluation.shared_model_evaluation, evaluation_sql.SHARED_MODEL_SCORES),
    ],
    ids=["folds", "one model"],
)
def test_split_topic_predictions_match_reference_sql(
    spark, sample_dir, small_parts, plan, sql
):
    assert assert_matches_sql(plan(spark, sample_dir), sql, sample_dir) > 0


def test_equivalent_custom_stages_match_standard_scores(spark, sample_dir):
    stages = [Tokenizer(inputCol="text_con", outputCol="tokens")]
    scores_df = evaluation.custom_model_cross_validation(
        spark, sample_dir, stages, scales=[BINARY]
    )
    sql = steps_sql.build_query(
        steps_sql.BINARY_CORPUS,
        steps_sql.build_binary_cv_ctes("text_con"),
        "SELECT * EXCLUDE (feature_set) FROM per_topic",
    )
    assert assert_matches_sql(scores_df.drop("task", "model"), sql, sample_dir) > 0


def test_default_custom_model_beats_majority_baseline_on_both_scales(spark, sample_dir):
    def get_big_topic_scores(plan):
        return {
            row.task: row
            for row in plan(spark, sample_dir).filter("topic = 'big'").collect()
        }

    custom_scores = get_big_topic_scores(evaluation.custom_model_cross_validation)
    baseline_scores = get_big_topic_scores(evaluation.majority_baseline)
    assert custom_scores["binary"].accuracy > baseline_scores["binary"].accuracy + 0.1
    assert (
        custom_scores["ordinal"].micro_mae < baseline_scores["ordinal"].micro_mae - 0.1
    )

import pytest
from pyspark.ml import Pipeline, classification
from pyspark.ml.feature import (
    IDF,
    CountVectorizer,
    Normalizer,
    StopWordsRemover,
    Tokenizer,
    VectorAssembler,
    Word2Vec,
)

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import STOP_WORDS, messages, table, write_tables
from tests.stock_mllib import MLlibClassifier
from topicmood.operators.corpus import build_corpus
from topicmood.operators.features import FeatureConfig
from topicmood.operators.mllib import GroupedPipeline, to_grouped_classifier
from topicmood.operators.naive_bayes import NaiveBayes
from topicmood.operators.training import TrainingSet
from topicmood.plans import steps_sql
from topicmood.plans.evaluation import custom_model_cross_validation
from topicmood.scales import BINARY


def make_tf_idf_stages(column):
    return [
        Tokenizer(inputCol=column, outputCol=f"{column}_words"),
        StopWordsRemover(
            inputCol=f"{column}_words",
            outputCol=f"{column}_kept",
            stopWords=[*STOP_WORDS],
        ),
        CountVectorizer(
            inputCol=f"{column}_kept", outputCol=f"{column}_tf", minDF=5, minTF=1
        ),
        IDF(inputCol=f"{column}_tf", outputCol=f"{column}_weights"),
    ]


def test_vector_assembler_pipeline_matches_combined_feature_set_scores(
    spark, sample_dir
):
    assembler = VectorAssembler(
        inputCols=["text_cat_weights", "text_con_weights"], outputCol="features"
    )
    pipeline = Pipeline(
        stages=[
            *make_tf_idf_stages("text_cat"),
            *make_tf_idf_stages("text_con"),
            assembler,
        ]
    )
    classifier = classification.NaiveBayes(smoothing=1.0, modelType="multinomial")
    scores_df = custom_model_cross_validation(
        spark, sample_dir, pipeline, classifier, [BINARY]
    )
    sql = steps_sql.build_query(
        steps_sql.BINARY_CORPUS,
        steps_sql.build_binary_cv_ctes("both"),
        "SELECT * EXCLUDE (feature_set) FROM per_topic",
    )
    assert assert_matches_sql(scores_df.drop("task", "model"), sql, sample_dir) > 0


def test_job_count_does_not_grow_with_topic_count(spark, tmp_path):
    def count_jobs(n_topics):
        train_rows = messages({f"t{n}": 25 for n in range(n_topics)}, BINARY)
        input_dir = write_tables(tmp_path / str(n_topics), {"binary_train": train_rows})
        spark.sparkContext.setJobGroup(input_dir, "counted")
        tree = classification.DecisionTreeClassifier()
        scores_df = custom_model_cross_validation(
            spark, input_dir, make_tf_idf_stages("text"), tree, [BINARY]
        )
        assert len(scores_df.collect()) == n_topics
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(input_dir))

    assert 0 < count_jobs(40) <= count_jobs(2) + 2


def test_predictions_from_raw_term_counts_match_mllib(spark):
    train_df = table(spark, "binary_train", messages({"a": 60}, BINARY))
    stages = make_tf_idf_stages("text")[:3]
    classifier = classification.NaiveBayes(smoothing=0.5)
    features = GroupedPipeline.of(stages, FeatureConfig()).features
    data = TrainingSet.of_corpus(
        build_corpus(train_df, None, BINARY, folds=2), BINARY, features, 2
    )
    tokens_df = GroupedPipeline.of(stages, FeatureConfig()).tokenize(data.documents)
    grouped_df = to_grouped_classifier(classifier).held_out(
        TrainingSet(tokens_df, BINARY, features, folds=2)
    )
    stages[-1].setOutputCol("features")
    mllib_df = MLlibClassifier(stages, classifier).held_out(data)
    assert_same_rows(
        grouped_df.select("row_id", "prediction"),
        mllib_df.select("row_id", "prediction"),
    )


def test_unsupported_stages_and_classifiers_raise_descriptive_errors(spark):
    unsupported_stages = {
        "Word2Vec": [Word2Vec()],
        "binary=True": [CountVectorizer(inputCol="words", binary=True)],
        "minDF": [CountVectorizer(inputCol="words", minDF=0.1)],
        "straight from a CountVectorizer": [*make_tf_idf_stages("text"), Normalizer()],
    }
    for message, unsupported in unsupported_stages.items():
        with pytest.raises(ValueError, match=message):
            GroupedPipeline.of(unsupported, FeatureConfig())
    unsupported_classifiers = {
        "GBTClassifier": classification.GBTClassifier(),
        "fitIntercept=False": classification.LogisticRegression(fitIntercept=False),
        "Strategy=log2": classification.RandomForestClassifier(
            featureSubsetStrategy="log2"
        ),
    }
    for message, unsupported in unsupported_classifiers.items():
        with pytest.raises(ValueError, match=message):
            to_grouped_classifier(unsupported)

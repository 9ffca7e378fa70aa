"""Stock MLlib baseline for the grouped operators, fitting one model per topic and fold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicmood.operators.features import row_columns
from topicmood.operators.training import TrainingSet
from topicmood.runtime import run_concurrently, make_scratch_path, union_all
from topicmood.sources.topic_store import TopicStore


@dataclass(frozen=True)
class MLlibClassifier:
    """An MLlib classifier trained on the `features` column from `stages`, fitted per topic."""

    stages: Sequence[Estimator | Transformer]
    estimator: Estimator
    name: str = "mllib"

    def held_out(self, data: TrainingSet) -> DataFrame:
        """Return out-of-fold predictions, with `feature_set` set to 'custom' on every row."""
        if data.by != ("topic",) or not data.folds:
            raise ValueError(
                "MLlib estimators are cross-validated per topic and need folds"
            )
        spark = data.documents.sparkSession
        columns = row_columns(data.documents)
        scratch_dir = make_scratch_path(spark, "mllib")
        store = TopicStore(spark, f"{scratch_dir}/documents").replace(data.documents)
        empty_df = data.documents.select(*columns, F.lit(0).alias("prediction")).limit(
            0
        )
        empty_df.write.parquet(f"{scratch_dir}/predictions")

        for (topic,) in data.documents.select("topic").distinct().toLocalIterator():
            topic_df = store.fetch(topic)
            features_df = (
                Pipeline(stages=list(self.stages)).fit(topic_df).transform(topic_df)
            )
            features_df = features_df.select(*columns, "features").persist()
            try:
                fold_tasks = [
                    partial(self._predict_fold, features_df, fold)
                    for fold in data.model_folds
                ]
                fold_predictions_df = union_all(
                    run_concurrently(spark, *fold_tasks)
                ).select(empty_df.columns)
                fold_predictions_df.write.mode("append").parquet(
                    f"{scratch_dir}/predictions"
                )
            finally:
                features_df.unpersist()
        predictions_df = spark.read.schema(empty_df.schema).parquet(
            f"{scratch_dir}/predictions"
        )
        return predictions_df.withColumn("feature_set", F.lit("custom"))

    def _predict_fold(self, features_df: DataFrame, fold: int) -> DataFrame:
        train_df = features_df.filter(F.col("fold") != fold)
        test_df = features_df.filter(F.col("fold") == fold)
        (labels,) = train_df.agg(F.sort_array(F.collect_set("label"))).first()
        if len(labels) == 1:
            return test_df.withColumn("prediction", F.lit(labels[0]))
        # Some estimators predict an index into the training labels, so always index the labels.
        indexed_df = train_df.withColumn(
            "label", F.array_position(F.lit(labels), F.col("label")) - 1
        )
        predictions_df = self.estimator.copy().fit(indexed_df).transform(test_df)
        predicted_label = F.lit(labels)[F.col("prediction").cast("int")]
        return predictions_df.select(
            *test_df.columns, predicted_label.alias("prediction")
        )

"""Weighted logistic regression on aggregated examples, saved as a Spark ML pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillworks.runtime import materialize

RIDGE_PENALTY = 1e-4


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> PipelineModel:
    """Fit and save a binomial model of `hits` out of `trials` that outputs a `probability` column.

    Rows with identical features are aggregated first. With binned features, each iteration then
    scans a table whose size does not grow with the input. One pseudo-observation with label 0.5 is
    added so that the fit still succeeds on empty or single-class data.
    """
    prior = examples.sparkSession.range(1, numPartitions=1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        lit(0.5).alias("hits"),
        lit(1).alias("trials"),
    )
    training_data = materialize(
        prior.union(examples.select(prior.columns))
        .groupBy(*feature_cols)
        .agg(
            (F.sum("hits") / F.sum("trials")).alias("label"),
            F.sum("trials").alias("trials"),
        )
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="trials",
        predictionCol="probability",
        regParam=RIDGE_PENALTY,
        tol=1e-4,
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, regression]).fit(training_data)
    model.write().overwrite().save(f"{model_dir}/regression")
    return model


def load_logistic(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/regression")

"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, greatest, lit, log1p, struct

from tillworks.functions.money import round_amount
from tillworks.operators.ordering import top_n_per_group
from tillworks.runtime import in_parallel, materialize_measuring
from tillworks.sources.parquet import overwrite_table

DEFAULT_NUM_SEGMENTS = 4

_LOG_FEATURES = {
    f"log_{name}": name for name in ("recency_days", "order_count", "revenue")
}


def fit_segments(
    activity: DataFrame, model_dir: str, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Fit and save a model on `customer_activity` rows, and return each customer's segment.

    Segments are numbered from 1 by descending mean revenue. If all customers have identical
    features, which k-means cannot handle, they form a single segment.
    """
    features = struct(*_LOG_FEATURES)
    customers, metrics = materialize_measuring(
        _add_log_features(activity), differ=F.min(features) != F.max(features)
    )
    stages = [SQLTransformer(statement="SELECT *, 0 AS cluster FROM __THIS__")]
    if metrics["differ"]:
        stages = [
            VectorAssembler(inputCols=list(_LOG_FEATURES), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            KMeans(
                k=num_segments, predictionCol="cluster", maxIter=100, tol=0.005, seed=1
            ),
        ]
    model = Pipeline(stages=stages).fit(customers)
    clustered = model.transform(customers)
    cluster_means = clustered.groupBy("cluster").agg(avg("revenue").alias("mean_value"))
    ranked = top_n_per_group(
        cluster_means, num_segments, by=[], order=[desc("mean_value"), "cluster"]
    )
    _, segment_lookup = in_parallel(
        activity.sparkSession,
        lambda: model.write().overwrite().save(f"{model_dir}/clusters"),
        lambda: overwrite_table(
            ranked.withColumnRenamed("rank", "segment"), model_dir, "segments"
        ),
    )
    return _select_output_columns(clustered.join(segment_lookup, "cluster"))


def assign_segments(activity: DataFrame, model_dir: str) -> DataFrame:
    """Assign `customer_activity` rows, such as new customers, to the nearest saved segment."""
    clustered = PipelineModel.load(f"{model_dir}/clusters").transform(
        _add_log_features(activity)
    )
    segment_lookup = activity.sparkSession.read.parquet(f"{model_dir}/segments")
    return _select_output_columns(clustered.join(segment_lookup, "cluster", "left"))


def _add_log_features(activity: DataFrame) -> DataFrame:
    return activity.withColumns(
        {
            log_name: log1p(greatest(name, lit(0)))
            for log_name, name in _LOG_FEATURES.items()
        }
    )


def _select_output_columns(customers: DataFrame) -> DataFrame:
    total_value = round_amount("revenue").alias("total_value")
    return customers.select(
        "customer_id", "recency_days", "order_count", total_value, "segment"
    )

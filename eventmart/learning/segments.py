"""K-means segmentation of consenting visitors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count_distinct,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from eventmart.functions.events import (
    engagement_millis,
    is_event,
    is_granted,
    all_not_null,
)
from eventmart.runtime import materialize, run_concurrently

BEHAVIOR_FEATURES = ("active_days", "page_views", "purchases", "engagement_sec")


def segment_visitors(
    mart: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Return each consenting visitor's behavioral features and assigned ``segment``.

    Features are log-transformed and standardized so outliers such as bots do not dominate.
    K-means can converge to a poor local optimum, so the lowest-cost seeded restart is used.
    """
    visitors = materialize(
        mart.filter(is_granted() & all_not_null("user_pseudo_id"))
        .groupBy("user_pseudo_id")
        .agg(
            count_distinct("event_date").alias("active_days"),
            count_if(is_event("page_view")).alias("page_views"),
            count_if(is_event("purchase")).alias("purchases"),
            (F.sum(greatest(engagement_millis(), lit(0))) / 1000).alias(
                "engagement_sec"
            ),
        )
    )
    log_cols = [log1p(name) for name in BEHAVIOR_FEATURES]
    stats = visitors.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return visitors.withColumn("segment", lit(0))

    features_df = visitors.withColumn("features", array_to_vector(array(*scaled_cols)))
    kmeans = KMeans(k=num_segments, tol=1e-2, maxIter=50, predictionCol="segment")
    tasks = [
        partial(kmeans.fit, features_df, {kmeans.seed: seed})
        for seed in range(num_restarts)
    ]
    best_model = min(
        run_concurrently(mart.sparkSession, *tasks),
        key=lambda m: m.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")

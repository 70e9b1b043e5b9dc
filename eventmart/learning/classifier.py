"""The probability model that the purchase forecasts share."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from eventmart.runtime import new_scratch_path

# Hashing fixes the model's size however many sources or countries there are.
NUM_HASH_FEATURES = 2**12


def with_probability(
    examples: DataFrame,
    rows: DataFrame,
    features: Sequence[str],
    outcome: str,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Fit a logistic regression on ``examples`` and add its ``probability`` to ``rows``.

    Text and boolean features are categories; numbers should be of order one. The penalty is a
    prior of fixed strength, so it steadies a small sample and fades as examples accumulate. With
    only one outcome to learn from, every row gets the smoothed base rate.
    """
    total, positives = examples.agg(count("*"), count_if(outcome)).first()
    if positives in (0, total):
        return rows.withColumn("probability", lit((positives + 0.5) / (total + 1)))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    learner = LogisticRegression(
        regParam=prior_strength / total, standardization=False, tol=1e-4
    )
    model = learner.fit(
        hasher.transform(examples).withColumn("label", col(outcome).cast("int"))
    )
    # A model fresh from fitting drags its session into every task, which fails for some sessions.
    folder = new_scratch_path(rows.sparkSession, "model")
    model.save(folder)
    scored = LogisticRegressionModel.load(folder).transform(hasher.transform(rows))
    return scored.select(
        *rows.columns, vector_to_array("probability")[1].alias("probability")
    )

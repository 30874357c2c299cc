"""Binary classification of wine quality from laboratory measures."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.wine.profile import LAB_MEASURES
from tallyhouse.scratch import materialize

GOOD_QUALITY_THRESHOLD = 7

# One in this many labelled samples is held out for model evaluation.
HOLDOUT_MODULUS = 5


def score_samples(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit logistic regression on ``train_df``; add ``probability`` of ``is_good`` to ``test_df``.

    Features are centred on their training means, which are also used to impute missing values.
    Falls back to the positive rate if the training set has only one class, or 0.5 if it is empty.
    """
    label = F.col("is_good").cast("double")
    positive_rate, *means = train_df.agg(
        F.avg(label), *map(F.avg, LAB_MEASURES)
    ).first()
    if positive_rate in (None, 0.0, 1.0):
        return test_df.withColumn(
            "probability", F.lit(0.5 if positive_rate is None else positive_rate)
        )

    centred_features = [
        F.coalesce(F.col(name) - mean, F.lit(0.0))
        for name, mean in zip(LAB_MEASURES, means)
    ]
    features = array_to_vector(F.array(centred_features)).alias("features")
    model = LogisticRegression().fit(train_df.select(features, label.alias("label")))
    predictions = model.transform(test_df.select("*", features))
    return predictions.select(
        *test_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def score_held_out(samples: DataFrame) -> DataFrame:
    """Train on 80% of the labelled samples, then score the rest and all unlabelled samples."""
    labelled_df = materialize(
        samples.withColumn("is_good", F.col("quality") >= GOOD_QUALITY_THRESHOLD)
    )
    is_holdout = F.col("is_good").isNull() | (F.col("line_no") % HOLDOUT_MODULUS == 0)
    predictions = score_samples(
        labelled_df.filter(~is_holdout), labelled_df.filter(is_holdout)
    )
    return predictions.select("line_no", "is_good", "probability")

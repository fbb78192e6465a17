"""Logistic regression classifier shared by the predictive models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.scratch import checkpoint

# Divided by the training row count to get the L2 penalty, so regularization weakens with more data.
_PRIOR_STRENGTH = 20.0


def with_probability(
    df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Fit a model on the boolean `label` of `train_df` and add its predicted `probability` to `df`.

    Falls back to the Laplace-smoothed positive rate if `train_df` does not contain both classes.
    """
    feature_vector = array_to_vector(
        F.array(*(F.expr(f"DOUBLE({name})") for name in feature_cols))
    )
    labeled_points = checkpoint(
        train_df.select(feature_vector.alias("features"), F.expr("INT(label) AS label"))
    )
    total_count, positive_count = labeled_points.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if positive_count in (0, total_count):
        return df.withColumn(
            "probability", F.lit((positive_count + 1) / (total_count + 2))
        )
    model = LogisticRegression(regParam=_PRIOR_STRENGTH / total_count, tol=1e-4).fit(
        labeled_points
    )
    terms = (
        f"{w!r}D * DOUBLE({name})"
        for w, name in zip(model.coefficients.toArray().tolist(), feature_cols)
    )
    logit_expr = " + ".join([f"{model.intercept!r}D", *terms])
    return df.withColumn("probability", F.expr(f"1 / (1 + exp(-({logit_expr})))"))

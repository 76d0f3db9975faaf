"""Predict a visit's purchase propensity from its channel and engagement."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from webtally.models.revenue import FEATURES
from webtally.schemas import CHANNEL


def fit_propensity(visits: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on visit summaries, or return None if the input is empty.

    Each metric yields three features: its log, its squared log and a non-missing indicator. Channels use
    feature hashing, so null and unseen values need no special handling.
    """
    if visits.isEmpty():
        return None
    numeric_features = {}
    for name in FEATURES:
        log_expr = f"log1p(greatest({name}, 0))"
        numeric_features |= {
            f"{name}_log": log_expr,
            f"{name}_log2": f"pow({log_expr}, 2)",
            f"{name}_known": f"if({name} <> 0, 1D, 0D)",
        }
    features_sql = ", ".join(
        f"{expr} AS {name}" for name, expr in numeric_features.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        FeatureHasher(inputCols=[CHANNEL], outputCol="channel", numFeatures=256),
        VectorAssembler(inputCols=[*numeric_features, "channel"], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        visits.withColumn("label", col("purchased").cast("double"))
    )


def score_propensity(model: PipelineModel | None, visits: DataFrame) -> DataFrame:
    """Add each visit's purchase `probability`, defaulting to 0.5 when there is no model."""
    if model is None:
        return visits.withColumn("probability", lit(0.5))
    purchase_probability = vector_to_array(col("probability"))[1]
    return model.transform(visits).select(
        *visits.columns, purchase_probability.alias("probability")
    )

"""Linear regression of visit revenue on engagement features."""

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    nullifzero,
    sqrt,
    struct,
    try_divide,
    var_pop,
    zeroifnull,
)

from webtally.sources.tables import Table

FEATURES = ("time_on_site", "pageviews", "quality")


class ScalingStats(NamedTuple):
    """A feature's training mean and standard deviation. The mean is also used to impute missing values."""

    mean: float | None = None
    deviation: float | None = None

    def apply(self, name: str) -> Column:
        """Standardise the feature, returning 0 if it is missing or has zero variance."""
        centred = nullifzero(name) - lit(self.mean).cast("double")
        return zeroifnull(try_divide(centred, lit(self.deviation).cast("double")))


@dataclass(frozen=True)
class RevenueModel:
    """Linear model weights for `intercept` and the standardised features, null if the training set was empty."""

    weights: dict[str, float | None]
    scalings: dict[str, ScalingStats]

    @classmethod
    def fit(cls, visits: DataFrame) -> "RevenueModel":
        """Fit an ordinary least squares regression on visit summaries."""
        # Mean-imputed rows count towards the variance's denominator but contribute no deviation.
        stats_exprs = [
            struct(
                avg(feature),
                sqrt(var_pop(feature) * try_divide(count(feature), count("*"))),
            )
            for feature in map(nullifzero, FEATURES)
        ]
        row_count, *feature_stats = visits.agg(count("*"), *stats_exprs).first()
        scalings = {
            name: ScalingStats(*values) for name, values in zip(FEATURES, feature_stats)
        }
        terms = ("intercept", *FEATURES)
        if row_count == 0:
            return cls(dict.fromkeys(terms), scalings)
        scaled_df = visits.withColumns(
            {name: scaling.apply(name) for name, scaling in scalings.items()}
        )
        features_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(scaled_df)
        model = LinearRegression(labelCol="revenue", solver="normal").fit(features_df)
        return cls(
            dict(zip(terms, map(float, [model.intercept, *model.coefficients]))),
            scalings,
        )

    def predict(self, visits: DataFrame) -> DataFrame:
        """Add each visit's `predicted_revenue`."""
        terms = [
            scaling.apply(name) * lit(self.weights[name])
            for name, scaling in self.scalings.items()
        ]
        return visits.withColumn(
            "predicted_revenue", sum(terms, lit(self.weights["intercept"]))
        )

    def save(self, table: Table) -> None:
        """Save the model as one row per `term`, with its `weight`, `mean` and `deviation`."""
        rows = [
            {
                "term": term,
                "weight": weight,
                **self.scalings.get(term, ScalingStats())._asdict(),
            }
            for term, weight in self.weights.items()
        ]
        schema = pa.schema(
            {
                "term": pa.string(),
                **dict.fromkeys(("weight", *ScalingStats._fields), pa.float64()),
            }
        )
        table.replace(
            table.spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)
        )

    @classmethod
    def load(cls, table: Table) -> "RevenueModel":
        """Load a saved model."""
        terms = {row.term: row for row in table.read().take(len(FEATURES) + 1)}
        scalings = {
            name: ScalingStats(terms[name].mean, terms[name].deviation)
            for name in FEATURES
        }
        return cls({term: row.weight for term, row in terms.items()}, scalings)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the prediction count, mean squared error and R-squared. Undefined metrics are null."""
    mse = avg(F.pow(col("predicted_revenue") - col("revenue"), 2))
    r2 = 1 - try_divide(mse, var_pop("revenue"))
    return predictions.agg(
        count("*").alias("test_visits"), mse.alias("mse"), r2.alias("r2")
    )


def train_revenue_model(
    train_df: DataFrame, test_df: DataFrame, output_path: str
) -> DataFrame:
    """Fit a model and save it with its test set predictions under `output_path`.

    Returns the weights, train and test visit counts, and test metrics as rows of `term` and `value`.
    """
    model_table, predictions_table = (
        Table(train_df.sparkSession, f"{output_path}/{name}")
        for name in ("model", "predictions")
    )
    model = RevenueModel.fit(train_df)
    model.save(model_table)
    predictions_table.replace(model.predict(test_df))
    train_count_df = train_df.agg(lit("train_visits"), count("*"))
    metrics_df = evaluate_predictions(predictions_table.read()).unpivot(
        [], None, "term", "value"
    )
    return (
        model_table.read()
        .selectExpr("term", "weight AS value")
        .union(train_count_df)
        .union(metrics_df)
    )

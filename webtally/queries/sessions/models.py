"""Queries that train and apply visit and visitor models in a single run."""

from pyspark.sql import DataFrame, SparkSession

from webtally.models.holdout import train_test_split_by_key
from webtally.models.propensity import fit_propensity, score_propensity
from webtally.models.recommendations import recommend
from webtally.models.revenue import FEATURES, train_revenue_model
from webtally.models.segments import segment_visitors
from webtally.operators.sessions.cleaning import normalise_spellings
from webtally.operators.sessions.visits import summarise_visits
from webtally.queries.sessions.engagement import visitor_averages
from webtally.queries.sessions.inputs import read_raw_hits
from webtally.runtime import materialize, create_scratch_folder
from webtally.schemas import CHANNEL, VISIT_KEY, VISITOR


def _split_visits(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    visits = summarise_visits(read_raw_hits(spark, data_dir)).select(
        *VISIT_KEY, *FEATURES, *columns
    )
    return train_test_split_by_key(materialize(visits), VISITOR)


def revenue_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a linear model of visit revenue; return its coefficients and metrics on held-out visitors."""
    train_df, test_df = _split_visits(spark, data_dir, "revenue")
    return train_revenue_model(
        train_df, test_df, create_scratch_folder(spark, "revenue-model")
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict purchase probability per visit for held-out visitors, training on all other visitors."""
    train_df, test_df = _split_visits(spark, data_dir, CHANNEL, "purchased")
    return score_propensity(fit_propensity(train_df), test_df).select(
        *VISIT_KEY, "purchased", "probability"
    )


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster visitors into four engagement segments, as a model-based alternative to the fixed long-stay rule."""
    return segment_visitors(visitor_averages(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each visitor has not bought, based on all visitors' views, carts and purchases."""
    return recommend(normalise_spellings(read_raw_hits(spark, data_dir)))

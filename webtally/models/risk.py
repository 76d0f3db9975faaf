"""Predict a signature's risk level from the words in its title using naive Bayes.

The model is a DataFrame of scores that is joined rather than collected, so it scales to any vocabulary size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    struct,
)

from webtally.operators.groups import lookup, with_global_aggregates
from webtally.runtime import materialize


def _explode_title_words() -> Column:
    """Explode `title` into one row per distinct lowercase word, plus a null sentinel row for the class prior."""
    words = array_distinct(
        regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return explode(array_append(words, lit(None).cast("string"))).alias("word")


@dataclass(frozen=True)
class RiskModel:
    """Naive Bayes scores per `word` and `level`, summed over a title. Rows with a null word hold the log priors."""

    evidence: DataFrame

    @classmethod
    def fit(cls, entries: DataFrame, smoothing: float = 10.0) -> "RiskModel":
        """Fit the model on entries with titles.

        Each word's level counts are smoothed towards the prior with `smoothing` pseudo-counts to downweight rare
        words. Scores are relative to the prior, so unseen (word, level) pairs score 0 and need not be stored.
        """
        counts = materialize(
            entries.select("level", _explode_title_words())
            .groupBy("word", "level")
            .count()
        )
        level_counts = counts.filter(isnull("word"))
        priors = with_global_aggregates(
            level_counts, level_counts.agg(F.sum("count").alias("total"))
        )
        counts_with_priors = lookup(
            counts, priors.selectExpr("level", "count / total AS prior"), ["level"]
        )
        score_expr = f"if(word IS NULL, ln(prior), log1p(count / (prior * {smoothing}))) AS score"
        return cls(counts_with_priors.selectExpr("word", "level", score_expr))

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add `predicted_level`. Titles with only out-of-vocabulary words get the most common level."""
        words = (
            entries.select("title").distinct().select("title", _explode_title_words())
        )
        # Sum as decimals so that summation order cannot change the prediction in a near tie.
        scores = (
            lookup(words, self.evidence, ["word"], "inner")
            .groupBy("title", "level")
            .agg(F.sum(col("score").cast("decimal(8,5)")).alias("score"))
        )
        predictions = scores.groupBy("title").agg(
            F.max(struct("score", "level"))["level"].alias("predicted_level")
        )
        return lookup(entries, predictions, ["title"])

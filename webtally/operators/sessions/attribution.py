"""Attribute purchases to marketing channels.

Each visitor's ordered visits are split after every visit with revenue. A journey is a segment that ends in
such a conversion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    when,
    zeroifnull,
)

from webtally.functions.numbers import ratio
from webtally.operators.groups import lookup
from webtally.operators.markov import compute_removal_rewards
from webtally.operators.ordered import OrderedGroups
from webtally.runtime import materialize
from webtally.schemas import CHANNEL, VISITOR

_START_STATE = "start"


def _order_touches_by_visit(visits: DataFrame) -> OrderedGroups:
    touches = visits.select(
        VISITOR, "visitId", CHANNEL, greatest("revenue", lit(0)).alias("revenue")
    )
    return OrderedGroups.of(touches, [VISITOR], ["visitId"])


def compute_touch_attribution(visits: DataFrame) -> DataFrame:
    """Attribute journey revenue to channels using first-touch, last-touch and linear models."""
    touches = (
        _order_touches_by_visit(visits).count_before("journey", col("revenue") > 0).rows
    )
    journey_keys = [VISITOR, "journey"]
    journey_channels = touches.groupBy(*journey_keys, CHANNEL).agg(
        count("*").alias("touches"),
        F.min("visitId").alias("first_visit"),
        F.max("revenue").cast("double").alias("closed"),
    )
    journey_totals = journey_channels.groupBy(*journey_keys).agg(
        F.sum("touches").alias("length"),
        F.min("first_visit").alias("opening"),
        F.max("closed").alias("revenue"),
    )
    credits = {
        "first_touch": when(col("first_visit") == col("opening"), col("revenue")),
        "last_touch": col("closed"),
        "linear": col("revenue") * col("touches") / col("length"),
    }
    return (
        lookup(journey_channels, journey_totals.filter("revenue > 0"), journey_keys)
        .groupBy(CHANNEL)
        .agg(
            *[
                zeroifnull(F.sum(credit)).alias(model)
                for model, credit in credits.items()
            ]
        )
    )


def count_channel_transitions(visits: DataFrame) -> DataFrame:
    """Count transitions and conversions from each `source` (start state or channel) to each `target` channel."""
    state = coalesce(concat(lit("channel "), col(CHANNEL)), lit("no channel"))
    is_conversion = col("revenue") > 0
    transitions = (
        _order_touches_by_visit(visits)
        .last_before("source", when(is_conversion, _START_STATE).otherwise(state))
        .rows
    )
    return transitions.groupBy(
        coalesce("source", lit(_START_STATE)).alias("source"),
        state.alias("target"),
        CHANNEL,
    ).agg(count("*").alias("steps"), count_if(is_conversion).alias("wins"))


def removal_effects(visits: DataFrame) -> DataFrame:
    """Compute each channel's Markov removal effect: the share of conversions lost when it is removed."""
    transitions = materialize(count_channel_transitions(visits))
    # Every visit has exactly one outgoing transition: to the next channel, a conversion or a drop-off.
    channels = transitions.groupBy(col("target").alias("state"), CHANNEL).agg(
        F.sum("steps").alias("exits"),
        ratio(F.sum("wins"), F.sum("steps")).alias("win_rate"),
    )
    start_exits = (
        transitions.filter(col("source") == _START_STATE)
        .groupBy("source")
        .agg(F.sum("steps").alias("exits"))
    )
    exits = start_exits.union(channels.select("state", "exits"))
    edges = lookup(transitions, exits, ["source"]).select(
        "source", "target", ratio("steps", "exits").alias("weight")
    )

    conversion_rates = channels.selectExpr("state AS target", "win_rate AS reward")
    probabilities = compute_removal_rewards(
        materialize(lookup(edges, conversion_rates, ["target"])), _START_STATE
    )
    removed_probability = greatest("removed", lit(0.0))
    return channels.join(probabilities, "state").select(
        CHANNEL,
        col("base").alias("base_probability"),
        removed_probability.alias("removed_probability"),
        (1 - ratio(removed_probability, "base")).alias("removal_effect"),
    )

"""Compute load and concurrency metrics from a service's call log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from webtally.functions.dates import time_slot
from webtally.functions.responses import is_success
from webtally.operators.ordered import OrderedGroups


def count_concurrent_calls(calls: DataFrame) -> DataFrame:
    """Count `in_flight` calls at each `moment`: a call's start, its end, or the start of the hour it began in.

    `calls` counts the calls starting at that moment; `failed` and `lasting` count those among them that failed or
    have a positive duration. A call is in flight over the half-open interval [start, end), so a call without a
    positive duration is never in flight. Duplicate call records are counted once.
    """
    unique_calls = calls.select(
        "call_id", "called_at", "elapsed_ms", (~is_success()).alias("failed")
    ).distinct()
    unique_calls = unique_calls.withColumns(
        {
            "hour_start": time_slot("called_at", 60),
            "lasts": expr("(elapsed_ms > 0) IS TRUE"),
        }
    )
    events = unique_calls.selectExpr("""stack(3,
            called_at, 1, int(failed), int(lasts), 0,
            if(lasts, called_at + elapsed_ms * INTERVAL '0.001' SECOND, called_at), 0, 0, 0, int(lasts),
            hour_start, 0, 0, 0, 0
        ) AS (moment, calls, failed, lasting, ended)""")
    event_counts = events.groupBy("moment").agg(
        *[F.sum(name).alias(name) for name in events.columns[1:]]
    )
    in_flight_delta = col("lasting") - col("ended")
    cumulative = (
        OrderedGroups.of(event_counts, [], ["moment"])
        .sum_before("in_flight", in_flight_delta)
        .rows
    )
    return cumulative.withColumn("in_flight", col("in_flight") + in_flight_delta).drop(
        "ended"
    )


def compute_hourly_load(calls: DataFrame) -> DataFrame:
    """Compute total, failed and overlapping call counts and peak concurrency for each hour in which calls start."""
    # `in_flight` includes a starting call with a positive duration, so that call has no overlap when the count is 1.
    overlapping_calls = expr(
        "CASE in_flight WHEN 0 THEN 0 WHEN 1 THEN calls - lasting ELSE calls END"
    )
    by_hour = count_concurrent_calls(calls).groupBy(
        time_slot("moment", 60).alias("hour_start")
    )
    hourly_load = by_hour.agg(
        F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed_calls"),
        F.sum(overlapping_calls).alias("overlapping_calls"),
        F.max("in_flight").alias("peak_in_flight"),
    )
    return hourly_load.filter("calls > 0")

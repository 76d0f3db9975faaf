"""Data profiling for the session table before and after cleaning."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, NumericType

from webtally.functions.text import replace_values
from webtally.operators.sessions.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    drop_zero_prices,
    passes_price_filter,
)


def slice_columns(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Select the columns from position `start` (inclusive) to `stop` (exclusive)."""
    return df.select(df.columns[start:stop])


def get_first_rows(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first rows by `order_by`, numbered in `row_no`. The other columns break ties deterministically.

    A first pass reads only the `order_by` columns. Their top values then filter the full-width scan, so
    predicate pushdown can skip nearly every row group.
    """
    sort_keys = [
        asc_nulls_last(name) for name in dict.fromkeys([*order_by, *df.columns])
    ]
    top_keys = df.select(*order_by).orderBy(sort_keys[: len(order_by)]).take(limit)
    predicates = [
        reduce(and_, [col(name).eqNullSafe(row[name]) for name in order_by])
        for row in top_keys
    ]
    first_rows = (
        df.filter(reduce(or_, predicates, lit(False))).orderBy(sort_keys).limit(limit)
    )
    return first_rows.withColumn("row_no", row_number().over(Window.orderBy(sort_keys)))


def build_preview(
    df: DataFrame,
    order_by: Sequence[str],
    limit: int = 5,
    block_starts: Sequence[int] = (0, 10, 20),
) -> DataFrame:
    """Unpivot the first rows of a wide table to one row per cell, with the columns grouped into blocks."""
    cells = ", ".join(
        f"({position} AS position, {block} AS block, '{name}' AS column_name, string(`{name}`) AS value)"
        for block, (start, stop) in enumerate(
            pairwise([*block_starts, len(df.columns)]), 1
        )
        for position, name in enumerate(slice_columns(df, start, stop).columns, start)
    )
    return get_first_rows(df, order_by, limit).selectExpr(
        "row_no", f"inline(array({cells}))"
    )


def profile_columns(df: DataFrame, placeholder: str = "(not set)") -> DataFrame:
    """Compute each column's null, exact distinct and placeholder (0 or `placeholder`) counts and numeric range.

    A single scan computes value counts for every column, and all statistics are derived from those counts.
    """
    has_fractional = any(
        isinstance(field.dataType, FractionalType) for field in df.schema
    )
    numeric_type = "double" if has_fractional else "bigint"
    cells = ", ".join(
        (
            f"{position}, string(NULL), {numeric_type}(`{field.name}`)"
            if isinstance(field.dataType, NumericType)
            else f"{position}, string(`{field.name}`), {numeric_type}(NULL)"
        )
        for position, field in enumerate(df.schema)
    )
    num_columns = len(df.columns)
    unpivoted = df.selectExpr(
        f"stack({num_columns}, {cells}) AS (position, text, number)"
    )
    value_counts = unpivoted.groupBy("position", "text", "number").count()
    zero_counts = df.sparkSession.range(num_columns, numPartitions=1).selectExpr(
        "int(id) AS position", "0L AS count"
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_null = col("text").isNull() & col("number").isNull()
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(get(lit(df.columns), "position").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            count_rows_where((col("text") == placeholder) | (col("number") == 0)).alias(
                "placeholder_count"
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def summarise_normalised_values(
    hits: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Count the rows and distinct raw spellings for each cleaned value in the normalised columns."""
    raw_values = [
        struct(lit(name).alias("column_name"), col(name).alias("raw"))
        for name in rules.spellings
    ]
    value_counts = (
        drop_zero_prices(hits)
        .select(inline(array(*raw_values)))
        .groupBy("column_name", "raw")
        .count()
    )
    normalised_values = [
        when(col("column_name") == name, replace_values(col("raw"), mapping))
        for name, mapping in rules.spellings.items()
    ]
    return value_counts.groupBy(
        "column_name", coalesce(*normalised_values).alias("value")
    ).agg(F.sum("count").alias("row_count"), count("*").alias("raw_spellings"))


def measure_rule_impact(
    hits: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Count the affected raw rows and sum their product revenue per cleaning rule and column, in one scan."""
    is_retained = passes_price_filter()
    predicates = {("drop", "productPrice"): ~is_retained}
    for name in rules.zero_filled:
        predicates["fill_zero", name] = is_retained & col(name).isNull()
    for name, mapping in rules.spellings.items():
        predicates["replace", name] = is_retained & col(name).isin(
            [old for old, new in mapping.items() if old != new]
        )
    revenue = col("productRevenue").cast("double")
    rule_metrics = [
        struct(
            lit(rule).alias("rule"),
            lit(name).alias("column_name"),
            count_if(is_affected).alias("rows_touched"),
            zeroifnull(F.sum(when(is_affected, revenue))).alias("product_revenue"),
        )
        for (rule, name), is_affected in predicates.items()
    ]
    return hits.agg(array(*rule_metrics).alias("findings")).select(inline("findings"))

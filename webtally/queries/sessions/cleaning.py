"""Queries for profiling and cleaning the raw session table."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.sessions import profiling
from webtally.operators.sessions.cleaning import ZERO_FILL_COLUMNS, fill_text
from webtally.plans.session_tables import store_clean_sessions
from webtally.queries.sessions.inputs import (
    CLEANED_SQL,
    COUNTRY_SQL,
    PRODUCT_SQL,
    read_raw_hits,
)
from webtally.runtime import create_scratch_folder
from webtally.schemas import NUMBER_COLUMNS, SESSION_COLUMNS, TEXT_COLUMNS

TEXT_DEFAULTS = {
    "city": "(not set)",
    "productVariant": "(not set)",
    "transactionId": None,
    "searchKeyword": None,
}


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw session table, write the result and read it back."""
    return store_clean_sessions(
        read_raw_hits(spark, data_dir), create_scratch_folder(spark, "sessions")
    )


CLEAN_SESSIONS_SQL = f"""
SELECT * REPLACE ({", ".join(f"{name}::DOUBLE AS {name}" for name in NUMBER_COLUMNS)}) FROM {CLEANED_SQL}
"""


def fill_text_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text columns with nulls filled from per-column defaults, falling back to the token `nan`."""
    return fill_text(
        read_raw_hits(spark, data_dir).selectExpr(*TEXT_COLUMNS),
        TEXT_DEFAULTS,
        token="nan",
    )


FILL_TEXT_DEFAULTS_SQL = f"""
SELECT {", ".join(TEXT_COLUMNS)} FROM (
    SELECT coalesce(city, '(not set)') AS city, coalesce(productVariant, '(not set)') AS productVariant,
        transactionId, searchKeyword,
        {", ".join(f"coalesce({name}, 'nan') AS {name}" for name in TEXT_COLUMNS if name not in TEXT_DEFAULTS)}
    FROM session_hits)
"""


def preview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five earliest rows in long format, with columns grouped into three screen-sized blocks."""
    return profiling.build_preview(
        read_raw_hits(spark, data_dir), ["date", "visitId", "time"]
    )


PREVIEW_SESSIONS_SQL = f"""
WITH head AS (
    SELECT row_number() OVER (ORDER BY date, visitId, time, {", ".join(SESSION_COLUMNS)}) AS row_no,
        [{", ".join(f"{name}::VARCHAR" for name in SESSION_COLUMNS)}] AS cells
    FROM session_hits QUALIFY row_no <= 5)
SELECT row_no::INT AS row_no, place::INT AS position, least(place // 10 + 1, 3)::INT AS block,
    {list(SESSION_COLUMNS)}[place + 1] AS column_name, cells[place + 1] AS value
FROM (SELECT *, unnest(range(32)) AS place FROM head)
"""


def session_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, placeholders, distinct counts and ranges for each raw column to guide cleaning."""
    return profiling.profile_columns(read_raw_hits(spark, data_dir))


SESSION_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
        count(DISTINCT {name}) AS distinct_count, count(*) FILTER ({name} = {placeholder}) AS placeholder_count,
        min({name if numeric else "NULL"})::BIGINT AS min_value, max({name if numeric else "NULL"})::BIGINT AS max_value
    FROM session_hits"""
    for names, placeholder, numeric in [
        (NUMBER_COLUMNS, "0", True),
        (TEXT_COLUMNS, "'(not set)'", False),
    ]
    for name in names
)


def distinct_clean_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct countries and product names after cleaning, to find spellings that still need a rule."""
    return profiling.summarise_normalised_values(read_raw_hits(spark, data_dir))


DISTINCT_CLEAN_VALUES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {cleaned_expr} AS value, count(*) AS row_count,
        greatest(count(DISTINCT {name}), 1) AS raw_spellings
    FROM session_hits WHERE productPrice IS DISTINCT FROM 0 GROUP BY value"""
    for name, cleaned_expr in [("country", COUNTRY_SQL), ("v2ProductName", PRODUCT_SQL)]
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and product revenue affected by each cleaning rule."""
    return profiling.measure_rule_impact(read_raw_hits(spark, data_dir))


CLEANING_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, '{name}' AS column_name, count(*) AS rows_touched,
        coalesce(sum(productRevenue), 0)::DOUBLE AS product_revenue
    FROM session_hits WHERE {predicate} AND ('{rule}' = 'drop' OR productPrice IS DISTINCT FROM 0)"""
    for rule, name, predicate in [
        ("drop", "productPrice", "productPrice = 0"),
        *[("fill_zero", name, f"{name} IS NULL") for name in ZERO_FILL_COLUMNS],
        ("replace", "country", f"country <> {COUNTRY_SQL}"),
        ("replace", "v2ProductName", f"v2ProductName <> {PRODUCT_SQL}"),
    ]
)

"""Cleaning rules that turn the raw session export into the input table for all reports.

No step triggers a shuffle, and all steps support streaming DataFrames.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from webtally.functions.text import replace_values
from webtally.schemas import NUMBER_COLUMNS, PRODUCT, REQUIRED_COLUMNS, TEXT_COLUMNS

# Measures where null means no activity.
ZERO_FILL_COLUMNS = (
    "totalTransactionRevenue",
    "transactions",
    "timeOnSite",
    "pageviews",
    "sessionQualityDim",
    "productRefundAmount",
    "productQuantity",
    "itemQuantity",
    "itemRevenue",
    "productRevenue",
    "transactionRevenue",
)

# Maps exported country names to the shop's reporting countries.
COUNTRY_REPLACEMENTS = {
    "(not set)": "Unknown",
    "U.S. Virgin Islands": "United States",
    "Aruba": "United States",
    "Macedonia (FYROM)": "North Macedonia",
    "Bosnia & Herzegovina": "Bosnia and Herzegovina",
    "Curaçao": "Netherlands",
}

# Maps exported product names to the shop's reporting names.
PRODUCT_REPLACEMENTS = {
    "7&quot; Dog Frisbee": "7 Dog Frisbee",
    '7" Dog Frisbee': "7 Dog Frisbee",
}


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for zero-filled measures, defaults for null strings, and value replacements."""

    zero_filled: tuple[str, ...] = ZERO_FILL_COLUMNS
    text_defaults: Mapping[str, str | None] = field(default_factory=dict)
    spellings: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "country": COUNTRY_REPLACEMENTS,
            PRODUCT: PRODUCT_REPLACEMENTS,
        }
    )


DEFAULT_CLEANING_RULES = CleaningRules()


def clean_hits(
    hits: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Cast session columns to strings and doubles, then apply all cleaning rules."""
    return apply_rules(cast_numbers(cast_text(hits)), rules)


def apply_rules(
    hits: DataFrame, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Apply the cleaning rules without casting, so integer monetary amounts can still be summed exactly.

    Raises ValueError if the price, country or product name column is missing. All other columns are optional.
    """
    missing = sorted(set(REQUIRED_COLUMNS) - set(hits.columns))
    if missing:
        raise ValueError(
            f"The session table lacks required columns: {', '.join(missing)}"
        )
    filled = fill_text(
        fill_zeros(drop_zero_prices(hits), rules.zero_filled), rules.text_defaults
    )
    return normalise_spellings(filled, rules.spellings)


def cast_text(hits: DataFrame, columns: Iterable[str] = TEXT_COLUMNS) -> DataFrame:
    """Cast the given columns to string, skipping missing columns and preserving nulls."""
    dtypes = dict(hits.dtypes)
    return hits.withColumns(
        {
            c: col(c).cast("string")
            for c in columns
            if dtypes.get(c, "string") != "string"
        }
    )


def cast_numbers(hits: DataFrame, columns: Iterable[str] = NUMBER_COLUMNS) -> DataFrame:
    """Cast the given columns to double, skipping missing columns. NaN becomes null; malformed strings fail."""
    existing = set(hits.columns)
    return hits.withColumns(
        {
            c: expr(f"nanvl(CAST(`{c}` AS DOUBLE), NULL)")
            for c in columns
            if c in existing
        }
    )


def fill_zeros(
    hits: DataFrame, columns: Iterable[str] = ZERO_FILL_COLUMNS
) -> DataFrame:
    """Fill nulls with 0 in the given columns, skipping missing columns."""
    existing = set(hits.columns)
    return hits.fillna(0, [name for name in columns if name in existing])


def fill_text(
    hits: DataFrame, defaults: Mapping[str, str | None], token: str | None = None
) -> DataFrame:
    """Fill null strings with the column's default, falling back to `token`. A default of None preserves nulls."""
    fill_values = {
        name: defaults.get(name, token)
        for name, dtype in hits.dtypes
        if dtype == "string"
    }
    fill_values = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return hits.fillna(fill_values) if fill_values else hits


def passes_price_filter() -> Column:
    """Return a predicate that is true unless the product price is exactly 0."""
    return expr("productPrice IS NULL OR productPrice <> 0")


def drop_zero_prices(hits: DataFrame) -> DataFrame:
    """Drop rows priced at 0, keeping null and negative prices."""
    return hits.filter(passes_price_filter())


def normalise_spellings(
    hits: DataFrame,
    replacements: Mapping[str, Mapping[str, str]] = DEFAULT_CLEANING_RULES.spellings,
) -> DataFrame:
    """Replace exact-match values using each column's mapping."""
    return hits.withColumns(
        {
            name: replace_values(col(name), mapping)
            for name, mapping in replacements.items()
        }
    )


def filter_named_products(hits: DataFrame) -> DataFrame:
    """Return the rows with a non-null product name."""
    return hits.filter(col(PRODUCT).isNotNull())

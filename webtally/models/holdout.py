"""Deterministic train/test splitting."""

from pyspark.sql import DataFrame

from webtally.functions.text import md5_bucket


def train_test_split_by_key(
    df: DataFrame, key: str, num_buckets: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Return train and test sets, holding out one hash bucket so rows with the same key stay in the same set."""
    is_test = md5_bucket(key, num_buckets).eqNullSafe(0)
    return df.filter(~is_test), df.filter(is_test)

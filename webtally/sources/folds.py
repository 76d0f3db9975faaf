"""Common reducers that compute a merged table's current rows from its changes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.operators.groups import latest_per_group, lookup
from webtally.sources.tables import COMMIT_COLUMN

Reducer = Callable[[DataFrame], DataFrame]


def keep_latest_row(keys: Sequence[str], order_by: Sequence[str] = ()) -> Reducer:
    """Return an upsert reducer that keeps the latest row per key, ordered by `order_by` and then by commit."""
    return lambda changes: latest_per_group(changes, keys, [*order_by, COMMIT_COLUMN])


def keep_latest_version(keys: Sequence[str], order_by: Sequence[str] = ()) -> Reducer:
    """Return a reducer like `keep_latest_row` that keeps all rows of each key's latest version."""

    def reduce_changes(changes: DataFrame) -> DataFrame:
        version_columns = [*order_by, COMMIT_COLUMN]
        latest_versions = latest_per_group(
            changes.select(*keys, *version_columns), keys, version_columns
        )
        return lookup(changes, latest_versions, latest_versions.columns, "left_semi")

    return reduce_changes


def sum_by_key(keys: Sequence[str]) -> Reducer:
    """Return a reducer that maintains running totals by summing every value column per key."""

    def reduce_changes(changes: DataFrame) -> DataFrame:
        value_columns = [
            name for name in changes.columns if name not in (*keys, COMMIT_COLUMN)
        ]
        return changes.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in value_columns]
        )

    return reduce_changes

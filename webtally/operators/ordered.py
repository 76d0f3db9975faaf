"""Running aggregates over ordered groups of any size.

A standard window sends a whole group to one task. This module range-partitions rows into slices of roughly equal
size, evaluates windows within each slice, and carries per-group aggregates across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from webtally.operators.groups import lookup
from webtally.runtime import materialize

_SLICE, _CARRIED = "_slice", "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique within a group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        """Range-partition `df` into slices. Boundaries are sampled, so materialize the result to keep them stable."""
        partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self.sliced.drop(_SLICE)

    def sum_before(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the sum of `value` over the group's preceding rows, or 0 for its first row."""
        total = zeroifnull(output_col) + zeroifnull(_CARRIED)
        return self._scan(output_col, value, F.sum, F.sum(value), total)

    def count_before(
        self, output_col: str, condition: Column | None = None
    ) -> "OrderedGroups":
        """Add the count of the group's preceding rows, optionally limited to those matching `condition`."""
        return self.sum_before(
            output_col, lit(1) if condition is None else condition.cast("int")
        )

    def last_before(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the last non-null `value` among the group's preceding rows."""
        last_in_slice = max_by(value, when(value.isNotNull(), struct(*self.order)))
        last_non_null = partial(last, ignorenulls=True)
        return self._scan(
            output_col,
            value,
            last_non_null,
            last_in_slice,
            coalesce(output_col, _CARRIED),
        )

    def _scan(
        self,
        output_col: str,
        value: Column,
        window_fn: Callable,
        slice_agg: Column,
        merge_expr: Column,
    ) -> "OrderedGroups":
        slice_keys = [*self.keys, _SLICE]
        preceding_frame = (Window.unboundedPreceding, -1)
        row_window = (
            Window.partitionBy(*slice_keys)
            .orderBy(*self.order)
            .rowsBetween(*preceding_frame)
        )
        slice_window = (
            Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(*preceding_frame)
        )
        prefix_aggs = (
            self.sliced.groupBy(*slice_keys)
            .agg(slice_agg.alias(_CARRIED))
            .withColumn(_CARRIED, window_fn(_CARRIED).over(slice_window))
            .filter(col(_CARRIED).isNotNull())
        )
        # Only one group can continue from earlier slices, so the broadcast has at most one row per shuffle partition.
        joined = lookup(
            self.sliced.withColumn(output_col, window_fn(value).over(row_window)),
            broadcast(prefix_aggs),
            slice_keys,
        )
        return replace(
            self, sliced=joined.withColumn(output_col, merge_expr).drop(_CARRIED)
        )

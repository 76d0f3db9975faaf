"""Control where expensive expressions are evaluated in a query plan.

Spark doesn't push expressions through a generator's output, and codegen gives each generator its own method.
Both helpers rely on this by passing values through a single-row generator.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def optimization_barrier(column: Column) -> Column:
    """Wrap a column so predicate pushdown can't duplicate its evaluation. Use at most one per `select`."""
    return explode_outer(array(column))


def with_columns_batched(
    df: DataFrame, exprs: Sequence[str], batch_size: int = 8
) -> DataFrame:
    """Add aliased SQL expressions in batches, keeping each generated method small enough to JIT-compile."""
    for start in range(0, len(exprs), batch_size):
        df = df.selectExpr(
            "*",
            f"inline_outer(array(struct({', '.join(exprs[start : start + batch_size])})))",
        )
    return df

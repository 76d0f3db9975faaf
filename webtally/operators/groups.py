"""Skew-tolerant joins and per-group row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using null-safe equality.

    A null-safe join never shares its shuffle with an upstream or downstream aggregation, which allows
    adaptive query execution to split a skewed key across tasks. Spark broadcasts `lookup_df` only if it is small.
    """
    aliases = {key: f"_key_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def apply_bloom_filter(
    df: DataFrame,
    keys_df: DataFrame,
    key: str,
    num_words: int = 2**20,
    how: str = "left_semi",
) -> DataFrame:
    """Keep the rows whose `key` is in `keys_df`, plus some false positives, without shuffling `df`.

    The keys are broadcast as a Bloom filter of at most `num_words` 64-bit words. The false positive rate is
    about 5% at eight keys per word and rises gradually beyond that. `how="left_anti"` returns the complement.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64(`{key}`) >> {shift} & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def exclude_keys(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str], num_words: int = 2**20
) -> DataFrame:
    """Return the rows whose `keys` are not in `exclusions`, as an exact null-safe anti join.

    `df` is scanned twice so that only rows matched by `apply_bloom_filter` are shuffled and sorted for the join.
    The keys must have the same types in both tables.
    """
    keyed_df, keyed_exclusions = (
        table.withColumn("_keys", struct(*keys)) for table in (df, exclusions)
    )
    non_matches = apply_bloom_filter(
        keyed_df, keyed_exclusions, "_keys", num_words, "left_anti"
    ).drop("_keys")
    possible_matches = apply_bloom_filter(
        keyed_df, keyed_exclusions, "_keys", num_words
    ).drop("_keys")
    return non_matches.union(
        lookup(possible_matches, exclusions.select(*keys), keys, "left_anti")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit in each task before the shuffle, so no task receives a whole group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values in each group."""
    return top_n_per_group(
        df, keys, [desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def ranking_order(amount_col: str, name_col: str) -> list[Column]:
    """Return the sort order shared by all rankings: amount descending, then name ascending, with nulls last."""
    return [desc(amount_col), asc_nulls_last(name_col)]


def with_global_aggregates(df: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row, using a scalar subquery that runs once."""
    return df.withColumn("_overall", aggregates.select(struct("*")).scalar()).select(
        *df.columns, "_overall.*"
    )


def cast_to_double(df: DataFrame, *col_names: str) -> DataFrame:
    """Cast exact totals to double for output. Apply only after all comparisons and ranking."""
    return df.withColumns({name: col(name).cast("double") for name in col_names})

"""Tests for running aggregates, graph traversal and caller-supplied SQL."""

import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, last, zeroifnull

from tests.helpers import assert_rows_equal, create_df, rows
from webtally.operators.graphs import (
    connected_components,
    resolve_chains,
    compute_shortest_depths,
)
from webtally.operators.ordered import OrderedGroups
from webtally.operators.sql import UnknownTableError, run_sql

EDGES_SCHEMA = "source bigint, target bigint"


def test_running_aggregates_match_window_functions_when_groups_span_slices(
    spark, many_tasks
):
    rng = random.Random(1)
    records = [
        (rng.choice([None] * 6 + list("abc")), i, rng.choice([None] * 60 + [i]))
        for i in range(600)
    ]
    df = create_df(spark, "key string, at int, value bigint", records)
    groups = OrderedGroups.of(df, ["key"], ["at"])
    assert groups.sliced.filter("key IS NULL").select("_slice").distinct().count() > 3

    actual = (
        groups.count_before("rows")
        .sum_before("total", col("value"))
        .last_before("last", col("value"))
    )
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_columns = [
        count("*").over(window),
        zeroifnull(F.sum("value").over(window)),
        last("value", True).over(window),
    ]
    assert_rows_equal(actual.rows, df.select("*", *expected_columns))


@pytest.mark.parametrize("max_hops", [4, 5])
def test_chains_resolve_only_within_max_hops(spark, max_hops):
    edges_df = create_df(
        spark,
        EDGES_SCHEMA,
        [(i, i - 1) for i in range(1, 12)] + [(20, 20), (30, 31), (31, 30), (32, 30)],
    )
    unresolved = [
        (source, None, None) for source in [*range(max_hops + 1, 12), 20, 30, 31, 32]
    ]
    assert_rows_equal(
        resolve_chains(edges_df, max_hops),
        [(i, 0, i) for i in range(1, max_hops + 1)] + unresolved,
    )


def test_shortest_depths_handle_cycles(spark):
    edges_df = create_df(
        spark,
        EDGES_SCHEMA,
        [(i, i + 1) for i in range(12)] + [(0, 2), (12, 3), (5, 0), (50, 1)],
    )
    depths_df = compute_shortest_depths(
        create_df(spark, "node bigint", [(0,), (0,), (99,)]), edges_df
    )
    assert_rows_equal(
        depths_df,
        [(0, 0), (99, 0), (1, 1), *[(node, node - 1) for node in range(2, 13)]],
    )


def test_connected_components_handle_long_chains_and_stars(spark):
    chain, star = range(400), range(1000, 1300)
    edges = (
        [(node, node + 1) for node in chain[:-1]]
        + [(node, star[-1]) for node in star]
        + [(5000, 5001)]
    )
    components_df = (
        connected_components(create_df(spark, EDGES_SCHEMA, edges))
        .groupBy("component")
        .agg(collect_list("node"))
    )
    assert sorted(sorted(nodes) for _, nodes in rows(components_df)) == [
        list(chain),
        list(star),
        [5000, 5001],
    ]


@pytest.fixture
def tables(spark):
    return {
        "sales": create_df(spark, "shop int, amount int", [(1, 5), (1, 6), (2, 20)]),
        "shop names": create_df(
            spark, "shop int, name string", [(1, "{north}"), (2, "south")]
        ),
    }


def test_sql_reads_named_tables_and_preserves_row_order(spark, tables):
    statement = """
        WITH totals AS (SELECT shop, sum(amount) AS total FROM sales GROUP BY shop)
        SELECT n.name = '{north}', t.total FROM totals AS t JOIN `shop names` AS n USING (shop) ORDER BY total DESC;
    """
    assert rows(run_sql(spark, statement, tables)) == [(False, 20), (True, 11)]
    assert not spark.catalog.tableExists("sales")


@pytest.mark.parametrize(
    "name", ["nowhere", "left_over", "global_temp.shared", "saved"]
)
def test_sql_rejects_tables_not_supplied_by_caller(spark, tables, name):
    spark.range(1).createOrReplaceTempView("left_over")
    spark.range(1).createOrReplaceGlobalTempView("shared")
    spark.range(1).write.mode("ignore").saveAsTable("saved")
    with pytest.raises(UnknownTableError, match=name.rpartition(".")[2]):
        run_sql(
            spark, f"SELECT * FROM sales WHERE shop IN (SELECT id FROM {name})", tables
        )


@pytest.mark.parametrize(
    "ending",
    ["; -- done", " /* ; */ ;; /* it's\nover */\n-- really;\n", " -- no; semicolon"],
)
def test_sql_allows_trailing_comments(spark, tables, ending):
    assert rows(
        run_sql(spark, f"SELECT count(*), '; --' FROM sales{ending}", tables)
    ) == [(3, "; --")]


def test_sql_rejects_direct_file_queries(spark, tables, data_root):
    with pytest.raises(UnknownTableError):
        run_sql(
            spark,
            f"SELECT * FROM parquet.`{data_root}/sf0.001/sentences.parquet`",
            tables,
        )


def test_sql_rejects_commands(spark, tables):
    with pytest.raises(AnalysisException):
        run_sql(spark, "DROP TABLE sales", tables)

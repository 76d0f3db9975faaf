"""Query plan and data skew tests that check the jobs will scale to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.helpers import assert_rows_equal, get_final_plan, create_df, rows
from webtally.operators.catalog.frontier import get_planned_pages, build_site_plan
from webtally.operators.catalog.ledger import find_skipped_page_ranges, parse_ledgers
from webtally.operators.groups import (
    latest_per_group,
    apply_bloom_filter,
    lookup,
    exclude_keys,
)
from webtally.operators.ordered import OrderedGroups
from webtally.operators.sessions.cleaning import clean_hits
from webtally.operators.sessions.orders import find_frequent_product_pairs
from webtally.queries.index import discover_queries
from webtally.runtime import session_settings
from webtally.sources.exports import (
    read_archived_records,
    select_valid_rows,
    validate_records,
)
from webtally.sources.tables import read_table
from webtally.streaming.redelivery import deduplicate_by_key

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, data_root):
    return lambda name: get_final_plan(QUERIES[name](spark, f"{data_root}/sf0.001"))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key holds a third of the rows."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id"
    )


def largest_share(df, column):
    sizes = [size for _, size in rows(df.groupBy(column).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "name", ["top_country_channels", "long_stay_few_pages", "product_net_revenue"]
)
def test_report_queries_prune_columns_push_down_filters_and_avoid_python_udfs(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert "Or(IsNull(productPrice),Not(EqualTo(productPrice,0)))" in plan
    assert all(
        len(columns.split(",")) <= 5
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    )


@pytest.mark.parametrize(
    "name", ["top_country_channels", "long_stay_few_pages", "long_stay_by_channel"]
)
def test_baselines_reuse_exchange(plan_of, name):
    assert "ReusedExchange" in plan_of(name)


@pytest.mark.parametrize(
    "name",
    ["extract_listing_links", "classify_skipped_pages", "title_selector_coverage"],
)
def test_pages_are_scanned_once(plan_of, name):
    assert plan_of(name).split("== Initial Plan ==")[0].count("ArrowEvalPython") == 1


@pytest.fixture(scope="module")
def large_log(spark, data_root, tmp_path_factory):
    """Write the crawl tables, splitting the request log into enough files to use all cores."""
    folder = tmp_path_factory.mktemp("large_log")
    for name in (
        "crawl_plan",
        "saved_catalog",
        "catalog_progress",
        "skip_ledgers",
        "page_responses",
    ):
        num_files = (
            spark.sparkContext.defaultParallelism if name == "page_responses" else 1
        )
        read_table(spark, f"{data_root}/sf0.001", name).repartition(
            num_files
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "name",
    "build_catalog resume_catalog checkpoint_catalog_batches crawl_run_report upsert_catalog union_page_results"
    " extract_listing_links classify_skipped_pages merge_skip_ledger retry_skipped_pages repair_missing_titles"
    " crawl_link_depth".split(),
)
def test_crawl_queries_do_not_shuffle_page_bodies(spark, large_log, monkeypatch, name):
    def get_shuffled_columns(node):
        children = node.children()
        child_columns = [
            column
            for i in range(children.size())
            for column in get_shuffled_columns(children.apply(i))
        ]
        return child_columns + (
            list(node.schema().fieldNames()) if "Exchange" in node.nodeName() else []
        )

    def spy_writer_init(writer, df, original_init=DataFrameWriter.__init__):
        captured_dfs.append(df)
        original_init(writer, df)

    captured_dfs = []
    monkeypatch.setattr(DataFrameWriter, "__init__", spy_writer_init)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        captured_dfs.append(QUERIES[name](spark, large_log))
        plans = [df._jdf.queryExecution().executedPlan() for df in captured_dfs]
    udf_plans = [plan for plan in plans if "ArrowEvalPython" in plan.toString()]
    assert udf_plans and not any(
        "body" in get_shuffled_columns(plan) for plan in udf_plans
    )


@pytest.mark.parametrize(("words", "most"), [(1000, 1100), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most):
    filtered_df = apply_bloom_filter(
        spark.range(20_000), spark.range(1000), "id", words
    )
    assert (
        filtered_df.filter("id < 1000").count() == 1000 and filtered_df.count() <= most
    )


@pytest.mark.parametrize("words", [1000, 1])
def test_exclude_keys_is_exact_regardless_of_bloom_filter_saturation(spark, words):
    df = spark.range(2000).selectExpr(
        "nullif(id % 2, 0) AS a", "nullif(id DIV 2, 0) AS b", "id"
    )
    remaining_df = exclude_keys(
        df.union(df), df.filter("id % 4 < 2"), ["a", "b"], words
    )
    assert_rows_equal(remaining_df, rows(df.filter("id % 4 >= 2")) * 2)


def test_keyword_sketches_are_merged_in_two_stages(plan_of):
    plan = plan_of("approx_frequent_keywords").split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 2 and "partial_approx_top_k_combine" in plan


def test_filters_do_not_reparse_records(spark, data_root):
    validated_df = validate_records(
        read_archived_records(
            read_table(spark, f"{data_root}/sf0.001", "session_exports")
        )
    )
    filters = [
        line
        for line in get_final_plan(
            clean_hits(select_valid_rows(validated_df))
        ).splitlines()
        if " Filter " in line
    ]
    assert filters and not any(
        re.search("regexp|RLIKE|split", line) for line in filters
    )


def test_record_parsing_codegen_stays_below_jit_method_size_limit(
    spark, data_root, capsys
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        archive_df = read_table(spark, f"{data_root}/sf0.001", "session_exports")
        validate_records(read_archived_records(archive_df)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, many_tasks, skewed):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"])
    with session_settings(spark, settings):
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max(col("id") * col("count")))
        )


def test_latest_per_group_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(latest_per_group(skewed, ["key"], ["id"])),
    )


def test_ordered_groups_split_hot_key_into_balanced_slices(many_tasks, skewed):
    assert (
        largest_share(OrderedGroups.of(skewed, ["key"], ["id"]).sliced, "_slice") < 0.2
    )


def test_large_level_is_expanded_across_tasks(spark):
    pages_df = get_planned_pages(build_site_plan(spark, "s", [1_000_003]))
    num_cores = spark.sparkContext.defaultParallelism
    assert rows(pages_df.agg(count("*"), F.sum("page"))) == [
        (1_000_003, sum(range(1_000_004)))
    ]
    assert largest_share(
        pages_df.withColumn("task", spark_partition_id()), "task"
    ) < 2 / min(num_cores, 8)


def test_large_ledger_with_duplicate_level_key_is_fully_parsed(spark):
    content = f'{{"1": {list(range(300_000))}, "1": [7]}}'
    ranges_df = find_skipped_page_ranges(
        parse_ledgers(create_df(spark, "skip_ledgers", [("s", content)]))
    )
    assert rows(ranges_df) == [("s", 1, 0, 299_999, 300_000, 300_001)]


def test_large_quoted_cell_is_fully_parsed(spark):
    content = (
        'productPrice,country,v2ProductName\n1,Peru,"' + 'a,""\r\n' * 500_000 + '"\n'
    )
    records_df = read_archived_records(
        create_df(spark, "file_name string, content string", [("f", content)])
    )
    assert rows(
        select_valid_rows(validate_records(records_df)).select("v2ProductName")
    ) == [('a,"\r\n' * 500_000,)]


def test_streaming_deduplication_drops_duplicates_before_shuffle(skewed):
    plan = get_final_plan(deduplicate_by_key(skewed, "key"))
    assert plan.index("Exchange") < plan.index("MapInArrow")
    assert deduplicate_by_key(skewed, "key").count() == 60_001


def test_very_large_order_is_counted_without_generating_all_pairs(spark):
    large_order_df = spark.range(300_000).selectExpr(
        "'giant' AS transactionId", "string(id) AS v2ProductName"
    )
    single_item_df = spark.range(300_000).selectExpr("string(id)", "string(id)")
    small_order_df = spark.range(3).selectExpr("'small'", "string(id)")
    orders_df = (
        large_order_df.union(single_item_df)
        .union(small_order_df)
        .withColumn("eCommerceAction_type", lit("6"))
    )
    pairs_df = find_frequent_product_pairs(orders_df).drop("lift")
    assert_rows_equal(
        pairs_df, [("0", "1", 2, 3, 3), ("0", "2", 2, 3, 3), ("1", "2", 2, 3, 3)]
    )


def test_block_join_of_large_orders_emits_each_pair_once(spark):
    orders_df = spark.range(120).selectExpr(
        "string(id % 3) AS transactionId",
        "string(id DIV 3) AS v2ProductName",
        "'6' AS eCommerceAction_type",
    )
    assert rows(
        find_frequent_product_pairs(orders_df, block_size=4)
        .groupBy("orders_both")
        .count()
    ) == [(3, 40 * 39 // 2)]

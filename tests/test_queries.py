"""Tests comparing each built-in query with a SQL or brute-force reference on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force.crawl import Crawl
from tests.brute_force.exports import Exports
from tests.brute_force.paths import compute_removal_effects
from tests.helpers import (
    LARGE_SCALE_CONF,
    TABLE_SCHEMAS,
    create_arrow_table,
    assert_rows_equal,
    rows,
    run_duckdb,
    write_tables,
)
from webtally.queries.index import discover_queries, get_equivalent_sql
from webtally.queries.sessions.inputs import VISITS_SQL
from webtally.runtime import session_settings

QUERIES = discover_queries()
STATED_IN_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]
BRUTE_FORCE_REFERENCES = {
    name: cls
    for cls in (Crawl, Exports)
    for name in vars(cls)
    if not name.startswith("_")
}
CHECKED_IN_STAGES = [
    "channel_removal_effects",
    "stream_clean_exports",
    "session_report_from_exports",
]
APPROXIMATE_QUERIES = [
    "approx_distinct_visitors",
    "approx_engagement_quantiles",
    "approx_frequent_keywords",
    "predict_risk_level",
    "purchase_propensity",
    "recommend_products",
    "visitor_segments",
]


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def tables(request, spark, data_root, tmp_path_factory):
    if request.param == "awkward":
        with session_settings(spark, LARGE_SCALE_CONF):
            yield write_tables(
                tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
            )
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"))
    else:
        yield f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def result_of(request, spark, tables):
    """Yield a function that returns the named query's result as an Arrow table.

    Planning dominates the runtime of small queries, so the selected queries run concurrently.
    """

    def run_query(name):
        return QUERIES[name](spark, tables).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result_of" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(case.get("name") for case in cases)
        if name
    }
    yield lambda name: futures[name].result() if name in futures else run_query(name)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_equivalent_sql(result_of, tables, name):
    actual = result_of(name)
    expected = run_duckdb(tables, get_equivalent_sql(QUERIES[name]))
    assert actual.schema.names == expected.schema.names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("name", BRUTE_FORCE_REFERENCES)
def test_query_matches_brute_force(result_of, tables, name):
    assert_rows_equal(
        result_of(name), getattr(BRUTE_FORCE_REFERENCES[name](tables), name)()
    )


def test_removal_effects_match_brute_force(result_of, tables):
    visits = run_duckdb(
        tables,
        f"SELECT fullVisitorId, visitId, channelGrouping, revenue FROM {VISITS_SQL}",
    )
    assert_rows_equal(
        result_of("channel_removal_effects"), compute_removal_effects(rows(visits))
    )


@pytest.fixture
def delivered_as_hits(tables, tmp_path):
    """Return a data directory whose session_hits table contains the valid export records."""
    output_dir = write_tables(tmp_path)
    schema = (
        f"file_name string, {TABLE_SCHEMAS['session_hits'].replace('bigint', 'double')}"
    )
    pq.write_table(
        create_arrow_table(schema, Exports(tables).ingest_session_exports()),
        f"{output_dir}/session_hits.parquet",
    )
    return output_dir


def test_streamed_exports_match_cleaned_records(result_of, delivered_as_hits):
    expected = run_duckdb(
        delivered_as_hits, get_equivalent_sql(QUERIES["clean_sessions"])
    )
    assert_rows_equal(result_of("stream_clean_exports"), expected)


def test_session_report_from_exports_matches_union_of_component_queries(
    result_of, delivered_as_hits
):
    columns_by_query = {
        "stream_top_country_channels": "'channels', channelGrouping, total_revenue, country",
        "long_stay_few_pages": "'visitors', fullVisitorId, avg_time, NULL",
        "product_net_revenue": "'products', v2ProductName, net_revenue, refund_flag",
    }
    sql = " UNION ALL ".join(
        f"SELECT {columns} FROM ({get_equivalent_sql(QUERIES[name])})"
        for name, columns in columns_by_query.items()
    )
    assert_rows_equal(
        result_of("session_report_from_exports"), run_duckdb(delivered_as_hits, sql)
    )


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_return_no_rows_for_empty_tables(spark, tmp_path, name):
    assert rows(QUERIES[name](spark, write_tables(tmp_path))) == []


def test_all_queries_have_test_coverage():
    assert set(QUERIES) == {
        *STATED_IN_SQL,
        *BRUTE_FORCE_REFERENCES,
        *CHECKED_IN_STAGES,
        *APPROXIMATE_QUERIES,
        "revenue_regression",
    }

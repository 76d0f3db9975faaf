"""Tests for streaming results after each micro-batch, and for recovery from crashes before and after a write."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    Stop,
    assert_rows_equal,
    crash_on_write,
    get_final_plan,
    create_df,
    create_hits_df,
    rows,
)
from webtally.operators.catalog.request_log import (
    build_activity_spans,
    classify_requests,
)
from webtally.runtime import get_shared_root
from webtally.sources.files import Folder
from webtally.streaming.crawl import CrawlRuns, CurrentTitles, FetchHealth
from webtally.streaming.labels import LabelledSentences, UnansweredSentences
from webtally.streaming.sessions import (
    ChannelLeaderboard,
    CleanExports,
    LongStayVisitors,
    RefundFlags,
)


def at(minutes):
    return datetime(2024, 6, 1) + timedelta(minutes=minutes)


def session_rows(columns, *records):
    return lambda spark: [create_hits_df(spark, columns, records)]


def log_rows(*records):
    responses = [
        (request_id, "s", "u", at(minute), status, None, 10, body)
        for request_id, minute, status, body in records
    ]
    return lambda spark: [create_df(spark, "page_responses", responses)]


def label_rows(sentence_ids, calls=None):
    def create_input_dfs(spark):
        sentences_df = create_df(
            spark,
            "sentences",
            [(sentence_id, at(0), "a") for sentence_id in sentence_ids],
        )
        return (
            [sentences_df]
            if calls is None
            else [sentences_df, create_df(spark, "service_calls", calls)]
        )

    return create_input_dfs


REVENUE_COLUMNS = "country channelGrouping totalTransactionRevenue"
REFUND_COLUMNS = "v2ProductName productRevenue productRefundAmount"
ENGAGEMENT_COLUMNS = "fullVisitorId timeOnSite pageviews"

# For each job: (first batch, expected result after it, second batch, expected result after both).
SCENARIOS = {
    ChannelLeaderboard: (
        session_rows(REVENUE_COLUMNS, ("Peru", "a", 5), ("Chile", "b", 4)),
        [("a", "Peru", 1, 5.0)],
        session_rows(REVENUE_COLUMNS, ("Chile", "b", 2)),
        [("b", "Chile", 1, 6.0)],
    ),
    RefundFlags: (
        session_rows(REFUND_COLUMNS, ("recovers", 10, 2), ("worsens", 10, 1)),
        [("recovers", 10.0, 2.0, 8.0)],
        session_rows(REFUND_COLUMNS, ("recovers", 10, 0), ("worsens", 0, 1)),
        [("worsens", 10.0, 2.0, 8.0)],
    ),
    LongStayVisitors: (
        session_rows(ENGAGEMENT_COLUMNS, ("a", 30, 1), ("b", 10, 3)),
        [("a", 30.0, 1.0, None)],
        session_rows(ENGAGEMENT_COLUMNS, *[("c", 1, 20)] * 3),
        [("a", 30.0, 1.0, None), ("b", 10.0, 3.0, None)],
    ),
    CurrentTitles: (
        log_rows((2, 5, 200, "<h1 class=title>New")),
        [("u", 2, at(5), "New")],
        log_rows(
            (3, 0, 200, "<h1 class=title>Old"), (4, 9, 500, "<h1 class=title>Failed")
        ),
        [("u", 2, at(5), "New")],
    ),
    FetchHealth: (
        log_rows((1, 9, 200, "")),
        [("s", at(0), 1, 0, 0, 0, 0, 1, 10.0)],
        log_rows((1, 9, 200, ""), (2, 0, None, None)),
        [("s", at(0), 2, 1, 0, 0, 0, 1, 10.0)],
    ),
    CrawlRuns: (
        log_rows((1, 0, 200, ""), (2, 60, 500, "")),
        [("s", at(0), at(0), 0.0, 1, 1), ("s", at(60), at(60), 0.0, 1, 0)],
        log_rows((1, 0, 200, ""), (3, 30, 200, "")),
        [("s", at(0), at(60), 3600.0, 3, 2)],
    ),
    LabelledSentences: (
        label_rows([1, 1]),
        [(1, at(0), 1)],
        label_rows([1, 2]),
        [(1, at(0), 1), (2, at(0), 1)],
    ),
    UnansweredSentences: (
        label_rows([1], [(1, 2, at(0), 500), (2, 2, at(11), 200)]),
        [(1, at(0), 0)],
        label_rows([1, 2], [(1, 2, at(0), 500), (3, 1, at(10), 200)]),
        [(2, at(0), 1)],
    ),
}


def crash_after_writing(job):
    """Make the job fail after writing a batch, but before Spark commits the batch to the checkpoint."""
    original_write = job.write_batch

    def write_then_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise Stop

    job.write_batch = write_then_fail
    return job


@pytest.mark.parametrize("kind", SCENARIOS)
def test_job_updates_after_each_batch_and_recovers_from_crashes(
    spark, folder, monkeypatch, kind
):
    def feed_streams(create_input_dfs):
        for i, df in enumerate(create_input_dfs(spark)):
            df.write.mode("append").parquet(f"{folder}/input{i}")
            yield spark.readStream.schema(df.schema).parquet(f"{folder}/input{i}")

    first_batch, first_expected, second_batch, second_expected = SCENARIOS[kind]
    kind(spark, folder).catch_up(*feed_streams(first_batch))
    streams = list(feed_streams(second_batch))
    crash_on_write(monkeypatch, 1)
    with pytest.raises(StreamingQueryException, match="Stop"):
        kind(spark, folder).catch_up(*streams)
    assert_rows_equal(kind(spark, folder).read(), first_expected)

    with pytest.raises(StreamingQueryException, match="Stop"):
        crash_after_writing(kind(spark, folder)).catch_up(*streams)
    kind(spark, folder).catch_up(*streams)
    assert_rows_equal(kind(spark, folder).read(), second_expected)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("kind", "batches"),
    [(ChannelLeaderboard, 6), (CrawlRuns, 6), (LabelledSentences, 18)],
)
def test_batches_clean_up_temp_data_and_keep_live_commits_bounded(
    spark, folder, kind, batches
):
    job = kind(spark, folder)
    scratch_dir = Folder(spark, get_shared_root(spark))
    job.table.compact_after, initial_names = 3, scratch_dir.names()
    for batch_id in range(batches):
        job.write_batch(job.transform(*SCENARIOS[kind][0](spark)), batch_id)
    assert scratch_dir.names() == initial_names and job.table.has("batch-0")
    assert (
        len(list(Path(folder, "table/_markers").glob("[!.]*")))
        == len(job.table.live_commits())
        <= 3
    )


def test_batch_reads_only_recent_runs_for_its_sites(spark, folder):
    def create_requests_df(*records):
        responses = [
            (i, site, "u", at(minute), 200, None, 1, "")
            for i, (site, minute) in enumerate(records)
        ]
        return classify_requests(create_df(spark, "page_responses", responses))

    job = CrawlRuns(spark, folder)
    job.write_batch(create_requests_df(("s", 0), ("s", 14_390), ("other", 14_390)), 0)
    recent_runs_df = job.runs_near(
        build_activity_spans(create_requests_df(("s", 14_410)))
    )
    assert rows(recent_runs_df.select("site", "started_at")) == [("s", at(14_390))]
    assert "GreaterThanOrEqual(last_day" in get_final_plan(recent_runs_df)


def test_file_batch_does_not_list_input_directory(spark, folder, tmp_path):
    (tmp_path / "a b.csv").write_text(
        "productPrice,country,v2ProductName\n1,Peru,Mug\n"
    )
    job = CleanExports(spark, folder, str(tmp_path / "absent"))
    job.write_batch(
        create_df(spark, "uri string", [((tmp_path / "a b.csv").as_uri(),)]), 0
    )
    assert rows(job.read().select("file_name")) == [("a b.csv",)]


def test_running_stream_ingests_each_file_exactly_once(spark, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_input_file(name, content):
        (tmp_path / name).write_text(content)
        (tmp_path / name).rename(input_dir / name)

    # Synthetic input with one deliberately malformed record.
    content = "productPrice,country,v2ProductName\n1,Aruba,Mug\n0,Peru,Free\nbroken\n"
    add_input_file("first.csv", content)
    with pytest.raises(StreamingQueryException, match="Stop"):
        crash_after_writing(CleanExports(spark, folder, str(input_dir))).catch_up()
    job = CleanExports(spark, folder, str(input_dir))
    query = job.start(every="100 milliseconds")
    try:
        add_input_file("empty.csv", "")
        add_input_file("again.csv", content)
        query.processAllAvailable()
    finally:
        query.stop()
    loaded_df = job.read().select("file_name", "country", "pageviews")
    assert_rows_equal(
        loaded_df,
        [("first.csv", "United States", 0.0), ("again.csv", "United States", 0.0)],
    )
    assert sorted(rows(job.quarantine().select("file_name"))) == [
        ("again.csv",),
        ("empty.csv",),
        ("first.csv",),
    ]

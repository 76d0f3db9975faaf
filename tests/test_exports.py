"""Tests for CSV export ingestion. The files are synthetic, and some are intentionally malformed."""

import gzip
import random
import tracemalloc
from datetime import datetime
from itertools import chain, repeat

import pytest
from pyspark.sql.functions import col, input_file_name

from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force.exports import read_file
from tests.helpers import (
    Stop,
    assert_rows_equal,
    crash_on_write,
    get_final_plan,
    create_df,
    create_hits_df,
    rows,
    count_shuffled_rows,
)
from webtally.functions.csv_text import split_records
from webtally.plans.session_report import run_session_report
from webtally.plans.session_tables import VisitVersions
from webtally.runtime import session_settings
from webtally.sources.csv_files import stream_records
from webtally.sources.exports import (
    ExportStore,
    IncompleteLoadError,
    read_archived_records,
    summarise_file_validation,
    validate_records,
)
from webtally.sources.tables import Table

HEADER = "fullVisitorId,visitId,productPrice,country,v2ProductName\n"


@pytest.fixture
def inbox(tmp_path):
    path = tmp_path / "inbox"
    path.mkdir()
    return path


def test_rerun_loads_only_new_files(spark, inbox, folder, monkeypatch):
    for name in ("it's 100%+.csv", "b.csv", "c.csv"):
        (inbox / name).write_text(
            f'{HEADER}0012,1,5,Peru,"7"" Frisbee"\nshort\n1,x,5,Peru,Mug'
        )
    (inbox / "empty one.csv").write_text("")
    crash_on_write(monkeypatch, 2)
    with pytest.raises(Stop):
        ExportStore(spark, folder).load(str(inbox), files_per_load=2)
    (inbox / "refused.csv").write_text("country\nPeru\n")
    store = ExportStore(spark, folder)
    for _ in range(2):
        store.load(str(inbox), files_per_load=2)

    file_names = ["it's 100%+.csv", "b.csv", "c.csv"]
    loaded_df = store.rows().select("file_name", "fullVisitorId", "v2ProductName")
    assert_rows_equal(loaded_df, [(name, "0012", '7" Frisbee') for name in file_names])
    invalid_records = [
        (name, *error)
        for name in file_names
        for error in [("bad_width", "short"), ("bad_number", "1,x,5,Peru,Mug")]
    ]
    rejected_files = [
        ("empty one.csv", "missing_columns", None),
        ("refused.csv", "missing_columns", "country"),
    ]
    assert_rows_equal(store.quarantine(), invalid_records + rejected_files)


def test_files_split_across_tasks_match_reference_parser(
    spark, many_tasks, inbox, folder
):
    files = {
        f"{i}.csv": content
        for i, (_, _, content) in enumerate(
            generate_edge_case_tables()["session_exports"][:8]
        )
    }
    for name, content in files.items():
        (inbox / name).write_bytes(content.encode())
    store = ExportStore(spark, folder)
    store.load(str(inbox), block_bytes=700)

    parsed = {name: read_file(content) for name, content in files.items()}
    assert_rows_equal(
        store.rows(),
        [
            (name, *row.values())
            for name, (_, valid, _) in parsed.items()
            for row in valid or []
        ],
    )
    assert_rows_equal(
        store.quarantine(),
        [(name, *error) for name, (_, _, errors) in parsed.items() for error in errors],
    )


def test_stream_records_matches_split_records_for_any_block_size(spark):
    rng = random.Random(1)
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "\r", "a", "bcd"]
    texts = [("".join(rng.choices(tokens, k=rng.randrange(25))),) for _ in range(5000)]
    for text, expected in rows(
        create_df(spark, "text string", texts).select(
            "text", split_records(col("text"))
        )
    ):
        for block_size in (1, 2, 5, 100):
            blocks = [
                text[offset : offset + block_size]
                for offset in range(0, len(text), block_size)
            ]
            assert (
                list(chain.from_iterable(stream_records(blocks.__iter__))) == expected
            )


def test_unclosed_quote_does_not_buffer_entire_file():
    def generate_blocks():
        return chain(['"open\n'], repeat(f"{'x' * 99}\n" * 1000, 300))

    tracemalloc.start()
    record_count = sum(map(len, stream_records(generate_blocks)))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert record_count == 300_001 and peak_bytes < 2_000_000


@pytest.mark.parametrize("records", [36, 36_000])
def test_load_matches_validation_regardless_of_file_size(
    spark, many_tasks, inbox, folder, records
):
    product_names = ['7" Dog Frisbee', *["Mug", '"two\nlines"'] * (records // 2)]
    content = f'"an odd\nname",{HEADER}' + "".join(
        f"{'x' * 1000},v,1,5,Peru,{name}\n" for name in product_names
    )
    (inbox / "file.csv").write_text(content)
    store = ExportStore(spark, folder)
    store.load(str(inbox))
    expected = [
        ('7" Dog Frisbee', 1),
        ("Mug", records // 2),
        ("two\nlines", records // 2),
    ]
    assert_rows_equal(store.rows().groupBy("v2ProductName").count(), expected)
    summary_df = summarise_file_validation(
        read_archived_records(
            create_df(spark, "file_name string, content string", [("f", content)])
        )
    )
    assert (
        rows(summary_df.select("good_records")) == [(records + 1,)]
        and store.quarantine().isEmpty()
    )


def test_incomplete_load_is_not_committed(spark, inbox, folder):
    (inbox / "day.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}v,1,5,Peru,Mug\nv,2,5,Peru,Cap\n".encode())
    )
    with pytest.raises(IncompleteLoadError, match="day.csv.gz"):
        ExportStore(
            spark, folder, prepare=lambda df: df.filter("NOT visitId <=> 2")
        ).load(str(inbox))
    store = ExportStore(spark, folder)
    store.load(str(inbox))
    assert_rows_equal(store.rows().select("v2ProductName"), [("Mug",), ("Cap",)])


def test_stored_visitors_preserve_sort_order_across_files(
    spark, many_tasks, inbox, folder
):
    records = "".join(
        f"v{time},{time},{1000 - time},1,Peru,Mug\n" for time in range(1, 1000)
    )
    (inbox / "day.csv").write_text(
        f"fullVisitorId,timeOnSite,pageviews,productPrice,country,v2ProductName\n{records}"
    )
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "25"}):
        report = run_session_report(spark, str(inbox), folder)
    assert [time for _, time, _, _ in rows(report.visitors.read())] == list(
        range(999, 500, -1)
    )


def test_merge_rewrites_only_affected_buckets_and_read_avoids_shuffle(spark, folder):
    table = VisitVersions(spark, folder, ids_per_bucket=10, buckets=3)
    table.start_from(
        create_hits_df(
            spark,
            "fullVisitorId visitId v2ProductName",
            [("v", 1, "old"), ("v", 15, "old")],
        )
    )
    for day in range(1, 5):
        archive_df = create_df(
            spark,
            "session_exports",
            [("a.csv", datetime(2024, 1, day), f"{HEADER}v,15,,,day {day}")],
        )
        table.merge(validate_records(read_archived_records(archive_df)))
        actual_df = table.read().select(
            "v2ProductName", input_file_name().contains("_commit=000000000")
        )
        assert_rows_equal(actual_df, [("old", day < 3), (f"day {day}", False)])
    assert "Exchange" not in get_final_plan(table.read())


def test_unchanged_visits_are_not_shuffled_or_sorted_by_bucket(
    spark, many_tasks, folder, monkeypatch
):
    def get_max_concurrent_writers():
        return int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))

    def spy_append(table, df, *args, original_append=Table.append):
        if table.layout.partition_by:
            writes.append(
                (
                    count_shuffled_rows(df, "v2ProductName"),
                    get_max_concurrent_writers() > 1,
                )
            )
        original_append(table, df, *args)

    writes = []
    monkeypatch.setattr(Table, "append", spy_append)
    table = VisitVersions(spark, folder)
    table.start_from(
        create_hits_df(
            spark,
            "fullVisitorId visitId v2ProductName",
            [("v", i, "old") for i in range(1000)],
        )
    )
    archive_df = create_df(
        spark,
        "session_exports",
        [("a.csv", datetime(2024, 1, 1), f"{HEADER}v,7,,,new")],
    )
    table.merge(validate_records(read_archived_records(archive_df)))
    assert writes == [(0, True), (2, True)] and get_max_concurrent_writers() == 0


def test_merge_preserves_null_keys_and_duplicates_when_buckets_exceed_writer_limit(
    spark, many_tasks, folder
):
    unchanged_visits = [
        (None, 1),
        ("v", None),
        (None, None),
        ("", 1),
        *[("w", i) for i in range(40)],
    ] * 2
    table = VisitVersions(spark, folder, ids_per_bucket=1)
    table.start_from(
        create_hits_df(
            spark,
            "fullVisitorId visitId",
            unchanged_visits + [("v", i) for i in range(40)],
        ).coalesce(1)
    )
    records = "".join(
        f"v,{visit_id},,,new\n" for visit_id in ["-0.0", *range(1, 40)] * 2
    )
    for name, content in [("a.csv", HEADER + records), ("empty.csv", HEADER)]:
        archive_df = create_df(
            spark, "session_exports", [(name, datetime(2024, 1, 1), content)]
        )
        table.merge(validate_records(read_archived_records(archive_df)))
    expected = [(None, *visit) for visit in unchanged_visits] + [
        ("a.csv", "v", i) for i in range(40)
    ] * 2
    assert_rows_equal(
        table.read().selectExpr("file_name", "fullVisitorId", "int(visitId)"), expected
    )


def test_large_file_threshold_does_not_change_archived_records(spark):
    archive_df = create_df(
        spark, "session_exports", generate_edge_case_tables()["session_exports"]
    )
    assert_rows_equal(
        read_archived_records(archive_df, share_above_bytes=100),
        read_archived_records(archive_df),
    )


@pytest.mark.parametrize("block_bytes", [1, 10_000])
def test_unbalanced_quotes_do_not_affect_other_records(
    spark, inbox, folder, block_bytes
):
    product_names = ['7" Frisbee', "Mug", '"Cap', "Pen", '12" Tray', "Bag"]
    content = (
        "\N{BYTE ORDER MARK}"
        + HEADER
        + "".join(f"v,1,5,Peru,{name}\r\n" for name in product_names)
    )
    (inbox / "stray.csv").write_bytes(content.encode())
    store = ExportStore(spark, folder)
    store.load(str(inbox), block_bytes=block_bytes)
    assert_rows_equal(
        store.rows().select("fullVisitorId", "v2ProductName"),
        [("v", name) for name in product_names],
    )


@pytest.mark.parametrize("failing_write", [1, 2, 4])
def test_session_report_rerun_after_crash_matches_clean_run(
    spark, inbox, folder, monkeypatch, failing_write
):
    (inbox / "day.csv").write_text(
        "country,channelGrouping,totalTransactionRevenue,fullVisitorId,timeOnSite,pageviews,"
        "v2ProductName,productRevenue,productPrice\n"
        "Aruba,Direct,1234.5,01,30,1,Mug,7,1\nAruba,Social,2000,02,10,3,Cap,9,\nPeru,Social,9999,03,1,1,Pen,99,0\n"
    )
    crash_on_write(monkeypatch, failing_write)
    with pytest.raises(Stop):
        run_session_report(spark, str(inbox), folder)
    report = run_session_report(spark, str(inbox), folder)

    assert report.sessions.read().count() == 2
    channels_df = report.channels.read().select(
        "channelGrouping", "country", "total_revenue"
    )
    assert rows(channels_df) == [
        ("Social", "United States", "2,000"),
        ("Direct", "United States", "1,234"),
    ]
    assert rows(report.visitors.read()) == [("01", 30.0, 1.0, None)]
    assert rows(report.products.read()) == [
        ("Cap", 9.0, 0.0, 0.0, 9.0, "OK"),
        ("Mug", 7.0, 0.0, 0.0, 7.0, "OK"),
    ]


def test_visit_upserts_are_idempotent_and_order_independent(spark, folder, monkeypatch):
    def create_export_df(file_name, day, records):
        archive_df = create_df(
            spark,
            "session_exports",
            [(file_name, datetime(2024, 1, day), HEADER + records)],
        )
        return validate_records(read_archived_records(archive_df))

    older_df = create_export_df("z.csv", 1, "v,1,,,early\nv,2,,,early\n,2,,,no visitor")
    newer_df = create_export_df("a.csv", 2, "v,1.0,,,late\nv,1,,,late")
    table = VisitVersions(spark, folder)
    table.start_from(
        create_hits_df(
            spark,
            "fullVisitorId visitId v2ProductName",
            [("v", 1, "old"), ("v", None, "kept")],
        )
    )
    table.merge(newer_df)
    crash_on_write(monkeypatch, 2)
    with pytest.raises(Stop):
        table.merge(older_df)
    table = VisitVersions(spark, folder)
    table.merge(older_df)
    table.merge(newer_df)

    merged_df = table.read().select("file_name", "visitId", "v2ProductName")
    assert_rows_equal(
        merged_df,
        [("a.csv", 1.0, "late")] * 2 + [("z.csv", 2.0, "early"), (None, None, "kept")],
    )
    assert rows(table.without_visit.read().select("v2ProductName")) == [("no visitor",)]

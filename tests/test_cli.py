"""End-to-end tests for the CLI commands, from argument parsing to saved results."""

import shutil
from datetime import datetime

import pytest

from tests.helpers import assert_rows_equal, rows, write_tables
from webtally.cli import main
from webtally.queries.catalog.crawl import classify_skipped_pages
from webtally.sources.crawl_store import CrawlStore


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        main([*map(str, args), "--save", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


def test_query_prints_result(run, small, capsys):
    assert run("query", "top_country_channels", small).count() == 5
    assert "total_revenue" in capsys.readouterr().out


def test_sql_reads_named_tables(run, small):
    result_df = run(
        "sql",
        "SELECT max(level) AS top FROM plan",
        "--table",
        "plan",
        f"{small}/crawl_plan.parquet",
    )
    assert rows(result_df) == [(5,)]


def test_label_accepts_sentences_as_arguments(run, folder):
    assert_rows_equal(
        run("label", folder, "--text", "a", "abc"), [(1, "a", 1), (2, "abc", 2)]
    )


def test_session_report_and_watch_exports_process_csv_files(
    run, tmp_path, tmp_path_factory
):
    (tmp_path / "day.csv").write_text(
        "productPrice,country,v2ProductName\n1,Peru,Mug\nshort\n"
    )
    report_df = run("session-report", tmp_path, tmp_path_factory.mktemp("report"))
    assert_rows_equal(
        report_df, [("channels", None, 0.0, "Peru"), ("products", "Mug", 0.0, "OK")]
    )
    assert rows(run("watch-exports", tmp_path, tmp_path_factory.mktemp("watch"))) == [
        ("day.csv", "bad_width", "short")
    ]


def test_retry_processes_pages_skipped_by_crawl(spark, run, small, folder):
    input_args = [
        "--plan",
        f"{small}/crawl_plan.parquet",
        "--responses",
        f"{small}/page_responses.parquet",
    ]
    skipped_pages = rows(classify_skipped_pages(spark, small))
    assert rows(run("crawl", folder, *input_args).groupBy().sum("skipped_pages")) == [
        (len(skipped_pages),)
    ]
    assert_rows_equal(
        run("retry", folder, *input_args).select("site", "level", "page", "outcome"),
        skipped_pages,
    )


def test_site_option_requires_page_counts(run, folder):
    with pytest.raises(SystemExit):
        run("crawl", folder, "--site", "https://site.example", "--responses", "log")


def test_imported_files_can_be_repaired_and_refreshed(spark, run, tmp_path, folder):
    # Output files from a previous crawl of a mock site.
    (tmp_path / "level1.csv").write_bytes(
        b'title,link\r\nN/A,s/1\r\n"Say ""hi"", twice",s/2\r\n,s/3\r\n'
    )
    (tmp_path / "ledger.json").write_text(
        '{\n  "1": [],\n  "2": [\n    7,\n    3\n  ]\n}'
    )
    file_args = [
        "--level",
        1,
        tmp_path / "level1.csv",
        "--ledger",
        tmp_path / "ledger.json",
    ]
    assert rows(run("import-crawl", folder, "s", *file_args).drop("na_percentage")) == [
        ("s", 1, 3, 1, 1, "33.33%")
    ]
    assert rows(CrawlStore(spark, folder).ledger_levels()) == [
        ("s", 1, []),
        ("s", 2, [3, 7]),
    ]
    with pytest.raises(FileExistsError):
        run("import-crawl", folder, "s", *file_args)

    response = (
        1,
        "s",
        "s/1",
        datetime(2024, 6, 1),
        200,
        None,
        1,
        "<h1 class=title>Found",
    )
    log_path = (
        f"{write_tables(tmp_path, page_responses=[response])}/page_responses.parquet"
    )
    assert rows(run("repair", folder, log_path)) == [("s", 1, "s/1", "Found", True)]
    refreshed_df = run(
        "refresh", folder, "--site", "s", "--pages", 1, "--responses", log_path
    ).select("title", "change")
    assert_rows_equal(
        refreshed_df,
        [(title, "not_seen") for title in ("Found", 'Say "hi", twice', "")],
    )


def test_crawl_resumed_from_complete_log_can_be_exported_and_imported(
    run, tmp_path, folder
):
    response = (
        1,
        "s",
        "s/encyclopedia?type=ips&risk=1&page=1",
        datetime(2024, 6, 1),
        503,
        None,
        1,
        "",
    )
    log_path = (
        f"{write_tables(tmp_path, page_responses=[response])}/page_responses.parquet"
    )
    run(
        "crawl", folder, "--site", "s", "--pages", 1, "--live", "--resume-log", log_path
    )
    assert rows(run("export-folder", folder, tmp_path / "files")) == [
        ("s", 1, "no_output", 0, 0, [1])
    ]
    run("import-folder", tmp_path / "copy", tmp_path / "files")
    assert rows(run("export-folder", tmp_path / "copy", tmp_path / "again")) == [
        ("s", 1, "no_output", 0, 0, [1])
    ]


def test_label_list_records_failures_for_invalid_service_url(run, folder):
    result_df = run("label-list", folder, "file:///service", "--text", "a", "a")
    assert_rows_equal(
        result_df.select("sentence_id", "label", "sent"),
        [(1, None, True), (2, None, False)],
    )


def test_backfill_labels_sentences_without_service_calls(run, tmp_path, folder):
    tables_dir = write_tables(tmp_path, sentences=[(1, datetime(2024, 6, 1), "a")])
    input_paths = [
        f"{tables_dir}/{name}.parquet" for name in ("sentences", "service_calls")
    ]
    assert rows(run("backfill", folder, *input_paths)) == [(1, 0, None, 1)]


def test_stream_processes_all_available_files(
    spark, run, small, tmp_path, tmp_path_factory
):
    shutil.copy(f"{small}/sentences.parquet", tmp_path)
    labelled_df = run(
        "stream", "labelled-sentences", tmp_path_factory.mktemp("labels"), tmp_path
    )
    assert labelled_df.count() == spark.read.parquet(str(tmp_path)).distinct().count()

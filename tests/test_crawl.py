"""Tests for persisted crawl state across interruptions, reruns, retries and repairs, using a mock site."""

import csv
import json
import random
from datetime import datetime
from pathlib import Path

import pytest

from tests.helpers import assert_rows_equal, create_df, rows
from webtally.plans.crawl import store_latest_pages
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.tables import Table

SITE = "https://site.example"


def make_listing_url(level, page):
    return f"{SITE}/encyclopedia?type=ips&risk={level}&page={page}"


def listing(*paths):
    return "".join(f"""<tr onclick="go('/{path}')">""" for path in paths)


MOCK_PAGES = {
    make_listing_url(1, 1): listing("z", "gone", "z"),
    make_listing_url(1, 3): listing("a", "z"),
    f"{SITE}/z": "<h1 class=title>Zed</h1>",
    f"{SITE}/a": "<p id=main-title></p>",
}
CATALOG = [
    (SITE, 1, f"{SITE}/z", "Zed"),
    (SITE, 1, f"{SITE}/gone", "N/A"),
    (SITE, 1, f"{SITE}/a", ""),
]
ENTRIES_SCHEMA = "site string, level int, link string, title string"


def create_response_log(spark, pages_by_url):
    responses = [
        (i, SITE, url, datetime(2024, 6, 1), 200, None, 1, body)
        for i, (url, body) in enumerate(pages_by_url.items())
    ]
    return create_df(spark, "page_responses", responses)


def list_current_files(table, pattern):
    return sorted(
        file
        for commit in table.live_commits()
        for file in Path(table.folder(commit)).glob(pattern)
    )


def test_catalog_round_trips_arbitrary_titles(spark, folder):
    rng = random.Random(3)
    tokens = [
        *" \t\r\n\",\\#'aé\0\x1a",
        "\r\n",
        "\U0001f600",
        "\N{BYTE ORDER MARK}",
        "N/A",
        "null",
        "title",
    ]
    titles = ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3000)] + [
        "long " * 100_000
    ]
    entries = [(title, 1, str(i), title) for i, title in enumerate(titles)]
    store = CrawlStore(spark, folder)
    store.import_catalog(create_df(spark, ENTRIES_SCHEMA, entries))
    assert_rows_equal(store.entries(), entries)


def test_store_latest_pages_excludes_blocked_and_null_pages(spark, folder):
    store_latest_pages(
        create_response_log(
            spark, {"ok": "", "blocked": "Access Denied", "none": None}
        ),
        folder,
    )
    assert rows(Table(spark, folder).read()) == [("ok", "")]

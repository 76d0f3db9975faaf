"""Tests for live fetching and remote scoring. Transports and services are mocked, so no connections are opened."""

import io
import json
import time
from http.client import HTTPResponse
from types import SimpleNamespace

import pytest

from tests.helpers import assert_rows_equal, rows
from webtally.plans.labelling import run_backfill, run_labelling
from webtally.sources.tables import read_table

NO_DELAY = (0, 0)
REQUESTS_SCHEMA = "site string, url string"


@pytest.fixture
def journal(tmp_path):
    """Return a function that logs a value from any worker process, or returns all logged values if given none."""
    path = tmp_path / "journal"
    path.touch()

    def log_or_read(value=None):
        if value is None:
            return [json.loads(line) for line in path.read_text().splitlines()]
        with path.open("a") as file:
            file.write(json.dumps(value) + "\n")

    return log_or_read


class EchoConnection:
    """Fake HTTP connection that returns a redirect, sets a dummy cookie and echoes the request in the body."""

    sock = None

    def __init__(self, *target):
        self.target, self.uses = target, 0

    def request(self, method, path, headers):
        self.uses += 1
        self.echo = f"é {method} {path} {self.target} use {self.uses} {sorted(headers.values())}"

    def getresponse(self):
        charset, encoding = (
            ("no-such-charset", "utf-8")
            if "/odd" in self.echo
            else ("latin-1", "latin-1")
        )
        raw_headers = f"HTTP/1.1 302\nContent-Type: text/html; charset={charset}\nLocation: /next\nSet-Cookie: seen=1\n\n"
        response = HTTPResponse(
            SimpleNamespace(
                makefile=lambda mode: io.BytesIO(
                    (raw_headers + self.echo).encode(encoding)
                )
            )
        )
        response.begin()
        return response

    def close(self):
        self.uses = 0


def test_labels_sentence_list_without_service(spark, folder):
    labelled_df = run_labelling(spark, ["", "a", "abc", None], folder)
    assert_rows_equal(
        labelled_df, [(1, "", 2), (2, "a", 1), (3, "abc", 2), (4, None, None)]
    )


def test_backfill_is_idempotent(spark, folder, data_root):
    sentences_df, calls_df = (
        read_table(spark, f"{data_root}/sf0.001", name)
        for name in ("sentences", "service_calls")
    )
    first_run_rows = rows(run_backfill(sentences_df, calls_df, folder))
    assert first_run_rows
    assert_rows_equal(run_backfill(sentences_df, calls_df, folder), first_run_rows)

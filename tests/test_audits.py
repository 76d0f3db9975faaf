"""Tests for resent export detection and hourly service load, using hand-computed expected results."""

from datetime import datetime, timedelta

from tests.helpers import assert_rows_equal, create_df, write_tables
from webtally.operators.service_load import compute_hourly_load
from webtally.queries.sessions.exports import find_resent_exports

NOON = datetime(2024, 6, 1, 12)
HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def test_detects_resent_records_by_value_regardless_of_formatting(spark, tmp_path):
    header = "productPrice,country,v2ProductName,totalTransactionRevenue\n"
    reordered_header = "country,v2ProductName,productPrice,totalTransactionRevenue\r\n"
    exports = [
        ("z.csv", NOON, f"{header}1,Peru,,5\n1,Peru,,5\n0,Peru,Mug,7\n"),
        (
            "a.csv",
            NOON + HOUR,
            f'{reordered_header}"Peru",NA,1.0,5e0\r\nPeru,null,1,5\r\nPeru,Mug,-0.0,7\r\nChad,Cap,,2\r\n',
        ),
        ("b.csv", NOON + HOUR, f"{header},Chad,Cap,2\n1,,Peru,5\n1,peru,,5\n"),
    ]
    resent = find_resent_exports(spark, write_tables(tmp_path, session_exports=exports))
    assert_rows_equal(
        resent, [("a.csv", 4, 3, 10.0, "z.csv"), ("b.csv", 3, 1, 2.0, "a.csv")]
    )


def test_in_flight_intervals_span_hours_and_exclude_end_time(spark, many_tasks):
    spans = [
        (NOON, 200, 1000),
        (NOON + SECOND, 500, 1000),
        (NOON + SECOND, None, None),
        (NOON + HOUR + SECOND, 200, 7_200_000),
        (NOON + HOUR + SECOND, 200, 7_199_000),
        (NOON + 3 * HOUR + SECOND, 200, -5),
        (NOON + 4 * HOUR, 200, 0),
    ]
    calls = [
        (call_id, 1, start, status, None, elapsed_ms)
        for call_id, (start, status, elapsed_ms) in enumerate(spans)
    ]
    expected = {0: (3, 2, 1, 1), 1: (2, 0, 2, 2), 3: (1, 0, 0, 1), 4: (1, 0, 0, 0)}
    hourly_load = compute_hourly_load(create_df(spark, "service_calls", calls * 2))
    assert_rows_equal(
        hourly_load,
        [(NOON + hours * HOUR, *metrics) for hours, metrics in expected.items()],
    )

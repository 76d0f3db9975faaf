"""Tests for the session cleaning rules and reports, using hand-computed cases."""

import random
from datetime import date

import pytest
from pyspark.errors import NumberFormatException

from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import paths
from tests.helpers import (
    Stop,
    assert_rows_equal,
    crash_on_write,
    create_df,
    create_hits_df,
    rows,
    count_shuffled_rows,
)
from webtally.operators.sessions import (
    attribution,
    engagement,
    products,
    revenue,
    visits,
)
from webtally.operators.sessions.cleaning import (
    CleaningRules,
    apply_rules,
    cast_text,
    clean_hits,
    fill_text,
)
from webtally.plans.session_tables import (
    DailyRevenue,
    ProductTotals,
    store_clean_sessions,
)

MINIMAL_SCHEMA = "productPrice string, country string, v2ProductName string"


def test_cleaning_drops_only_zero_prices_and_needs_only_three_columns(spark):
    df = create_df(
        spark,
        MINIMAL_SCHEMA,
        [(price, "Aruba", None) for price in ("0", "-0.0", None, "NaN", "-1", "5")],
    )
    assert rows(clean_hits(df)) == [
        (price, "United States", None) for price in (None, None, -1.0, 5.0)
    ]


@pytest.mark.parametrize("name", ["productPrice", "country", "v2ProductName"])
def test_cleaning_raises_on_missing_required_column(spark, name):
    with pytest.raises(ValueError, match=name):
        clean_hits(create_df(spark, MINIMAL_SCHEMA, []).drop(name))


def test_cleaning_raises_on_malformed_number(spark):
    with pytest.raises(NumberFormatException):
        clean_hits(create_df(spark, MINIMAL_SCHEMA, [("cheap", "", "")])).collect()


def test_numbers_in_text_columns_are_cast_to_string(spark):
    df = create_df(
        spark,
        "date int, fullVisitorId bigint, visitId int",
        [(20240101, 12, 1), (None, None, None)],
    )
    assert rows(cast_text(df)) == [("20240101", "12", 1), (None, None, None)]


def test_cleaning_rules_can_be_overridden(spark):
    df = create_df(spark, MINIMAL_SCHEMA, [("1", "Aruba", "x"), ("1", "Holland", None)])
    rules = CleaningRules(
        text_defaults={"v2ProductName": "nan"},
        spellings={"country": {"Holland": "Netherlands"}},
    )
    assert rows(clean_hits(df, rules)) == [
        (1.0, "Aruba", "x"),
        (1.0, "Netherlands", "nan"),
    ]


def test_store_clean_sessions_is_idempotent(spark, folder):
    cleaned_df = store_clean_sessions(
        create_df(spark, "session_hits", generate_edge_case_tables()["session_hits"]),
        folder,
    )
    assert_rows_equal(store_clean_sessions(cleaned_df, folder), cleaned_df)


def test_text_defaults_override_token_and_ignore_missing_columns(spark):
    df = create_df(
        spark,
        "a string, b string, c string, n int",
        [(None, None, None, None), ("", " ", "x", 1)],
    )
    filled_df = fill_text(df, {"a": "default", "b": None, "absent": "x"}, token="nan")
    assert rows(filled_df) == [("default", None, "nan", None), ("", " ", "x", 1)]
    assert rows(fill_text(df, {})) == rows(df)


def top_channels(spark, records):
    hits_df = create_hits_df(
        spark, "country channelGrouping totalTransactionRevenue", records
    )
    return rows(revenue.build_top_channels_report(apply_rules(hits_df)))


def test_channels_are_sorted_by_numeric_revenue_then_name(spark):
    chile_records = [
        ("Chile", channel, amount)
        for channel, amount in zip([None, *"edcba"], [0, 0, 0, None, 900, 1100])
    ]
    actual = top_channels(
        spark, [*chile_records, ("Peru", "a", 2000), (None, "a", 2000)]
    )
    assert actual == [
        (channel, "Chile", amount)
        for channel, amount in zip("abcde", ["1,100", "900", "0", "0", "0"])
    ]


def test_top_channels_is_empty_when_top_country_is_null(spark):
    assert top_channels(spark, [(None, "a", 2), ("Peru", "a", 1)]) == []


def test_revenue_keeps_precision_beyond_64_bits(spark):
    assert top_channels(spark, [("Peru", "a", 2**62 + 1)] * 5) == [
        ("a", "Peru", f"{5 * (2**62 + 1):,}")
    ]


def test_missing_engagement_is_imputed_with_mean(spark):
    hits_df = apply_rules(
        create_hits_df(
            spark, "timeOnSite pageviews", [(None, 0), (0, 0), (10, None), (30, 0)]
        )
    )
    imputed_df = engagement.impute_means(hits_df).select("timeOnSite", "pageviews")
    assert rows(imputed_df) == [(20.0, None), (20.0, None), (10.0, None), (30.0, None)]


def test_long_stay_list_is_sorted_and_excludes_visitors_at_mean(spark):
    mean_records = [("imputed", 0, 1)] * 7 + [("equal", time, 1) for time in (3, 3, 4)]
    other_records = [("long", 6, 1), (None, 10, 1), *[("short", 1, 9)] * 4]
    hits_df = apply_rules(
        create_hits_df(
            spark, "fullVisitorId timeOnSite pageviews", mean_records + other_records
        )
    )
    visitors_df = engagement.long_stay_visitors(
        engagement.aggregate_engagement(hits_df)
    )
    assert rows(visitors_df) == [(None, 10.0, 1.0, None), ("long", 6.0, 1.0, None)]


def test_product_is_flagged_only_when_refunds_exceed_ten_percent(spark):
    records = [
        ("a", 100, 10),
        ("b", 100, 11),
        ("c", None, None),
        ("d", 0, 1),
        (None, 999, 0),
    ]
    hits_df = apply_rules(
        create_hits_df(
            spark, "v2ProductName productRevenue productRefundAmount", records
        )
    )
    ranked_df = products.get_top_products(products.product_totals(hits_df)).select(
        "v2ProductName", "refund_flag"
    )
    assert rows(ranked_df) == [
        ("a", "OK"),
        ("b", "FLAGGED"),
        ("c", "OK"),
        ("d", "FLAGGED"),
    ]


def test_funnel_stages_must_occur_in_order(spark):
    stages_by_path = {
        "2356": 4,
        "3256": 1,
        "2536": 2,
        "2365": 3,
        "65323565": 4,
        "356": 0,
    }
    records = [
        (path, 1, path, time, action)
        for path in stages_by_path
        for time, action in enumerate(path)
    ]
    hits_df = create_hits_df(
        spark,
        "fullVisitorId visitId channelGrouping time eCommerceAction_type",
        records,
    )
    expected = [
        (path, 1, *[int(stage < reached) for stage in range(4)])
        for path, reached in stages_by_path.items()
    ]
    assert_rows_equal(visits.compute_funnel(hits_df), expected)


VISITS_SCHEMA = (
    "fullVisitorId string, visitId bigint, channelGrouping string, revenue bigint"
)
JOURNEYS = [
    ("v", 1, "a", 0),
    ("v", 2, None, 0),
    ("v", 3, "b", 90),
    ("v", 4, "b", 10),
    ("v", 5, "c", -4),
]


def test_journeys_are_split_after_each_purchase(spark):
    expected = [
        ("a", 90.0, 0.0, 30.0),
        (None, 0.0, 0.0, 30.0),
        ("b", 10.0, 100.0, 40.0),
        ("c", 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(
        attribution.compute_touch_attribution(
            create_df(spark, VISITS_SCHEMA, JOURNEYS)
        ),
        expected,
    )


def test_removal_effects_match_brute_force(spark):
    records = JOURNEYS + [
        ("w", visit_id, channel, 0)
        for visit_id, channel in enumerate(["b", "a", "a", None])
    ]
    assert_rows_equal(
        attribution.removal_effects(create_df(spark, VISITS_SCHEMA, records)),
        paths.compute_removal_effects(records),
    )


@pytest.mark.parametrize(
    ("channels", "visitors", "buying_share"), [(1000, 8000, 0.05), (5, 1, 0.0001)]
)
def test_removal_effects_handle_many_channels_and_long_paths(
    spark, channels, visitors, buying_share
):
    rng = random.Random(1)
    records = [
        (
            str(rng.randrange(visitors)),
            visit_id,
            str(rng.randrange(channels)),
            int(rng.random() < buying_share),
        )
        for visit_id in range(30_000)
    ]
    actual = rows(attribution.removal_effects(create_df(spark, VISITS_SCHEMA, records)))
    sampled_channels = {
        str(channel) for channel in range(0, channels, 1 + channels // 25)
    }
    assert len(actual) == channels and actual[0][1] > 0
    assert_rows_equal(
        [row for row in actual if row[0] in sampled_channels],
        paths.compute_removal_effects(records, sampled_channels),
    )


def test_removal_effect_is_null_without_purchases(spark):
    assert rows(
        attribution.removal_effects(create_df(spark, VISITS_SCHEMA, JOURNEYS[:1]))
    ) == [("a", 0.0, 0.0, None)]


def test_product_totals_apply_each_batch_exactly_once(spark, folder, monkeypatch):
    batch_df = create_hits_df(
        spark, "v2ProductName productRevenue productRefundAmount", [("a", 10, 1)]
    )
    crash_on_write(monkeypatch, 2)
    ProductTotals(spark, folder).add(batch_df, "monday")
    with pytest.raises(Stop):
        ProductTotals(spark, folder).add(batch_df, "tuesday")
    for batch_name in ("tuesday", "monday", "tuesday"):
        ProductTotals(spark, folder).add(batch_df, batch_name)
    assert rows(ProductTotals(spark, folder).read()) == [("a", 2, 20.0, 0.0, 2.0, 18.0)]


def test_daily_revenue_rewrite_overwrites_only_given_dates(spark, folder):
    columns = "date channelGrouping totalTransactionRevenue"
    table = DailyRevenue(spark, folder)
    table.rebuild(
        create_hits_df(
            spark,
            columns,
            [("20240101", "a", 1), ("20240102", "gone", 2), ("20240103", "a", 4)],
        )
    )
    corrected_df = create_hits_df(
        spark, columns, [("20240101", "a", 100), ("20240102", "a", 20)]
    )
    table.rewrite(corrected_df, [date(2024, 1, 2), date(2024, 1, 3)])
    assert_rows_equal(
        table.read(),
        [(date(2024, 1, 1), "a", 0, 1.0, 1.0), (date(2024, 1, 2), "a", 0, 20.0, 120.0)],
    )


def test_rollup_shuffles_full_rows_only_for_duplicate_candidates(spark, many_tasks):
    records = [("v", i % 10, f"page {i}") for i in range(1000)]
    hits_df = create_hits_df(
        spark, "fullVisitorId visitId pageTitle", records + records[:5]
    )
    assert 5 <= count_shuffled_rows(visits.roll_up_visits(hits_df), "pageTitle") <= 10


def test_rollup_deduplicates_rows_and_handles_hash_collisions(spark, many_tasks):
    # Spark's hash functions skip nulls, so these two rows collide.
    colliding = [("v", 1, "Lima", None), ("v", 1, None, "Lima")]
    empty_ids = [("", 1, None, None), ("", 1, "", None)]
    null_keys = [(None, 1, None, None), ("v", None, None, None)]
    records = [
        *colliding,
        colliding[0],
        *empty_ids * 3,
        *null_keys * 2,
        ("v", 2, None, None),
    ]
    hits_df = create_hits_df(spark, "fullVisitorId visitId country city", records)
    assert (
        hits_df.filter("'Lima' IN (country, city)")
        .selectExpr("xxhash64(*)")
        .distinct()
        .count()
        == 1
    )
    counts_df = visits.roll_up_visits(hits_df).select(
        "fullVisitorId", "visitId", "hit_rows"
    )
    assert_rows_equal(counts_df, [("v", 1, 2), ("", 1, 2), ("v", 2, 1)])
    assert rows(visits.roll_up_visits(hits_df.limit(0))) == []

"""Validate sketch estimates against exact results and evaluate models on held-out data."""

import hashlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import assert_rows_equal, create_df, create_hits_df, rows, run_duckdb
from webtally.models import recommendations
from webtally.models.propensity import fit_propensity, score_propensity
from webtally.models.revenue import FEATURES, RevenueModel, train_revenue_model
from webtally.models.risk import RiskModel
from webtally.models.segments import segment_visitors
from webtally.operators.groups import lookup
from webtally.operators.sessions.sketches import find_frequent_keywords
from webtally.plans.session_tables import VisitorSketches
from webtally.queries.catalog.entries import predict_risk_level
from webtally.queries.sessions import engagement, models
from webtally.queries.sessions.inputs import (
    CLEANED_SQL,
    DAY_SQL,
    VISITS_SQL,
    read_raw_hits,
)
from webtally.sources.tables import Table

VISITS_SCHEMA = "channelGrouping string, time_on_site long, pageviews long, quality long, revenue long, purchased boolean"


def is_held_out(key):
    return int(hashlib.md5(key.encode()).hexdigest(), 16) % 4 == 0


def test_distinct_visitors_are_within_five_percent(spark, data_dir):
    query = f"""
        SELECT channelGrouping, coalesce(date[:6], 'all'), count(*), count(DISTINCT fullVisitorId) FROM session_hits
        WHERE fullVisitorId IS NOT NULL AND {DAY_SQL} IS NOT NULL GROUP BY channelGrouping, ROLLUP (date[:6])"""
    exact = {row[:3]: row[3] for row in rows(run_duckdb(data_dir, query))}
    estimated = {
        row[:3]: row[3]
        for row in rows(engagement.approx_distinct_visitors(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_write_days_overwrites_existing_daily_sketch(spark, folder):
    table = VisitorSketches(spark, folder)
    table.write_days(
        create_hits_df(
            spark, "fullVisitorId date", [("", "20240131"), ("wrong", "20240201")]
        )
    )
    table.write_days(
        create_hits_df(
            spark, "fullVisitorId date", [("", "20240201"), ("b", "20240201")]
        )
    )
    assert_rows_equal(
        table.read(),
        [(None, "202401", 1, 1), (None, "202402", 2, 2), (None, "all", 3, 2)],
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"""
        SELECT channelGrouping, measure, list(value)
        FROM {CLEANED_SQL} UNPIVOT (value FOR measure IN (timeOnSite, pageviews, sessionQualityDim))
        WHERE value <> 0 GROUP BY ALL"""
    values_by_group = {
        row[:2]: np.array(row[2]) for row in rows(run_duckdb(data_dir, query))
    }
    estimated = rows(engagement.approx_engagement_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in estimated],
        [(*key, len(values)) for key, values in values_by_group.items()],
    )
    for channel, measure, _, *quantiles in estimated:
        values = values_by_group[channel, measure]
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                quantile in values
                and np.mean(values < quantile) - 0.005
                <= prob
                <= np.mean(values <= quantile) + 0.005
            )


def assert_frequent(estimated, exact):
    total = sum(exact.values())
    assert {
        keyword for keyword, count in exact.items() if count >= 0.005 * total
    } <= set(estimated)
    for keyword, count in estimated.items():
        assert (
            exact[keyword] >= 0.004 * total
            and abs(count - exact[keyword]) <= 0.001 * total
        )


def test_frequent_keywords_are_within_error_bounds(spark, data_dir):
    raw_keywords = rows(
        run_duckdb(
            data_dir,
            "SELECT searchKeyword FROM session_hits WHERE trim(searchKeyword, ' ') <> ''",
        )
    )
    exact = Counter(
        keyword.strip(" ").encode().lower().decode() for (keyword,) in raw_keywords
    )
    assert_frequent(
        dict(rows(engagement.approx_frequent_keywords(spark, data_dir))), exact
    )


def test_frequent_keywords_are_within_error_bounds_when_sketch_overflows(spark):
    searches = spark.range(400_000).selectExpr(
        "string(if(id % 2 = 0, id, -int(sqrt(id % 40000)))) AS searchKeyword"
    )
    searches = searches.union(spark.range(2_011).selectExpr("'barely'"))
    assert_frequent(
        dict(rows(find_frequent_keywords(searches))),
        dict(rows(searches.groupBy("searchKeyword").count())),
    )


def test_regression_matches_numpy_least_squares(spark, data_dir):
    visits = run_duckdb(data_dir, f"FROM {VISITS_SQL}").to_pandas()
    test_mask = visits["fullVisitorId"].map(is_held_out)
    features = visits[list(FEATURES)].astype(float).replace(0, np.nan)
    features = features.fillna(features[~test_mask].mean())
    scaled = (features - features[~test_mask].mean()) / features[~test_mask].std(ddof=0)
    design_matrix = np.column_stack([np.ones(len(visits)), scaled])
    revenue = visits["revenue"].to_numpy(float)
    weights = np.linalg.lstsq(design_matrix[~test_mask], revenue[~test_mask])[0]
    mse = np.mean((design_matrix[test_mask] @ weights - revenue[test_mask]) ** 2)
    values = [
        *weights,
        (~test_mask).sum(),
        test_mask.sum(),
        mse,
        1 - mse / revenue[test_mask].var(),
    ]
    terms = ["intercept", *FEATURES, "train_visits", "test_visits", "mse", "r2"]
    assert_rows_equal(
        models.revenue_regression(spark, data_dir), zip(terms, map(float, values))
    )


def test_reloaded_regression_matches_fitted_model_with_constant_features(spark, folder):
    visits = create_df(
        spark,
        VISITS_SCHEMA,
        [(None, time, 2, None, 10 * time, False) for time in (1, 2, 6)],
    )
    train_revenue_model(visits, visits, folder)
    predictions = RevenueModel.load(Table(spark, f"{folder}/model")).predict(visits)
    assert_rows_equal(predictions, Table(spark, f"{folder}/predictions").read())
    assert [row[-1] for row in rows(predictions)] == pytest.approx([10, 20, 60])


def test_regression_on_empty_input_returns_only_counts(spark, folder):
    terms = dict(
        rows(
            train_revenue_model(
                create_df(spark, VISITS_SCHEMA, []),
                create_df(spark, VISITS_SCHEMA, []),
                folder,
            )
        )
    )
    assert terms == dict.fromkeys(["intercept", *FEATURES, "mse", "r2"]) | {
        "train_visits": 0,
        "test_visits": 0,
    }


def test_propensity_meets_auc_and_calibration_thresholds_on_holdout(spark, data_dir):
    scored = models.purchase_propensity(spark, data_dir).toArrow()
    visits = rows(
        run_duckdb(
            data_dir, f"SELECT fullVisitorId, visitId, purchased FROM {VISITS_SQL}"
        )
    )
    assert_rows_equal(
        scored.drop(["probability"]),
        [visit for visit in visits if is_held_out(visit[0])],
    )
    scored = scored.to_pandas()
    purchased = scored["purchased"]
    probability = scored["probability"]
    roc_auc = (probability.rank()[purchased].mean() - (purchased.sum() + 1) / 2) / (
        ~purchased
    ).sum()
    assert roc_auc >= 0.8
    assert (
        probability.between(0, 1).all()
        and abs(probability.mean() - purchased.mean()) <= 0.04
    )


def test_propensity_scores_unseen_features_after_training_on_one_class(spark):
    model = fit_propensity(
        create_df(spark, VISITS_SCHEMA, [("Direct", 5, 1, 1, 0, False)] * 3)
    )
    unseen_df = create_df(
        spark,
        VISITS_SCHEMA,
        [(None, None, -4, 0, 0, False), ("New", 10**15, 1, 1, 0, True)],
    )
    assert rows(score_propensity(model, unseen_df).select("probability")) == [
        (0.0,),
        (0.0,),
    ]


def test_segments_are_compact_and_assign_visitors_to_nearest_centroid(spark, data_dir):
    actual = models.visitor_segments(spark, data_dir).toArrow()
    feature_cols = ("avg_time", "avg_views", "avg_quality")
    z_scores_sql = ", ".join(
        f"({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()"
        for name in feature_cols
    )
    expected = run_duckdb(
        data_dir,
        f"SELECT fullVisitorId, {z_scores_sql} FROM ({engagement.VISITOR_AVERAGES_SQL})",
    )
    assert_rows_equal(actual.drop(["segment"]), expected)
    points = np.column_stack(actual.columns[1:4])
    labels = actual["segment"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    distances = np.column_stack(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert distances[np.arange(len(points)), labels].sum() <= 0.65 * (points**2).sum()


def test_identical_visitors_share_one_segment_at_the_origin(spark):
    schema = (
        "fullVisitorId string, avg_time double, avg_views double, avg_quality double"
    )
    profiles = create_df(
        spark, schema, [("a", 0.1 + 0.2, 2.0, None), (None, 0.3, 2.0, None)]
    )
    assert_rows_equal(
        segment_visitors(profiles), [("a", 0.0, 0.0, 0.0, 0), (None, 0.0, 0.0, 0.0, 0)]
    )


def test_risk_model_meets_accuracy_threshold_on_holdout(spark, data_dir):
    predictions = rows(predict_risk_level(spark, data_dir))
    titled_entries = rows(
        run_duckdb(
            data_dir,
            "SELECT site, level, link FROM saved_catalog WHERE title NOT IN ('', 'N/A')",
        )
    )
    assert_rows_equal(
        [row[:3] for row in predictions],
        [entry for entry in titled_entries if is_held_out(entry[2])],
    )
    assert (
        np.mean(
            [level == predicted_level for _, level, _, predicted_level in predictions]
        )
        >= 0.55
    )


def test_unseen_titles_fall_back_to_majority_class(spark):
    train_df = create_df(
        spark,
        "title string, level int",
        [("A.Heap.Spill", 5)] * 8 + [("B.Version.Peek", 2)] * 9,
    )
    titles = create_df(
        spark, "title string", [("new.heap.SPILL",), ("Unheard.Of",), ("...",)]
    )
    assert_rows_equal(
        RiskModel.fit(train_df).predict(titles),
        [("new.heap.SPILL", 5), ("Unheard.Of", 2), ("...", 2)],
    )
    assert (
        rows(RiskModel.fit(train_df.limit(0)).predict(titles).select("predicted_level"))
        == [(None,)] * 3
    )


def test_recommendations_equal_scoring_every_product(spark, many_tasks):
    hits_df = create_df(
        spark, "session_hits", generate_edge_case_tables()["session_hits"]
    )
    events = (
        recommendations.build_product_events(hits_df)
        .orderBy("visitId", "time", "v2ProductName")
        .collect()
    )
    visitors = {row.fullVisitorId for row in hits_df.collect()} - {None}
    histories = {
        visitor: [event for event in events if event.fullVisitorId == visitor]
        for visitor in visitors
    }
    votes = defaultdict(
        Counter, {None: Counter(event.v2ProductName for event in events)}
    )
    for history in histories.values():
        for product, next_product in pairwise(event.v2ProductName for event in history):
            if product != next_product:
                votes[product][next_product] += 1
                votes[next_product][product] += 1

    expected = []
    for visitor, history in histories.items():
        interests = Counter()
        for event in history:
            interests[event.v2ProductName] += float(event.interest)
        total = interests.total() + recommendations.PRIOR_INTEREST
        weights = {name: interest / total for name, interest in interests.items()}
        scores = Counter(
            {
                name: weight * recommendations.RETURN_RATE
                for name, weight in weights.items()
            }
        )
        for anchor, weight in [*weights.items(), (None, 1.0)]:
            total = votes[anchor].total() + recommendations.PRIOR_VOTES
            scores |= {
                name: weight * (count / total) for name, count in votes[anchor].items()
            }
        purchased = {event.v2ProductName for event in history if event.bought}
        top_products = sorted(
            set(scores) - purchased, key=lambda name: (-scores[name], name)
        )[:5]
        expected += [
            (visitor, rank, name, scores[name])
            for rank, name in enumerate(top_products, 1)
        ]
    assert_rows_equal(recommendations.recommend(hits_df), expected)


def test_recommendations_stay_exact_when_join_keys_are_salted(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(recommendations, "PAIRS_PER_KEY", 7)
    test_recommendations_equal_scoring_every_product(spark, many_tasks)


def test_popular_product_join_avoids_partition_skew(spark, many_tasks, monkeypatch):
    joined_dfs = []

    def lookup_spy(*args):
        joined_dfs.append(lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(recommendations, "lookup", lookup_spy)
    visits = spark.range(40_000).selectExpr(
        "string(id) AS fullVisitorId", "id AS visitId", "0 AS time"
    )
    views = visits.selectExpr(
        "*", "string(visitId % 200) AS v2ProductName", "'2' AS eCommerceAction_type"
    )
    assert recommendations.recommend(views).count() == 5 * 40_000
    (pairs_df,) = [
        df for df in joined_dfs if {"fullVisitorId", "affinity"} <= set(df.columns)
    ]
    partition_sizes = [
        size
        for _, size in rows(
            pairs_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_recommendations_outperform_bestseller_baseline_on_future_purchases(
    spark, data_root
):
    hits_df = read_raw_hits(spark, f"{data_root}/sf0.1").dropna(
        subset=["fullVisitorId", "v2ProductName"]
    )
    train_df = hits_df.where("date < '20240501'")
    test_df = hits_df.where("date >= '20240501'")

    def get_purchases(df):
        return set(
            rows(
                df.where("eCommerceAction_type = '6'").select(
                    "fullVisitorId", "v2ProductName"
                )
            )
        )

    past_purchases = get_purchases(train_df)
    new_purchases = get_purchases(test_df) - get_purchases(train_df)
    recommended = set(
        rows(
            recommendations.recommend(train_df).select("fullVisitorId", "v2ProductName")
        )
    )
    counts_by_visitor = Counter(visitor for visitor, _ in recommended)
    assert set(counts_by_visitor.values()) == {5} and not recommended & past_purchases
    bestsellers = [
        name for name, _ in Counter(name for _, name in past_purchases).most_common(5)
    ]
    assert len(recommended & new_purchases) > sum(
        visitor in counts_by_visitor and name in bestsellers
        for visitor, name in new_purchases
    )

"""Evaluate the ML models on holdout data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventmart.learning import queries
from eventmart.learning.cookieless import model_cookieless_traffic
from eventmart.learning.propensity import purchase_propensity
from eventmart.learning.segments import BEHAVIOR_FEATURES, segment_visitors
from eventmart.learning.value import forecast_lifetime_value
from eventmart.learning.volume import forecast_hourly_volume
from eventmart.operators.queries import mart_view
from eventmart.runtime import materialize
from eventmart.schema import FLAT_COLUMNS
from eventmart.statements import load_statement
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    assert_same_table,
    run_sql,
)
from tests.rows import day, mart, micros_at, values

SCALES = ["sf0.01", "sf0.1"]


@pytest.fixture(scope="module")
def awkward_mart(spark, awkward_dir):
    return materialize(mart_view(spark, awkward_dir, *FLAT_COLUMNS))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("scale", SCALES)
def test_volume_forecast_outperforms_flat_baseline(spark, sample_dir, scale):
    forecast = queries.volume_forecast(spark, sample_dir(scale)).toArrow().to_pandas()
    baseline = run_sql(
        sample_dir(scale), load_statement("learning", "hourly_actuals")
    ).to_pandas()
    squared_error = ((forecast.actual_events - forecast.expected_events) ** 2).sum()
    assert (
        squared_error
        <= 0.7 * ((baseline.actual_events - baseline.flat_baseline) ** 2).sum()
    )


def test_volume_forecast_covers_every_hour_for_known_event_names(spark, awkward_dir):
    forecast = queries.volume_forecast(spark, awkward_dir).toArrow()
    actuals = run_sql(awkward_dir, load_statement("learning", "hourly_actuals"))
    assert_same_table(forecast.drop("expected_events"), actuals.drop("flat_baseline"))
    assert all(0 <= count < np.inf for count in forecast["expected_events"].to_pylist())


def test_volume_forecast_has_no_leakage_from_forecast_day(awkward_mart):
    history_df = awkward_mart.where(col("event_timestamp") < micros_at(day(-2)))
    history_forecast, full_forecast = (
        forecast_hourly_volume(events_df, day(-3), day(-2)).drop("actual_events")
        for events_df in (history_df, awkward_mart)
    )
    assert_same_rows(history_forecast, full_forecast)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.6)])
def test_propensity_meets_min_holdout_auc_and_is_calibrated(
    spark, sample_dir, scale, least_area
):
    sessions = (
        queries.session_purchase_propensity(spark, sample_dir(scale))
        .toArrow()
        .to_pandas()
    )
    assert area_under_curve(sessions.probability, sessions.purchased) >= least_area
    assert sessions.probability.mean() == pytest.approx(
        sessions.purchased.mean(), rel=0.3
    )


def test_propensity_scores_exactly_the_holdout_sessions(spark, awkward_dir):
    scored_df = queries.session_purchase_propensity(spark, awkward_dir)
    expected_sql = load_statement("learning", "session_outcomes")
    assert_matches_sql(scored_df.drop("probability"), awkward_dir, expected_sql)
    assert all(0 < probability < 1 for probability in values(scored_df, "probability"))


def test_propensity_uses_only_events_before_session_start(spark):
    def make_event(visitor_id, session_id, timestamp, event_name="page_view", offset=0):
        keys = {
            "user_pseudo_id": visitor_id,
            "ga_session_id": session_id,
            "event_timestamp": timestamp,
        }
        return keys | {"event_name": event_name, "event_date": day(offset)}

    train_events = [
        make_event(f"buyer {n}", s, s, "purchase", -9)
        for n in range(20)
        for s in range(4)
    ]
    train_events += [
        make_event(f"looker {n}", s, s, offset=-9) for n in range(60) for s in range(4)
    ]
    cases = {
        "does nothing": [],
        "goes on to buy": [(1, 101, "purchase")],
        "buys elsewhere at once": [(2, 100, "purchase")],
        "looked before": [(2, 50)],
        "looked before and buys there later": [(2, 50), (2, 150, "purchase")],
        "bought before": [(2, 50, "purchase")],
    }
    holdout_events = [
        make_event(name, *args)
        for name, extra_events in cases.items()
        for args in [(1, 100), *extra_events]
    ]
    scored_df = purchase_propensity(
        mart(spark, *train_events, *holdout_events), day(-5)
    ).where("ga_session_id = 1")
    scores = dict(values(scored_df, "user_pseudo_id", "probability"))
    assert (
        scores["does nothing"]
        == scores["goes on to buy"]
        == scores["buys elsewhere at once"]
    )
    assert scores["looked before"] == scores["looked before and buys there later"]
    assert scores["bought before"] > scores["looked before"]


@pytest.mark.parametrize("scale", SCALES)
def test_ltv_forecast_ranks_future_buyers_higher(spark, sample_dir, scale):
    visitors = (
        queries.lifetime_value_forecast(spark, sample_dir(scale)).toArrow().to_pandas()
    )
    assert (
        area_under_curve(visitors.predicted_revenue, visitors.actual_revenue > 0) >= 0.7
    )


def test_ltv_forecast_ignores_events_on_or_after_cutoff(awkward_mart, awkward_dir):
    cutoff = date(2024, 1, 16)
    forecast = forecast_lifetime_value(awkward_mart, cutoff)
    expected_sql = load_statement("learning", "revenue_around_cutoff")
    assert_matches_sql(forecast.drop("predicted_revenue"), awkward_dir, expected_sql)

    history_forecast = forecast_lifetime_value(
        awkward_mart.where(col("event_date") < cutoff), cutoff
    )
    columns = ("user_pseudo_id", "predicted_revenue")
    assert_same_rows(history_forecast.select(*columns), forecast.select(*columns))
    assert all(0 <= amount < np.inf for amount in values(forecast, "predicted_revenue"))


@pytest.mark.parametrize("scale", ["sf0.001", *SCALES])
def test_segments_converge_and_explain_most_variance(spark, sample_dir, scale):
    visitors = queries.visitor_segments(spark, sample_dir(scale)).toArrow().to_pandas()
    log_features = np.log1p(visitors[list(BEHAVIOR_FEATURES)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(visitors.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == visitors.segment).mean() >= 0.95
    assert (
        distances[visitors.index, visitors.segment].sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )


def test_segment_features_match_sql_on_edge_cases(spark, awkward_dir):
    expected_sql = load_statement("learning", "visitor_habits")
    features_df = queries.visitor_segments(spark, awkward_dir).drop("segment")
    assert_matches_sql(features_df, awkward_dir, expected_sql)


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_visitors_share_segment_with_few_distinct_profiles(spark, kinds):
    event_names = ["page_view", "purchase"][:kinds] * 3
    events = [
        {"user_pseudo_id": str(n), "event_name": name}
        for n, name in enumerate(event_names)
    ]
    assert (
        len(set(values(segment_visitors(mart(spark, *events)), "purchases", "segment")))
        == kinds
    )


def test_cookieless_estimates_approximate_true_counts_for_masked_ids(spark, sample_dir):
    required_cols = ("analytics_storage_consent", "ga_session_id", "device_category")
    identified_df = mart_view(spark, sample_dir("sf0.1"), *required_cols).dropna(
        subset=["user_pseudo_id"]
    )
    identified_df = materialize(identified_df)
    is_denied = col("analytics_storage_consent").eqNullSafe("Denied")
    id_cols = ("user_pseudo_id", "ga_session_id")
    masked_df = identified_df.withColumns(
        {name: when(~is_denied, col(name)) for name in id_cols}
    )
    totals = (
        model_cookieless_traffic(masked_df).toArrow().to_pandas().sum(numeric_only=True)
    )

    def count_distinct(df, *columns) -> int:
        non_null_df = df.dropna(subset=columns)
        return (
            non_null_df.select("event_date", "device_category", *columns)
            .distinct()
            .count()
        )

    ground_truth_df = identified_df.where(is_denied)
    consented_df = identified_df.where("analytics_storage_consent = 'Granted'")
    assert totals.consented_sessions == count_distinct(consented_df, *id_cols)
    assert totals.cookieless_hits == ground_truth_df.count()
    assert totals.modelled_visitors == pytest.approx(
        count_distinct(ground_truth_df, id_cols[0]), rel=0.1
    )
    assert totals.modelled_sessions == pytest.approx(
        count_distinct(ground_truth_df, *id_cols), rel=0.1
    )


def test_cookieless_estimates_are_bounded_by_hit_count(spark, awkward_dir):
    estimates_df = materialize(queries.cookieless_visitor_model(spark, awkward_dir))
    expected_sql = load_statement("learning", "cookieless_counts")
    observed_df = estimates_df.drop("modelled_visitors", "modelled_sessions")
    assert_matches_sql(observed_df, awkward_dir, expected_sql)
    for row in estimates_df.collect():
        assert (
            0 <= row.modelled_visitors <= row.modelled_sessions <= row.cookieless_hits
        )


@pytest.mark.parametrize(
    "query", [queries.lifetime_value_forecast, queries.visitor_segments]
)
def test_models_run_in_spark_session_with_observed_metrics(spark, awkward_dir, query):
    # A SparkSession is no longer serializable once an Observation has been registered.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert query(spark, awkward_dir).collect()


def test_cookieless_model_training_includes_high_volume_visitors(spark):
    cookieless_event = {"user_pseudo_id": None, "analytics_storage_consent": "Denied"}
    (row,) = model_cookieless_traffic(
        mart(spark, *[{}] * 200, *[cookieless_event] * 400)
    ).collect()
    assert row.modelled_visitors == pytest.approx(2)


def test_volume_forecast_includes_inactive_event_names(spark):
    last_seen_dates = {"rare": "2023-11-01", "page_view": "2024-01-29"}
    events = [
        {"event_name": name, "event_timestamp": pd.Timestamp(date_str).value // 1000}
        for name, date_str in last_seen_dates.items()
    ]
    forecast = forecast_hourly_volume(
        mart(spark, *events), date(2024, 1, 30), date(2024, 1, 30)
    )
    totals = dict(forecast.groupBy("event_name").sum("expected_events").collect())
    assert 0 < totals["rare"] < totals["page_view"]

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from eventmart.models import consent, queries, visitors
from eventmart.models.attribution import infer_missing_sessions
from eventmart.models.funnel import conversion_funnel
from eventmart.models.identity import person_lifetime_value
from eventmart.models.sessions import session_facts
from eventmart.operators.flatten import flatten
from eventmart.sources.feeds import FeedTables
from eventmart.statements import load_statement
from tests.compare import assert_matches_sql, run_sql
from tests.rows import MICROS_PER_MINUTE, TODAY, day, mart, micros_at, values


def run_reference_sql(folder: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(folder, load_statement("models", name)).to_pylist()
    ]


def by_key(rows) -> dict[tuple, object]:
    """Map each row's leading columns, which must form a unique key, to its last column."""
    lookup = {tuple(row[:-1]): row[-1] for row in rows}
    assert len(lookup) == len(rows)
    return lookup


def test_engagement_counts_only_with_consent(spark):
    sessions = {
        1: [("Granted", 1_000), ("Denied", 2_000), (None, 500)],
        2: [("Granted", None)],
        3: [("Denied", None)],
    }
    events = [
        {
            "ga_session_id": session_id,
            "analytics_storage_consent": state,
            "engagement_time_msec": time_ms,
        }
        for session_id, hits in sessions.items()
        for state, time_ms in hits
    ]
    columns = ("ga_session_id", "engagement_time_sec", "engagement_time_sec_total")
    facts_df = session_facts(mart(spark, *events))
    assert values(facts_df, *columns) == [
        (1, 1.0, 3.5),
        (2, None, None),
        (3, 0.0, None),
    ]


def test_source_change_is_flagged_only_in_session_mode(spark):
    mixed_source_events = [
        {"ga_session_id": None, "session_source": source} for source in ("a", "b")
    ]
    events_df = mart(
        spark, *mixed_source_events, {"session_source": "c"}, {"session_source": None}
    )
    assert values(session_facts(events_df), "has_source_change") == [False] * 4
    per_session_df = session_facts(events_df, source_change="session")
    assert per_session_df.columns == session_facts(events_df).columns
    assert values(per_session_df.filter("has_source_change"), "session_source") == [
        "a",
        "b",
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.session_source_change,
        queries.registration_attribution,
        queries.offline_conversion_sessions,
        queries.infer_missing_sessions,
        queries.conversion_funnel,
        queries.consent_history,
    ],
)
def test_results_are_independent_of_slice_boundaries(
    spark, awkward_dir, many_slices, query
):
    assert_matches_sql(
        query(spark, awkward_dir), awkward_dir, load_statement("models", query.__name__)
    )


def test_funnel_enforces_step_order_across_slices_and_ties(spark, many_slices):
    journeys = {
        "spread out": [("c", 0), ("a", 10), ("c", 20), ("b", 30), ("c", 700)],
        "all at once": [("c", 5), ("b", 5), ("a", 5)],
        "backwards": [("c", 0), ("b", 1), ("a", 2)],
        "never starts": [("b", 0), ("c", 1)],
    }
    events = [
        {
            "user_pseudo_id": name,
            "event_name": step,
            "event_timestamp": micros_at(TODAY) + minute * MICROS_PER_MINUTE,
        }
        for name, hits in journeys.items()
        for step, minute in hits
    ]
    events[3]["analytics_storage_consent"] = "Denied"
    funnel_df = conversion_funnel(mart(spark, *events), ["a", "b", "c", "d"])
    assert values(funnel_df, "step_name", "sessions", "sessions_total") == [
        ("a", 3, 3),
        ("b", 1, 2),
        ("c", 1, 2),
        ("d", 0, 0),
    ]


def test_missing_session_id_uses_nearest_event_preferring_earlier_on_ties(spark):
    hits = [(0, 7), (0, 5), (30, None), (31, None), (60, 1), (90, None), (91, None)]
    events = [
        {"event_timestamp": minute * MICROS_PER_MINUTE, "ga_session_id": session}
        for minute, session in hits
    ]
    inferred_df = infer_missing_sessions(mart(spark, *events))
    inferred_rows = values(inferred_df, "event_timestamp", "inferred_session_id")
    assert [session for _, session in inferred_rows] == [5, 1, 1, None]


def test_identity_resolution_ignores_shared_devices_and_denied_consent(spark):
    sign_ins = [("kiosk", f"m{n}") for n in range(6)]
    sign_ins += [("phone", "m0"), ("laptop", "m0"), ("tv", "m1")]
    events = [
        {"user_pseudo_id": visitor, "user_id": account, "event_name": "purchase"}
        for visitor, account in sign_ins
    ]
    denied_event = {
        "user_pseudo_id": "tv",
        "user_id": "m0",
        "analytics_storage_consent": "Denied",
    }
    persons_df = person_lifetime_value(mart(spark, *events, denied_event))
    assert values(persons_df, "person_id", "visitors") == [
        ("kiosk", 1),
        ("laptop", 2),
        ("tv", 1),
    ]


def test_profile_upsert_is_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    table = visitors.visitor_table(spark, str(tmp_path))
    early_batch, late_batch = FeedTables(spark, awkward_dir).split(day(-5))
    for batch in (late_batch, early_batch, late_batch):
        visitors.merge_profiles(table, flatten(batch.daily()))
    reference_sql = load_statement("models", "visitor_profile_upsert")
    assert_matches_sql(visitors.read_profiles(table), awkward_dir, reference_sql)


def test_consent_point_in_time_lookup(spark, tmp_path):
    states = [(10, "Granted"), (20, "Granted"), (20, "Denied"), (30, None)]
    events = [
        {"event_timestamp": ts, "analytics_storage_consent": state}
        for ts, state in states
    ]
    table = visitors.visitor_table(spark, str(tmp_path))
    consent.store_consent_history(
        table, mart(spark, *events, {"user_pseudo_id": "other"})
    )
    actual = [consent.consent_at(table, "ann", ts) for ts in (9, 10, 19, 20, 99)]
    assert actual == [None, "Granted", "Granted", "Denied", "Denied"]


def test_page_purchase_chance_matches_direct_solution(spark, data_dir):
    transitions = []
    for (path,) in run_reference_sql(data_dir, "session_paths"):
        purchased = None in path
        transitions += pairwise(
            [*(path[: path.index(None)] if purchased else path), purchased]
        )
    views = Counter(page for page, _ in transitions)
    page_index = {page: i for i, page in enumerate(views)}
    matrix = np.diag(np.array(list(views.values()), float))
    purchases = np.zeros(len(views))
    for page, next_state in transitions:
        if isinstance(next_state, str):
            matrix[page_index[page], page_index[next_state]] -= 1
        else:
            purchases[page_index[page]] += next_state

    result = queries.page_purchase_chance(spark, data_dir).collect()
    assert {row.page: row.views for row in result} == views
    expected = dict(zip(views, np.linalg.solve(matrix, purchases)))
    assert {row.page: row.purchase_chance for row in result} == pytest.approx(
        expected, abs=1e-11
    )


def test_approx_active_visitors_are_close_to_exact_counts(spark, data_dir):
    exact_counts = by_key(run_reference_sql(data_dir, "exact_window_visitors"))
    estimates = by_key(queries.approx_active_visitors(spark, data_dir).collect())
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def assert_quantiles(
    samples: list[float], estimates: dict[float, float], tolerance: float
) -> None:
    for quantile, estimate in estimates.items():
        lower_rank = bisect_left(samples, estimate)
        upper_rank = bisect_right(samples, estimate)
        assert lower_rank < upper_rank
        assert lower_rank / len(samples) <= quantile + tolerance
        assert upper_rank / len(samples) >= quantile - tolerance


def test_lateness_quantiles_are_within_rank_tolerance(spark, data_dir):
    delays = by_key(run_reference_sql(data_dir, "sorted_delays"))
    result = queries.approx_lateness_quantiles(spark, data_dir).collect()
    assert len(result) == len(delays)
    for feed, name, count, p50, p95, p99, max_delay in result:
        samples = delays[feed, name]
        assert (count, max_delay) == (len(samples), max(samples))
        assert_quantiles(samples, {0.5: p50, 0.95: p95, 0.99: p99}, 0.002)


def test_engagement_quantiles_are_within_rank_tolerance(spark, data_dir):
    durations = by_key(run_reference_sql(data_dir, "sorted_engagement"))
    result = queries.approx_engagement_quantiles(spark, data_dir).collect()
    assert len(result) == len(durations)
    for source, medium, count, p50, p90 in result:
        assert count == len(durations[source, medium])
        assert_quantiles(durations[source, medium], {0.5: p50, 0.9: p90}, 0.01)


def test_heavy_hitter_detection_is_within_error_bounds(spark, data_dir):
    reported = {
        row[:2]: row for row in queries.approx_heavy_visitors(spark, data_dir).collect()
    }
    for shard, visitor, count, total in run_reference_sql(
        data_dir, "exact_visitor_shares"
    ):
        if row := reported.pop((shard, visitor), None):
            assert row.shard_rows == total <= 100 * count
            assert abs(row.rows_estimate - count) <= total / 100
        else:
            assert 50 * count < total
    assert not reported

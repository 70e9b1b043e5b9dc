"""The funnel refresh shuffles normal sessions once and slices only long sessions."""

import pytest

from eventmart.models import funnel
from eventmart.plans import overwrite, two_tier
from eventmart.sources.feeds import FeedTables
from eventmart.statements import load_statement
from tests.compare import assert_matches_sql
from tests.rows import TODAY, mart, micros_at, values
from tests.shuffles import large_inputs


def test_normal_sessions_are_not_sliced(spark, tables, tmp_path):
    journeys = {
        "in order": [
            ("view_item", 0),
            ("page_view", 1),
            ("view_item", 2),
            ("add_to_cart", 3),
        ],
        "all at once": [("add_to_cart", 5), ("view_item", 5), ("page_view", 5)],
        "backwards": [("add_to_cart", 0), ("view_item", 1), ("page_view", 2)],
        "never starts": [("view_item", 0), ("add_to_cart", 1)],
    }
    events = [
        {
            "user_pseudo_id": name,
            "event_name": step,
            "event_timestamp": micros_at(TODAY) + offset,
        }
        for name, hits in journeys.items()
        for step, offset in hits
    ]
    events[2]["analytics_storage_consent"] = "Denied"
    tables.mart.append(mart(spark, *events))
    with large_inputs(spark, tmp_path) as log:
        two_tier.refresh_model(tables, "funnel", None)
    assert not log.plans_with("rangepartitioning")
    counts = values(tables.funnel.read_all(), "step_no", "sessions", "sessions_total")
    assert counts == [(1, 3, 3), (2, 1, 2), (3, 1, 2), (4, 0, 0), (5, 0, 0)]


def test_only_long_sessions_are_sliced(spark, tables, monkeypatch):
    def spy_on_slicing(hits, keys, order, original=funnel.cut_into_slices):
        sliced_visitors.extend(values(hits.select("user_pseudo_id").distinct()))
        return original(hits, keys, order)

    sliced_visitors = []
    monkeypatch.setattr(funnel, "cut_into_slices", spy_on_slicing)
    bot_events = [
        {"user_pseudo_id": "bot", "event_name": step}
        for step in funnel.SHOPPING_STEPS[::-1]
    ]
    tables.mart.append(mart(spark, {}, *bot_events * 20_000))
    two_tier.refresh_model(tables, "funnel", None)
    assert sliced_visitors == ["bot"]
    counts = values(tables.funnel.read_all(), "step_no", "sessions")
    assert counts == [(1, 2), (2, 1), (3, 1), (4, 1), (5, 1)]


@pytest.mark.parametrize("long_from", [1, 3, 10**6])
def test_long_session_threshold_does_not_affect_results(
    spark, awkward_dir, tables, monkeypatch, long_from
):
    monkeypatch.setattr(funnel, "LONG_SESSION_HITS", long_from)
    monkeypatch.setattr(funnel, "_LONG_SAMPLE", long_from)
    overwrite.rebuild(FeedTables(spark, awkward_dir), tables.mart)
    result = funnel.conversion_funnel(tables.mart.read_all(), stored=True)
    assert_matches_sql(
        result, awkward_dir, load_statement("models", "conversion_funnel")
    )

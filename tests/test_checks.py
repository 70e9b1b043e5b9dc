import pytest

from eventmart.checks import quality, volume
from eventmart.checks.history import quality_history
from eventmart.checks.suite import ChecksFailed, results_table, run_checks
from eventmart.checks.thresholds import Thresholds
from eventmart.models.sessions import session_facts
from eventmart.plans.queries import check_suite
from eventmart.statements import load_statement
from tests.compare import run_sql
from tests.rows import TODAY, day, mart, values

DIRECT_CHANNEL = {"session_source": "(direct)", "session_medium": "(none)"}


def on(offset: int, count: int, **fields) -> list[dict]:
    return [{"event_date": day(offset)} | fields] * count


@pytest.mark.parametrize(
    ("today", "changes"), [(4, [-60.0]), (5, []), (20, []), (21, [110.0])]
)
def test_row_count_baseline_excludes_empty_dates(spark, today, changes):
    events = mart(
        spark, *on(-9, 99), *on(-8, 8), *on(-1, 12), *on(0, today), *on(1, 99)
    )
    assert values(volume.row_count(events, TODAY), "pct_change") == changes


def test_total_outage_is_reported_only_with_include_missing(spark):
    events = mart(spark, *on(-1, 3))
    assert values(volume.row_count(events, TODAY)) == []
    outage = volume.row_count(events, TODAY, Thresholds(include_missing=True))
    assert values(outage) == [(TODAY, 0, 3.0, -100.0)]


def test_event_drops_use_strict_threshold_and_sort_largest_first(spark):
    today_counts = {"on the limit": 3, "bad": 2, "worse": 1, "silent": 0, None: 1}
    rows = [
        row
        for name, count in today_counts.items()
        for row in on(-7, 10, event_name=name) + on(0, count, event_name=name)
    ]
    events = mart(spark, *rows, *on(0, 1, event_name="new"))

    def get_flagged_names(**options):
        drops = volume.event_distribution(events, TODAY, Thresholds(**options))
        return [row.event_name for row in drops.collect()]

    assert get_flagged_names() == ["worse", "bad"]
    assert get_flagged_names(include_missing=True) == ["silent", "worse", "bad"]


def test_null_rates_alert_only_above_thresholds(spark):
    at_limits = (
        on(-3, 94) + on(-3, 1, user_pseudo_id=None) + on(-3, 5, ga_session_id=None)
    )
    over_limits = (
        on(-2, 98)
        + on(-2, 1, user_pseudo_id=None)
        + on(-1, 18)
        + on(-1, 1, ga_session_id=None)
    )
    null_timestamps = (
        on(0, 200) + on(0, 1, event_timestamp=None) + on(-4, 1, event_timestamp=None)
    )
    alerts = quality.null_rates(
        mart(spark, *at_limits, *over_limits, *null_timestamps), TODAY
    )
    assert values(alerts, "event_date") == [day(-2), day(-1), TODAY]


def test_duplicates_alert_only_above_two_copies(spark):
    events = mart(spark, *on(0, 2, event_timestamp=1), *on(0, 3, event_timestamp=None))
    alerts = quality.duplicates(events, TODAY)
    assert values(alerts, "event_timestamp", "duplicate_count") == [(None, 3)]


def test_direct_share_compares_rounded_percentage_of_first_events(spark):
    def make_sessions(offset, num_direct, total):
        first_events = on(offset, num_direct, **DIRECT_CHANNEL) + on(
            offset, total - num_direct
        )
        return [
            row | {"ga_session_id": offset * 10_000 + n}
            for n, row in enumerate(first_events)
        ]

    later_hit = {"ga_session_id": 0, "session_source": "news"}
    events = mart(
        spark,
        *make_sessions(-1, 2_001, 2_500),
        *make_sessions(0, 1_601, 2_000),
        later_hit,
    )
    assert values(quality.direct_share(events, TODAY)) == [(TODAY, 1_601, 2_000, 80.1)]


def test_consent_compares_rounded_percentage_of_all_rows(spark):
    def make_consent_rows(offset, **counts):
        return [
            r
            for s, n in counts.items()
            for r in on(offset, n, analytics_storage_consent=s)
        ]

    passing_rows = make_consent_rows(-1, Denied=751, Granted=1_749)
    failing_rows = make_consent_rows(0, Denied=601, DENIED=1_000, Granted=399)
    alerts = quality.consent(mart(spark, *passing_rows, *failing_rows), TODAY)
    assert values(alerts) == [(TODAY, 399, 601, 0, 30.1)]


def test_registrations_alert_above_ten_in_daily_check_and_history(spark):
    rows = [
        {"event_date": day(offset), "ga_session_id": session_id, "user_id": user_id}
        | DIRECT_CHANNEL
        for offset, count in ((-1, 10), (0, 11))
        for session_id in range(count)
        for user_id in (None, "member")
    ]
    events = mart(spark, *rows)
    assert values(quality.registration(session_facts(events), TODAY)) == [
        (TODAY, 11, 11)
    ]
    assert values(quality_history(events), "event_date", "registration_alert") == [
        (day(-1), False),
        (TODAY, True),
    ]


def test_assertion_mode_saves_all_results_before_raising(spark, tables):
    events = mart(spark, {"analytics_storage_consent": "Denied"})
    tables.mart.append(events)
    tables.sessions.append(session_facts(events))

    def run_suite(**options):
        return run_checks(
            tables.mart, tables.sessions, tables.check_results, TODAY, **options
        )

    def read_results(name):
        return results_table(spark, tables.check_results, name).read(TODAY)

    with pytest.raises(ChecksFailed) as exc_info:
        run_suite(assertion=True)
    assert exc_info.value.violations == {"consent": 1}
    assert values(read_results("consent"), "pct_denied") == [100.0]
    assert values(read_results("summary"), "passed") == [False] + [True] * 7

    summary = run_suite(assertion=True, limits=Thresholds(max_denied_pct=100))
    assert values(summary, "passed") == [True] * 8
    assert values(read_results("consent")) == []


def test_suite_violation_counts_match_individual_checks(spark, sample_dir):
    data_dir = sample_dir("sf0.01")
    summary = sorted(check_suite(spark, data_dir).collect())
    assert [row.check_no for row in summary] == list(range(8))
    for _, name, violations, passed in summary:
        # The suite looks for duplicates in the mart, which has none by construction.
        check_result = run_sql(data_dir, load_statement("checks", f"check_{name}"))
        expected_count = 0 if name == "duplicates" else len(check_result)
        assert (violations, passed) == (
            expected_count,
            expected_count == 0 or name == "job_cost",
        )

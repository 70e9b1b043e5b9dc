import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lag, lead, sort_array, struct, when

from eventmart.operators.absorption import compute_absorption_probabilities
from eventmart.operators.components import connected_components
from eventmart.operators.dedup import deduplicate_events
from eventmart.operators.flatten import flatten
from eventmart.operators.timeline import (
    SLICE,
    RunningAggregate,
    cut_into_slices,
    with_running_aggregates,
)
from eventmart.runtime import materialize
from eventmart.schema import EVENT_KEY, EVENT_ORDER
from eventmart.sources.feeds import FeedTables
from tests.compare import assert_same_rows
from tests.rows import values


@pytest.fixture(scope="module")
def flat(spark, awkward_dir):
    return flatten(FeedTables(spark, awkward_dir).both())


@pytest.fixture(scope="module")
def winners(flat):
    return materialize(deduplicate_events(flat))


@pytest.mark.parametrize(
    "column", ["event_date", "is_active_user", "ga_session_id", "transaction_id"]
)
def test_deduplication_is_independent_of_selected_columns(flat, winners, column):
    columns = [*EVENT_KEY, column]
    duplicated_df = flat.union(flat).repartition(5)
    assert_same_rows(
        deduplicate_events(duplicated_df, columns), winners.select(columns)
    )


def test_slices_are_balanced_when_timestamps_are_identical(spark, many_slices):
    events_df = spark.range(9_000).selectExpr(
        "'stuck' AS visitor", "0 AS time", "id AS bundle"
    )
    sizes_df = (
        cut_into_slices(events_df, ["visitor"], ["time", "bundle"])
        .groupBy(SLICE)
        .count()
    )
    assert max(values(sizes_df, "count")) < 2 * 9_000 / many_slices


def test_sliced_running_aggregates_match_window_functions(winners, many_slices):
    position = struct(*EVENT_ORDER)
    active_flag = when(col("is_active_user"), 1).cast("long")
    aggregates = {
        "previous": RunningAggregate(F.max, position),
        "next": RunningAggregate(F.min, position, after=True),
        "active_before": RunningAggregate(F.sum, active_flag),
    }
    sliced_df = with_running_aggregates(
        winners, ["user_pseudo_id"], EVENT_ORDER, aggregates
    )
    window = Window.partitionBy("user_pseudo_id").orderBy(*EVENT_ORDER)
    expected_columns = {
        "previous": lag(position).over(window),
        "next": lead(position).over(window),
        "active_before": F.sum(active_flag).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    assert_same_rows(sliced_df, winners.withColumns(expected_columns))


def test_connected_components_handles_chains_stars_and_edge_cases(spark):
    chain = [f"chain {n:04}" for n in range(300)]
    star = ["hub", *map(str, range(500))]
    expected = [chain, star, ["", "😀"], ["x"]]
    edges = [*pairwise(chain), *(("hub", spoke) for spoke in star[1:])]
    edges += [("", "😀"), ("😀", ""), ("", "😀"), ("x", "x")]
    labels_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert values(components_df, "nodes") == sorted(map(sorted, expected))


def solve_absorption(spark, transitions: Counter, **options) -> dict[str, float]:
    """Return each state's success probability.

    ``transitions`` counts ``(state, target)`` pairs, where the target is either
    a state or an absorbing outcome (True for success, False for failure).
    """
    rows = {}
    for (state, target), count in transitions.items():
        key = (state, target if isinstance(target, str) else None)
        row = rows.setdefault(
            key, {"state": state, "next_state": key[1], "weight": 0, "won": 0}
        )
        row["weight"] += count
        row["won"] += count * (target is True)
    transitions_df = spark.createDataFrame(pa.Table.from_pylist(list(rows.values())))
    return dict(
        compute_absorption_probabilities(transitions_df, **options)
        .select("state", "chance")
        .collect()
    )


def test_absorption_handles_long_chains_and_nearly_closed_cycles(spark):
    chain = [f"step {n}" for n in range(3_000)]
    transitions = Counter(pairwise([*chain, "ping"]))
    transitions.update({("ping", "pong"): 10**6, ("pong", "ping"): 10**6})
    transitions.update({("ping", True): 1, ("ping", False): 3})
    probabilities = solve_absorption(spark, transitions)
    assert list(probabilities.values()) == pytest.approx([0.25] * 3_002, abs=1e-8)


def test_absorption_converges_quickly_on_two_state_cycle_with_rare_exits(spark):
    transitions = Counter({("a", "b"): 1_000, ("b", "a"): 1_000, ("a", "a"): 7})
    transitions.update(
        {
            (page, success): 1 if success else 3
            for page in "ab"
            for success in (True, False)
        }
    )
    assert solve_absorption(spark, transitions, max_passes=5) == pytest.approx(
        {"a": 0.25, "b": 0.25}
    )


def test_absorption_matches_direct_solution(spark):
    rng = random.Random(3)
    states = [f"s{n}" for n in range(30)]
    transitions = Counter()
    for _ in range(400):
        walk = rng.choices(states, k=rng.choice([1, 1, 1, 2]))
        transitions.update(pairwise([*walk, rng.random() < 0.3]))
    matrix = np.zeros((30, 30))
    successes = np.zeros(30)
    for (state, target), count in transitions.items():
        row = states.index(state)
        matrix[row, row] += count
        successes[row] += count * (target is True)
        if target in states:
            matrix[row, states.index(target)] -= count
    expected = dict(zip(states, np.linalg.solve(matrix, successes)))
    assert solve_absorption(spark, transitions) == pytest.approx(expected, abs=1e-10)


def test_absorption_converges_quickly_on_linear_chain(spark):
    transitions = Counter(pairwise([*map(str, range(200)), True]))
    probabilities = solve_absorption(spark, transitions, max_passes=3)
    assert probabilities == dict.fromkeys(map(str, range(200)), 1.0)


def test_absorption_handles_zero_successes_and_empty_input(spark):
    transitions = Counter([("a", "b"), ("b", "a"), ("a", False), ("b", False)])
    assert solve_absorption(spark, transitions) == {"a": 0.0, "b": 0.0}
    empty_df = spark.createDataFrame(
        [], "state string, next_state string, weight long, won long"
    )
    assert compute_absorption_probabilities(empty_df).collect() == []

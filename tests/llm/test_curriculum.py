import random
from collections import Counter

import numpy as np
import pytest

from eventmart.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    round_robin_schedule,
)
from eventmart.llm.queries import SOURCE_CURVES, source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, split_words

SCHEMA = "doc_id long, text string, source string"


def schedule(spark, curves: dict):
    return spark.createDataFrame(
        list(curves.items()), "source string, weights array<double>"
    )


def expected_source_allocation(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        capped |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_source_targets_are_capped_redistributed_and_met(spark, tmp_path, many_slices):
    rng = random.Random(1)
    doc_counts = {
        "hot": 900,
        "a": 2,
        "B": 60,
        "é": 45,
        "😀": 300,
        "￿": 70,
        "": 10,
        None: 200,
    }
    doc_sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, "w " * rng.randint(1, 30), source) for i, source in enumerate(doc_sources)
    ]
    rows += (
        [(*row, "B") for row in EDGE_CASE_TEXTS]
        + [(1, None, "silent")]
        + [(2, "a b", "hot")] * 500
    )
    documents(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = source_mix(spark, str(tmp_path)).collect()

    expected_rows = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    ]
    assert sort_rows((r.doc_id, r.source, r.size) for r in result) == sort_rows(
        expected_rows
    )
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = expected_source_allocation(source_sizes)
    for row in result:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.taken <= 3 * row.size
            and abs(sampled_sizes[row.source] - row.target) <= 15
        )


def test_order_follows_weight_curves_regardless_of_partitioning(spark):
    curves = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "flat": [1.0],
        "off": [None, -1.0],
    }
    sources = [*curves, "unlisted"]
    docs = documents(spark, [(n, "a b c", sources[n % 5]) for n in range(1500)], SCHEMA)
    plan = plan_curriculum(docs, schedule(spark, curves))
    ordered_rows = apply_curriculum(docs, plan).collect()
    assert set(ordered_rows) <= set(docs.collect())
    for progress in np.linspace(0.1, 1, 10):
        expected = {
            "fading": 2 * progress - progress**2,
            "late": max(2 * progress - 1, 0) ** 2,
            "flat": progress,
        }
        prefix_counts = Counter(
            row.source for row in ordered_rows[: round(500 * sum(expected.values()))]
        )
        assert all(
            abs(prefix_counts[name] - 500 * expected.get(name, 0)) <= 1.5
            for name in sources
        )
    repartitioned_plan = plan_curriculum(docs.repartition(3), schedule(spark, curves))
    assert sorted(repartitioned_plan.collect()) == sorted(plan.collect())


def test_long_document_is_not_truncated(spark):
    docs = documents(spark, [(1, "word " * 500_000, None)], SCHEMA)
    (row,) = plan_curriculum(docs, schedule(spark, {None: [1.0]}), budget=2).collect()
    assert (row.size, row.positions) == (500_000, [0.25, 0.75])


def test_empty_input_produces_empty_curriculum(spark):
    docs = documents(spark, [], SCHEMA)
    plan = plan_curriculum(docs, round_robin_schedule(docs, SOURCE_CURVES))
    assert apply_curriculum(docs, plan).collect() == []

"""Test that packed rows round-trip through a shuffle unchanged."""

import pytest
from pyspark.sql.functions import array, lit, timestamp_micros

from eventmart.operators.dedup import deduplicate_events
from eventmart.operators.flatten import flatten
from eventmart.operators.packing import shuffle_packed
from eventmart.operators.spread import plan_partitions
from eventmart.schema import BACKFILL_LAYOUT, EVENT_KEY, OVERWRITE_LAYOUT
from eventmart.sources.feeds import FeedTables
from eventmart.tables.partitioned import TASK
from tests.compare import assert_same_rows
from tests.shuffles import large_inputs

# These strings, including the malformed ones, are synthetic test data.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "null",
    "NaN",
    '"\\\n\x00',
    "é 𝄞",
    "\x1e",
    "a\x1fb",
    "\x1f",
    "x" * 2**21,
]
EDGE_CASE_BYTES = [
    None,
    b"\xff",
    b"\xc3",
    b"\xef\xbf\xbd",
    b"\xed\xa0\x80",
    *map(str.encode, EDGE_CASE_TEXTS),
]


def packed_round_trip(df):
    return shuffle_packed(df, lambda packed_df: packed_df.repartition(2))


def test_round_trip_preserves_string_bytes(spark):
    pairs = [
        pair
        for value in EDGE_CASE_BYTES
        for pair in [(value, b"plain"), (b"plain", value)]
    ]
    binary_df = spark.createDataFrame(pairs, "alone BINARY, listed BINARY")
    string_df = binary_df.selectExpr(
        "array(string(listed)) AS listed", "string(alone) AS `al.one`"
    )
    result_df = packed_round_trip(string_df).selectExpr(
        "binary(`al.one`) AS alone", "binary(listed[0]) AS listed"
    )
    assert_same_rows(result_df, binary_df)


def test_round_trip_preserves_nulls_and_numbers_in_arrays(spark):
    numbers = [
        (-(2**63), -0.0),
        (2**63 - 1, float("nan")),
        (0, float("-inf")),
        (1, 5e-324),
    ]
    arrays = [
        None,
        [],
        [None],
        [(None, None)],
        [("", (None, None))],
        [("k", n) for n in numbers],
    ]
    data_type = "ARRAY<STRUCT<key STRING, value STRUCT<whole BIGINT, real DOUBLE>>>"
    df = spark.createDataFrame(
        [(entries,) for entries in arrays], f"entries {data_type}"
    )
    df = df.withColumn("instants", array(timestamp_micros(lit(1))))
    assert_same_rows(packed_round_trip(df), df)


@pytest.mark.parametrize("layout", [BACKFILL_LAYOUT, OVERWRITE_LAYOUT, EVENT_KEY])
def test_packed_dedup_matches_unpacked_without_redundant_columns(
    spark, awkward_dir, tmp_path, layout
):
    flat_df = flatten(FeedTables(spark, awkward_dir).both())
    with large_inputs(spark, tmp_path) as log:
        deduplicated_df = deduplicate_events(
            flat_df, layout, spread=plan_partitions(flat_df)
        ).drop(TASK)
        assert_same_rows(deduplicated_df, deduplicate_events(flat_df, layout))
    (plan,) = log.plans_with("_packed")
    (projection,) = [line for line in plan.splitlines() if " AS _apart" in line]
    assert not ("event_params" in projection and "page_location" in projection)

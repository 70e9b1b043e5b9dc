from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from eventmart.functions import dates, params, ratios
from tests.rows import make_delivery, param, values, write_feeds


def evaluate(spark, *expressions) -> list:
    return list(spark.range(1).select(*expressions).first())


def test_parse_compact_date_accepts_only_valid_ascii_yyyymmdd(spark):
    invalid_dates = ["20230229", "20241301", "00000101"]
    invalid_dates += ["", "2024011", "2024-01-01", " 20240101", "20240101\n"]
    inputs = [
        lit(text).cast("string")
        for text in ["20240229", None, "２０２４０１０１", *invalid_dates]
    ]
    valid_result, *invalid_results = evaluate(
        spark, *map(dates.parse_compact_date, inputs)
    )
    assert valid_result == date(2024, 2, 29)
    assert set(invalid_results) == {None}


def test_utc_date_and_hour_handle_pre_epoch_timestamps(spark):
    timestamps = [
        lit(micros).cast("long") for micros in (-1, 0, dates.MICROS_PER_DAY - 1)
    ]
    days = [dates.utc_date(timestamp_micros(micros)) for micros in timestamps]
    hours = [
        unix_micros(dates.utc_hour(micros)) / dates.MICROS_PER_HOUR
        for micros in timestamps
    ]
    assert evaluate(spark, *days) == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
    ]
    assert evaluate(spark, *hours) == [-1, 0, 23]


def test_percentages_round_half_away_from_zero(spark):
    numerators_df = spark.range(-2_000, 2_001)
    percents_df = numerators_df.select(
        "id", ratios.rounded_percent(numerators_df.id, lit(2_000))
    )
    for numerator, percent in percents_df.collect():
        assert percent == float(
            (Decimal(numerator) / 20).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )


def test_ratio_equal_to_threshold_is_neither_above_nor_below(spark):
    denominator = lit(10**18)
    numerators = [lit(3 * 10**17 + delta) for delta in (-1, 0, 1)]
    below = evaluate(
        spark,
        *(ratios.ratio_below(numerator, denominator, 0.3) for numerator in numerators),
    )
    above = evaluate(
        spark,
        *(ratios.ratio_above(numerator, denominator, 0.3) for numerator in numerators),
    )
    assert (below, above) == ([True, False, False], [False, False, True])


def test_param_lookup_uses_first_match_without_type_fallback(spark, tmp_path):
    cases = {
        "absent": [param("other", "x")],
        "empty": [],
        "null": None,
        "repeated": [None, param(None), param("k", "first"), param("k", "second", 2)],
        "wrong slot": [param("k", number=5), param("k", "later")],
    }
    rows = [
        make_delivery(0, name, event_params=entries) for name, entries in cases.items()
    ]
    params_col = col("event_params")
    result = (
        write_feeds(spark, tmp_path, rows)
        .daily()
        .select(
            "user_pseudo_id",
            params.text_param(params_col, "k").alias("text"),
            params.integer_param(params_col, "k").alias("number"),
        )
    )
    assert values(result) == [
        ("absent", None, None),
        ("empty", None, None),
        ("null", None, None),
        ("repeated", "first", None),
        ("wrong slot", None, 5),
    ]


def test_strict_lookup_raises_only_if_requested_key_is_duplicated(spark, tmp_path):
    entries = [param("twice", "a"), param("twice", "b"), param("once", "c")]
    daily_df = write_feeds(
        spark, tmp_path, [make_delivery(0, event_params=entries)]
    ).daily()
    assert values(
        daily_df.select(params.text_param(daily_df.event_params, "once", strict=True))
    ) == ["c"]
    with pytest.raises(SparkRuntimeException, match="twice occurs more than once"):
        daily_df.select(
            params.text_param(daily_df.event_params, "twice", strict=True)
        ).collect()

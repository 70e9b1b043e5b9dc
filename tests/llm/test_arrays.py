from bisect import bisect_left
from itertools import accumulate

from pyspark.sql.functions import col

from eventmart.llm.arrays import count_below, running_totals
from eventmart.llm.documents import split_by_bloom_filter


def test_count_below_and_running_totals_across_array_lengths(spark):
    arrays = [
        [n // 3 for n in range(length)] for length in [*range(20), 63, 64, 65, 1024]
    ]
    cases = [(numbers, value) for numbers in arrays for value in (-1, 0, 2, 5, 21, 999)]
    numbers = col("numbers")
    result_df = spark.createDataFrame(cases, "numbers array<long>, value long").select(
        "*", count_below(numbers, col("value")), running_totals(numbers)
    )
    for input_array, value, num_below, totals in result_df.collect():
        assert num_below == bisect_left(input_array, value)
        assert totals == list(accumulate(input_array))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), "id"
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 100_000 - unmatched_df.count() < 10_100

"""Array expressions that Spark lacks, built from its higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""
    return aggregate(
        _binary_search_steps(sorted_array),
        lit(0),
        lambda low, step: when(
            get(sorted_array, low + step - 1) < value, low + step
        ).otherwise(low),
    )


def running_totals(values: Column) -> Column:
    """Compute inclusive prefix sums in O(log n) passes."""

    def add_shifted(sums: Column, step: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - step), lit(0)))

    return let(
        values, lambda array: aggregate(_binary_search_steps(array), array, add_shifted)
    )


def _binary_search_steps(array: Column) -> Column:
    """Return descending powers of two that sum to at least the array's size."""
    max_exponent = floor(log2(size(array) + 1)).cast("int")
    exponents = sequence(max_exponent, lit(0), lit(-1))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )

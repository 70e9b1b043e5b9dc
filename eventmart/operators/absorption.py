"""The chance that a random walk over observed transitions ends in success.

The chances x solve (I - P) x = b, where P holds the shares of the transitions and b those of
outright success. The solver is BiCGSTAB (van der Vorst, 1992), which also settles nearly closed
loops in a few passes. Its vectors are the columns of a table with a row per state, a product with
the matrix is a join and an aggregate, and only dot products are collected, in the same job.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from eventmart.operators.joins import join_group_aggregates
from eventmart.runtime import materialize, store


def compute_absorption_probabilities(
    transitions: DataFrame, tolerance: float = 1e-12, max_passes: int = 2_000
) -> DataFrame:
    """Each ``state`` with its total ``weight`` and its ``chance`` of ending in success.

    ``transitions`` has one row per ``state`` and ``next_state`` with its ``weight``. A null
    ``next_state`` ends the walk, and ``won`` is the part of that weight which ends in success.
    No state's equation is off by more than ``tolerance``.
    """
    transitions = store(_compress_linear_paths(materialize(transitions)))
    # Staying on a state changes no chance, so shares are taken of the weight that leaves it.
    leaves = ~col("state").eqNullSafe(col("next_state"))
    states = transitions.groupBy("state").agg(
        *_weight_sums(), F.sum(when(leaves, col("weight"))).alias("leaving")
    )
    moves = transitions.filter("state != next_state")
    shares = materialize(
        join_group_aggregates(
            moves, states.select("state", "leaving"), "state"
        ).selectExpr("state", "next_state", "weight / leaving AS share")
    )
    outright = coalesce(col("won") / col("leaving"), lit(0.0))
    vectors = states.select("state", "weight", outright.alias("b"), lit(0.0).alias("x"))
    vectors = materialize(vectors.withColumn("r", col("b")))

    passes = _iterate_until_limit(max_passes)
    # The solver's own residual drifts, so it starts again from the true one until that is small.
    for attempt in passes:
        vectors = _with_matrix_product(
            _refine_solution(vectors, shares, tolerance, attempt, passes), shares, "x"
        )
        vectors = materialize(
            vectors.selectExpr("state", "weight", "b", "x", "b - product AS r")
        )
        if _max_abs(vectors, "r") <= tolerance:
            break
    chance = F.round(least(greatest("x", lit(0.0)), lit(1.0)), 13)
    return vectors.select("state", "weight", chance.alias("chance"))


def _iterate_until_limit(limit: int) -> Iterator[int]:
    yield from range(limit + 1)
    raise ArithmeticError(f"the chances did not settle in {limit} passes")


def _refine_solution(
    vectors: DataFrame,
    shares: DataFrame,
    tolerance: float,
    seed: int,
    passes: Iterator[int],
) -> DataFrame:
    """Improve ``x`` until its residual ``r`` has shrunk by ``tolerance`` or the method stalls."""
    # A random shadow residual avoids the breakdowns that walks without loops cause otherwise.
    shadow = xxhash64(lit(seed), "state") / 2.0**63
    x, r, p, v, s, t = map(col, "xrpvst")
    goal = tolerance * _max_abs(vectors, "r")
    vectors = vectors.withColumn("p", r)
    for _ in passes if goal else ():
        vectors = _with_matrix_product(vectors, shares, "p").withColumnRenamed(
            "product", "v"
        )
        vectors, (rho, shadow_v) = _materialize_with_sums(
            vectors, shadow * r, shadow * v
        )
        if not (rho and shadow_v):
            break
        alpha = rho / shadow_v
        vectors = vectors.withColumns({"x": x + alpha * p, "s": r - alpha * v})
        vectors = _with_matrix_product(vectors, shares, "s").withColumnRenamed(
            "product", "t"
        )
        vectors, (s_s, t_s, t_t, shadow_t) = _materialize_with_sums(
            vectors, s * s, t * s, t * t, shadow * t
        )
        if s_s**0.5 <= goal or not t_s:
            break
        omega, beta = t_s / t_t, -shadow_t / shadow_v
        vectors = vectors.withColumns(
            {
                "x": x + omega * s,
                "r": s - omega * t,
                "p": s - omega * t + beta * (p - omega * v),
            }
        ).drop("v", "s", "t")
    return vectors.select("state", "weight", "b", "x")


def _with_matrix_product(vectors: DataFrame, shares: DataFrame, name: str) -> DataFrame:
    """Add the ``product`` of I - P and one column. A hub's terms are summed before the shuffle."""
    values = vectors.select(col("state").alias("next_state"), name)
    onward = shares.join(values, "next_state").selectExpr(
        "state", f"-share * {name} AS product"
    )
    terms = vectors.withColumn("product", col(name)).unionByName(
        onward, allowMissingColumns=True
    )
    sums = [
        expr(f"sum({column}) AS {column}")
        for column in terms.columns
        if column != "state"
    ]
    return terms.groupBy("state").agg(*sums)


def _materialize_with_sums(
    vectors: DataFrame, *terms: Column
) -> tuple[DataFrame, list[float | None]]:
    """Materialize the vectors, and add up each term while their rows are being written."""
    sums = {f"sum_{number}": F.sum(term) for number, term in enumerate(terms)}
    seen = Observation()
    stored = materialize(
        vectors.observe(seen, *(sums[name].alias(name) for name in sums))
    )
    return stored, [seen.get[name] for name in sums]


def _max_abs(vectors: DataFrame, name: str) -> float:
    return vectors.agg(F.max(F.abs(name))).first()[0] or 0.0


def _compress_linear_paths(transitions: DataFrame) -> DataFrame:
    """Point each transition past the states that have only one way on, which changes no chance.

    A crawler's trail of unique pages would otherwise take a pass per page. Here the distance
    skipped doubles with every join.
    """
    corridors = materialize(
        transitions.groupBy("state")
        .agg(count("*").alias("ways"), F.max("next_state").alias("next_state"))
        .filter("ways = 1 AND next_state IS NOT NULL")
        .drop("ways")
    )

    def jump(rows: DataFrame) -> DataFrame:
        joined = rows.join(corridors.toDF("next_state", "beyond"), "next_state", "left")
        return joined.withColumn("next_state", coalesce("beyond", "next_state"))

    for _ in range(corridors.count().bit_length()):
        jumped = store(jump(corridors))
        corridors = jumped.select("state", "next_state")
        if jumped.filter("beyond IS NOT NULL").isEmpty():
            break
    return jump(transitions).groupBy("state", "next_state").agg(*_weight_sums())


def _weight_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("weight", "won")]

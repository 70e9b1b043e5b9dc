"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each
node takes the label of its neighbour with the lowest hash, which shrinks every component by a
constant factor. A chain of any length is fully contracted in a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from eventmart.runtime import materialize, store


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    The label is an arbitrary node of the component. Every join has materialized inputs, so
    adaptive query execution can split the skewed partitions of high-degree nodes.
    """
    edges = store(edges)
    label_mappings = []
    for iteration in count():
        # Using each seed twice lets a hub with the lowest label absorb all of its neighbours.
        label_mappings.append(
            materialize(_min_neighbour_labels(edges, seed=iteration // 2))
        )
        edges = store(_contract_edges(edges, label_mappings[-1]))
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*ranked).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["name"].alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = edges.join(labels.toDF("a", "new_a"), "a").join(
        labels.toDF("b", "new_b"), "b"
    )
    return (
        relabelled.filter("new_a != new_b")
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )

"""Partition exact set comparisons into load-balanced tiles that each fit in one task.

A *comparison group* (the ``arena`` column) holds sets that are compared pairwise. Each group is
split into blocks, and a tile is a pair of blocks. Buckets that share members are merged into one
group, so two sets that collide in many bands are compared only once. Merging a long chain of small
buckets has a cost quadratic in its length, so the buckets are kept as separate groups whenever that
shuffles fewer shingles.
"""

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventmart.operators.components import connected_components
from eventmart.operators.joins import join_group_aggregates
from eventmart.runtime import materialize

TILE = ("arena", "low", "high")

_TILES_PER_TASK = 2
# Below this size, the extra shuffle cost outweighs the gain in parallelism.
_MIN_SETS_PER_BLOCK = 64


def plan_tiles(
    nodes: DataFrame, bucket_members: DataFrame, block_shingles: int
) -> DataFrame:
    """Return one row per ``node`` and ``TILE``, with the node's ``star`` and ``block``.

    ``nodes`` has each ``node``'s ``star`` and ``size``; ``bucket_members`` has each ``bucket``'s
    nodes and its ``first`` node. Any two members of a bucket are compared in some tile, unless they
    are in the same star cluster. A group's last blocks are reserved for its largest star cluster
    and do not need to be compared with each other.
    """
    assignments, sizes = _assign_comparison_groups(
        nodes, bucket_members, block_shingles
    )
    block_sets = _balanced_block_size(sizes)
    main_blocks, other_blocks = (
        greatest(
            _num_blocks(side, block_shingles), F.ceil(col(f"{side}_sets") / block_sets)
        )
        for side in ("main", "other")
    )
    in_main = col("star") == col("main")
    node_hash = xxhash64("node")
    block = when(in_main, other_blocks + pmod(node_hash, main_blocks)).otherwise(
        pmod(node_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1
    )
    return (
        assignments.join(sizes, "arena")
        .select("arena", "node", "star", block.alias("block"), explode(paired_blocks))
        .withColumns({"low": least("block", "col"), "high": greatest("block", "col")})
        .drop("col")
    )


def _assign_comparison_groups(
    nodes: DataFrame, bucket_members: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the assignments (one row per node and ``arena``) and their ``_group_sizes``."""
    components = connected_components(
        bucket_members.select("node", "first").distinct().toDF("a", "b")
    )
    assignments = materialize(nodes.join(components.toDF("node", "arena"), "node"))
    sizes = materialize(_group_sizes(assignments, "arena"))
    if sizes.filter(col("other_size") > block_shingles).isEmpty():
        return assignments, sizes

    main_blocks, other_blocks = (
        _num_blocks(side, block_shingles).cast("double") for side in ("main", "other")
    )
    shuffle_cost = col("main_size") * other_blocks + col("other_size") * (
        main_blocks + other_blocks
    )
    by_bucket = materialize(
        assignments.join(bucket_members.select("bucket", "node"), "node")
    )
    split_costs = (
        _group_sizes(by_bucket, "arena", "bucket")
        .groupBy("arena")
        .agg(F.sum(shuffle_cost).alias("apart"))
    )
    split_flags = sizes.join(split_costs, "arena").select(
        "arena", (col("apart") < shuffle_cost).alias("split")
    )
    group_id = when(col("split"), col("bucket")).otherwise(col("arena"))
    reassigned = join_group_aggregates(by_bucket, split_flags, "arena").withColumn(
        "arena", group_id
    )
    assignments = materialize(reassigned.select(*assignments.columns).distinct())
    return assignments, materialize(_group_sizes(assignments, "arena"))


def _group_sizes(assignments: DataFrame, *keys: str) -> DataFrame:
    """Count the shingles and sets in each group's largest star cluster (``main``) and the rest."""
    star_sizes = assignments.groupBy(*keys, "star").agg(
        F.sum("size").alias("size"), count("*").alias("sets")
    )
    largest = F.max(struct("size", "star", "sets"))
    return star_sizes.groupBy(*keys).agg(
        largest["star"].alias("main"),
        *(largest[name].alias(f"main_{name}") for name in ("size", "sets")),
        *(
            (F.sum(name) - largest[name]).alias(f"other_{name}")
            for name in ("size", "sets")
        ),
    )


def _num_blocks(side: str, block_shingles: int) -> Column:
    """Return how many blocks a group's ``main`` or ``other`` side needs to fit in memory."""
    return F.ceil(col(f"{side}_size") / block_shingles)


def _balanced_block_size(sizes: DataFrame) -> int:
    """Return the number of sets per block that balances comparisons across tiles.

    With only a memory limit, one task could end up comparing 100,000 short texts pairwise.
    """
    other_sets = col("other_sets")
    num_pairs = (
        sizes.agg(F.sum(other_sets * (other_sets / 2 + col("main_sets")))).first()[0]
        or 0
    )
    num_tasks = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        ceil(sqrt(num_pairs / (_TILES_PER_TASK * num_tasks))), _MIN_SETS_PER_BLOCK
    )

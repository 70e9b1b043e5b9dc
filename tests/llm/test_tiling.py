from collections import defaultdict
from itertools import combinations, product

import pyarrow as pa

from eventmart.llm.tiling import plan_tiles

SET_SIZE = 10


def build_tiles(
    spark, buckets: list[range], block_shingles: int, star=lambda node: node
) -> list:
    """Plan tiles and return the node sets of each tile's low and high blocks."""
    nodes = [
        {"node": node, "star": star(node), "size": SET_SIZE}
        for node in set().union(*buckets)
    ]
    memberships = [
        {"bucket": -1 - i, "node": node, "first": members[0]}
        for i, members in enumerate(buckets)
        for node in members
    ]
    dfs = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (nodes, memberships)
    )
    tiles = defaultdict(lambda: (set(), set()))
    for row in plan_tiles(*dfs, block_shingles).collect():
        for block_nodes, block in zip(
            tiles[row.arena, row.low, row.high], (row.low, row.high)
        ):
            if row.block == block:
                block_nodes.add(row.node)
    return list(tiles.values())


def compared_pairs(tiles: list) -> set[tuple[int, int]]:
    return {
        (min(pair), max(pair)) for low, high in tiles for pair in product(low, high)
    }


def count_shuffled_sets(tiles: list) -> int:
    return sum(len(low | high) for low, high in tiles)


def test_long_chain_of_small_buckets_has_linear_shuffle_cost(spark):
    chain = [range(start, start + 4) for start in range(0, 600, 3)]
    repeated_buckets = [range(1_000, 1_005)] * 48
    tiles = build_tiles(spark, chain + repeated_buckets, block_shingles=10 * SET_SIZE)
    candidates = {
        pair
        for members in chain + repeated_buckets
        for pair in combinations(members, 2)
    }
    assert candidates <= compared_pairs(tiles)
    assert count_shuffled_sets(tiles) < 2.5 * 600


def test_skewed_star_is_split_and_compared_only_with_external_nodes(spark):
    external_nodes = range(3)
    tiles = build_tiles(
        spark, [range(900)] * 4, 30 * SET_SIZE, star=lambda node: min(node, 3)
    )
    assert set(product(external_nodes, range(3, 900))) <= compared_pairs(tiles)
    assert max(len(low | high) for low, high in tiles) < 60
    assert count_shuffled_sets(tiles) < 1_000


def test_many_short_texts_are_split_across_tasks_even_if_they_fit_in_one(
    spark, many_slices
):
    tiles = build_tiles(spark, [range(800)], block_shingles=10**6)
    assert set(combinations(range(800), 2)) <= compared_pairs(tiles)
    assert len(tiles) >= many_slices
    assert max(len(low | high) for low, high in tiles) < 200

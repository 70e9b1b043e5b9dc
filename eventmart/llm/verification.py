"""Exact Jaccard verification of sets that share a bucket, without materializing candidate pairs.

A bucket may hold a third of the corpus, so the work is reduced in three steps, none of which can
lose a connection between two members of a bucket:

1. Compare each set with the most central set in its buckets. Sets that meet the threshold form a
   *star cluster* around that center. A bucket contained in one cluster is resolved, which handles
   most near-duplicate groups.
2. Prune sets that share too few shingles with other clusters. This eliminates buckets whose members
   collided only because of a common passage.
3. Split the remaining sets into blocks of bounded size, which tasks compare two at a time. Only
   this step is quadratic, and only in the number of texts in a bucket that nearly match each other.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, coalesce, col, explode, struct, when

from eventmart.llm.chunks import offsets, concat_ranges
from eventmart.llm.tiling import TILE, plan_tiles
from eventmart.operators.components import connected_components
from eventmart.operators.joins import join_group_aggregates
from eventmart.runtime import materialize

_PARITY_WORDS = 16


def confirmed_components(
    members: DataFrame, sets: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Return each ``node``'s connected ``component``, linking similar nodes that share a bucket.

    ``members`` has ``bucket``, ``crowd`` (the bucket size) and ``node``; ``sets`` has each
    ``node``'s ``shingles``. Both should be materialized so that skewed joins on them can be split.
    """
    stars = materialize(_assign_star_clusters(members, sets, min_percent))
    unresolved = materialize(_filter_multi_star_buckets(members.join(stars, "node")))
    candidates = materialize(
        _prune_by_overlap_bound(sets.join(stars, "node"), unresolved, min_percent)
    )
    if candidates.isEmpty():
        return stars.toDF("node", "component")
    bucket_members = _filter_multi_star_buckets(
        unresolved.join(candidates, "node", "semi")
    )
    tiles = plan_tiles(candidates, bucket_members, block_shingles).join(sets, "node")

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_percent)

    edges = tiles.groupBy(*TILE).applyInArrow(link_tile, "a long, b long")
    joined = stars.join(
        connected_components(edges).toDF("star", "component"), "star", "left"
    )
    return joined.select("node", coalesce("component", "star").alias("component"))


def _meets_jaccard_threshold(overlap, size, other_size, min_percent: int):
    """Check whether Jaccard similarity is at least ``min_percent``. Accepts columns or arrays."""
    return 100 * overlap >= min_percent * (size + other_size - overlap)


def _assign_star_clusters(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Set each node's ``star`` to the most central node in its buckets if similar, else itself."""
    most_central = F.max(struct(col("reach"), col("node").alias("centre")))
    centrality = members.groupBy("node").agg(F.sum("crowd").alias("reach"))
    bucket_centers = (
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(most_central.alias("leader"))
    )
    node_centers = (
        join_group_aggregates(members, bucket_centers, "bucket")
        .groupBy("node")
        .agg(F.max("leader")["centre"].alias("centre"))
    )
    pairs = node_centers.join(sets, "node").join(
        sets.toDF("centre", "others"), "centre"
    )
    overlap = F.size(array_intersect("shingles", "others")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.size("shingles"), F.size("others"), min_percent
    )
    is_own_center = (col("node") == col("centre")) | ~is_similar
    star = when(is_own_center, col("node")).otherwise(col("centre"))
    return pairs.select("node", star.alias("star"))


def _filter_multi_star_buckets(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple stars, with each bucket's ``first`` node."""
    members = members.select("bucket", "node", "star")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("first"), (F.min("star") != F.max("star")).alias("mixed")
    )
    return members.join(materialize(buckets.filter("mixed").drop("mixed")), "bucket")


def _prune_by_overlap_bound(
    sets: DataFrame, unresolved: DataFrame, min_percent: int
) -> DataFrame:
    """Keep unresolved nodes that share enough shingles with other stars to reach the threshold."""
    # Compute the size before exploding, or every exploded row would carry the full array.
    sized_sets = sets.join(unresolved, "node", "semi").withColumn(
        "size", F.size("shingles")
    )
    shingles = sized_sets.select(
        "node", "star", "size", explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("star") != F.max("star")).alias("mixed")
    )
    shared_shingles = materialize(shingle_flags.filter("mixed").select("shingle"))
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "semi")
        .groupBy("node", "star", "size")
        .count()
    )
    can_match = _meets_jaccard_threshold(
        col("count"), col("size"), col("count"), min_percent
    )
    return shared_counts.filter(can_match).drop("count")


def _link_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return enough edges between stars to connect every similar pair across the tile's blocks."""
    sets = tile["shingles"].combine_chunks()
    shingles = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    starts = offsets(sizes)
    parity = _parity_bits(shingles, sizes)
    vocabulary, codes = np.unique(shingles, return_inverse=True)
    in_probe = np.zeros(len(vocabulary), bool)
    block = tile["block"].to_numpy()
    labels = tile["star"].to_numpy().copy()
    is_pending = block == tile["high"].to_numpy()
    for probe in np.flatnonzero(block == tile["low"].to_numpy()):
        is_pending[probe] = False
        size = sizes[probe]
        size_mask = _meets_jaccard_threshold(
            np.minimum(size, sizes), size, sizes, min_percent
        )
        candidates = np.flatnonzero(is_pending & size_mask & (labels != labels[probe]))
        hamming_distance = np.bitwise_count(parity[candidates] ^ parity[probe]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (size + sizes[candidates] - hamming_distance) // 2
        candidates = candidates[
            _meets_jaccard_threshold(max_overlap, size, sizes[candidates], min_percent)
        ]
        if not len(candidates):
            continue
        probe_codes = codes[starts[probe] : starts[probe + 1]]
        in_probe[probe_codes] = True
        hits = in_probe[codes[concat_ranges(starts[candidates], sizes[candidates])]]
        in_probe[probe_codes] = False
        overlap = np.add.reduceat(hits, offsets(sizes[candidates])[:-1], dtype=np.int64)
        matched_labels = np.unique(
            labels[
                candidates[
                    _meets_jaccard_threshold(
                        overlap, size, sizes[candidates], min_percent
                    )
                ]
            ]
        )
        labels[np.isin(labels, matched_labels)] = labels[probe]
    # Link each star directly to its component label to avoid long chains in connected components.
    stars, first_rows = np.unique(tile["star"].to_numpy(), return_index=True)
    return pa.table({"a": stars, "b": labels[first_rows]}).filter(
        stars != labels[first_rows]
    )


def _parity_bits(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a parity bitmap for each set, in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    parity = np.zeros(len(sizes) * _PARITY_WORDS, np.uint64)
    word_indices = (
        np.repeat(np.arange(len(sizes)) * _PARITY_WORDS, sizes)
        + (shingles >> 6) % _PARITY_WORDS
    )
    np.bitwise_xor.at(
        parity, word_indices, np.uint64(1) << (shingles & 63).astype(np.uint64)
    )
    return parity.reshape(-1, _PARITY_WORDS)

"""A BM25 inverted index that uses block-max WAND to retrieve all entries above a score threshold.

Follows Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011), with
blocks aligned to the same entry ranges in every posting list. The threshold is fixed rather than
raised by a top-k heap, so the search can be vectorized across queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    log1p,
    sort_array,
    struct,
)

from eventmart.llm.chunks import offsets, split_by_budget, concat_ranges, run_starts
from eventmart.operators.joins import join_group_aggregates

# Scores are fixed-point integers so that sums are exact. This is the score of a full match.
SCORE_SCALE = 1 << 30

_BLOCK_ENTRIES = 4
_BLOCKS_PER_BATCH = 1 << 17


def with_term_weights(
    entries: DataFrame, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Add ``weights``, the BM25 ``weight`` of each distinct ``term`` in an entry's ``terms``.

    ``entries`` should be materialized, and have a unique ``entry`` number and no empty ``terms``.
    """
    n_entries, mean_length = entries.agg(count("*"), avg(F.size("terms"))).first()
    term_counts = (
        entries.withColumn("length", F.size("terms"))
        .select("entry", "length", explode("terms").alias("term"))
        .groupBy("entry", "length", "term")
        .count()
    )
    doc_freq = count("*")
    idf = term_counts.groupBy("term").agg(
        log1p((n_entries - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    length_norm = k1 * (1 - b + b * col("length") / lit(mean_length))
    weight = col("idf") * col("count") * (k1 + 1) / (col("count") + length_norm)
    weight_array = sort_array(collect_list(struct("term", weight.alias("weight"))))
    weights = (
        join_group_aggregates(term_counts, idf, "term")
        .groupBy("entry")
        .agg(weight_array.alias("weights"))
    )
    return entries.join(weights, "entry")


@dataclass(frozen=True)
class BlockMaxIndex:
    """Concatenated posting lists, split into blocks that each store their maximum impact.

    Term IDs index into ``vocabulary``, and a posting is encoded as ``term * size + entry``. Impacts
    are BM25 weights normalized by the entry's total, so one threshold works for any entry length.
    """

    size: int
    vocabulary: np.ndarray
    postings: np.ndarray
    impacts: np.ndarray
    term_max: np.ndarray
    term_blocks: np.ndarray
    block_max: np.ndarray
    block_range: np.ndarray
    block_postings: np.ndarray

    @classmethod
    def build(
        cls, entry: np.ndarray, hashes: np.ndarray, weight: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from parallel arrays of zero-based entry IDs, word hashes and weights."""
        size = int(entry.max()) + 1
        vocabulary, term = np.unique(hashes, return_inverse=True)
        impacts = np.ceil(
            weight / np.bincount(entry, weight)[entry] * SCORE_SCALE
        ).astype(np.int64)
        order = np.lexsort((entry, term))
        term = term[order]
        entry = entry[order]
        impacts = impacts[order]
        block_starts = run_starts(term * size + entry // _BLOCK_ENTRIES)
        return cls(
            size=size,
            vocabulary=vocabulary,
            postings=term * size + entry,
            impacts=impacts,
            term_max=np.maximum.reduceat(impacts, run_starts(term)),
            term_blocks=offsets(np.bincount(term[block_starts])),
            block_max=np.maximum.reduceat(impacts, block_starts).astype(np.float64),
            block_range=entry[block_starts] // _BLOCK_ENTRIES,
            block_postings=np.append(block_starts, len(term)),
        )

    def terms_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 if it is out of vocabulary."""
        term = np.minimum(
            np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1
        )
        return np.where(self.vocabulary[term] == hashes, term, -1)

    def search(
        self, query: np.ndarray, term: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, normalized score) for every match scoring at least ``min_score``.

        ``query`` and ``term`` are parallel ID arrays; pairs may be unsorted or duplicated.
        """
        threshold = max(min_score * SCORE_SCALE, 1)
        pairs = np.sort(query << 32 | term)
        pairs = pairs[run_starts(pairs)]
        query, term = pairs >> 32, pairs & 0xFFFFFFFF
        can_match = (np.bincount(query, self.term_max[term]) >= threshold)[query]
        query, term = query[can_match], term[can_match]

        starts = run_starts(query)
        bounds = np.append(starts, len(query))
        n_ranges = -(-self.size // _BLOCK_ENTRIES)
        n_blocks = np.diff(self.term_blocks)[term]
        blocks_per_query = np.add.reduceat(n_blocks, starts)
        for first, end in split_by_budget(
            blocks_per_query + n_ranges, _BLOCKS_PER_BATCH
        ):
            batch = slice(bounds[first], bounds[end])
            # A lane is a (query, entry range) pair. Block-max upper bounds prune most lanes.
            block = concat_ranges(self.term_blocks[term[batch]], n_blocks[batch])
            lane = np.repeat(
                np.arange(end - first) * n_ranges, blocks_per_query[first:end]
            )
            lane += self.block_range[block]
            active = (np.bincount(lane, self.block_max[block]) >= threshold)[lane]
            for hit, entry, score in self._wand(lane[active], block[active], threshold):
                yield int(query[starts[first + hit // n_ranges]]), entry, min(
                    score / SCORE_SCALE, 1
                )

    def _wand(
        self, lane: np.ndarray, block: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Run WAND with one cursor per block, scoring only each lane's pivot entries."""
        cursor = self.block_postings[block]
        while len(lane):
            entry = self.postings[cursor] % self.size
            order = np.argsort(lane * self.size + entry)
            lane = lane[order]
            block = block[order]
            cursor = cursor[order]
            entry = entry[order]
            starts = run_starts(lane)
            n_cursors = np.diff(starts, append=len(lane))

            # The pivot is the first entry whose cumulative upper bound reaches the threshold.
            upper_bound = offsets(self.block_max[block])
            can_match = (
                upper_bound[1:] - np.repeat(upper_bound[starts], n_cursors) >= threshold
            )
            pivots = np.minimum.reduceat(np.where(can_match, entry, self.size), starts)
            pivot = np.repeat(pivots, n_cursors)

            pivot_posting = self.postings[cursor] - entry + pivot
            before_pivot = np.flatnonzero((entry < pivot) & (pivot < self.size))
            cursor[before_pivot] = np.searchsorted(
                self.postings, pivot_posting[before_pivot]
            )
            on_pivot = self.postings.take(cursor, mode="clip") == pivot_posting
            scores = np.add.reduceat(
                self.impacts.take(cursor, mode="clip") * on_pivot, starts
            )
            hit = scores >= threshold
            yield from zip(
                lane[starts][hit].tolist(), pivots[hit].tolist(), scores[hit].tolist()
            )

            cursor += on_pivot
            active = (pivot < self.size) & (cursor < self.block_postings[block + 1])
            lane = lane[active]
            block = block[active]
            cursor = cursor[active]

"""Text shingling and circulant MinHash signatures with LSH banding.

Follows Li and Li, "C-MinHash: improving minwise hashing with circulant permutation" (ICML 2022).
An initial permutation maps the shingles onto a ring. Coordinate k of the signature is their minimum
under a second permutation that is circularly shifted by k positions, so a shingle's values for all
coordinates form one contiguous slice of a single lookup table.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from xxhash import xxh3_64_digest, xxh3_64_intdigest, xxh3_128_digest

from eventmart.llm.chunks import CachingWordEncoder, map_text_chunks, run_starts

_RING_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes a MinHash sketch of a text's set of ``shingle_words``-word shingles.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with too few words forms
    a single shingle. Shingles are stored as 64-bit hashes. Two sets with Jaccard similarity s share
    no band with probability (1 - s**band_rows)**bands: by default 2 in a million at 0.75.
    """

    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    def sketch(self) -> Column:
        """Return the shingle set ``digest``, ``n_shingles`` and per-band buckets of ``text``."""

        def sketch_chunk(texts: pa.Array) -> pa.Array:
            sets = list(self.shingle_sets(texts))
            sizes = pa.array([len(shingles) for shingles in sets], pa.int64())
            buckets = _to_int64_list_array(
                [self._buckets(shingles) for shingles in sets]
            )
            return pa.StructArray.from_arrays(
                [_hash_shingle_sets(sets), sizes, buckets],
                ["digest", "n_shingles", "bands"],
            )

        return map_text_chunks(
            sketch_chunk, "struct<digest: binary, n_shingles: long, bands: array<long>>"
        )

    def full_set(self) -> Column:
        """Return all distinct shingle hashes of the ``text`` column."""
        return map_text_chunks(
            lambda texts: _to_int64_list_array(self.shingle_sets(texts)), "array<long>"
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in sorted order."""
        word_hashes, bounds = self._words(pc.ascii_lower(texts))
        rolling_hashes = word_hashes
        for offset in range(1, self.shingle_words):
            rolling_hashes = (
                rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
            )
        for start, end in pairwise(bounds.tolist()):
            if end - start >= self.shingle_words:
                shingles = np.sort(rolling_hashes[start : end - self.shingle_words + 1])
                yield shingles[run_starts(shingles)]
            elif end > start:
                yield np.array(
                    [xxh3_64_intdigest(word_hashes[start:end].tobytes())], np.uint64
                )
            else:
                yield word_hashes[:0]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        # Initial permutation: XOR and multiplying by an odd number are bijective on 64-bit integers.
        positions = (
            (shingles ^ np.uint64(self.seed)) * _HASH_MULTIPLIER >> 64 - _RING_BITS
        ).view(np.int64)
        min_hashes = np.full(self.bands * self.band_rows, 1 << _RING_BITS, np.int32)
        for start in range(0, len(positions), _SHINGLES_PER_BATCH):
            values = self._shifts[positions[start : start + _SHINGLES_PER_BATCH]]
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return min_hashes

    def _buckets(self, shingles: np.ndarray) -> np.ndarray:
        bands = (
            self.signature(shingles)
            .reshape(self.bands, self.band_rows)
            .astype(np.uint64)
        )
        return ((bands + 1) * self._band_factors).sum(axis=1)

    @cached_property
    def _shifts(self) -> np.ndarray:
        """A view in which entry (i, k) is the second permutation at ring position i + k."""
        ring = (
            np.random.default_rng(self.seed)
            .permutation(1 << _RING_BITS)
            .astype(np.int32)
        )
        width = self.bands * self.band_rows
        return sliding_window_view(np.concatenate([ring, ring[: width - 1]]), width)

    @cached_property
    def _band_factors(self) -> np.ndarray:
        shape = (self.bands, self.band_rows)
        return np.random.default_rng(self.seed).integers(
            1 << 64, size=shape, dtype=np.uint64
        )

    @cached_property
    def _words(self) -> CachingWordEncoder:
        # Skip the cache: rehashing a word costs no more than caching it.
        return CachingWordEncoder(
            lambda words: [xxh3_64_digest(word.encode()) for word in words], "<u8", 0
        )


def _hash_shingle_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )


def _to_int64_list_array(arrays: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([values.view(np.int64) for values in arrays], pa.list_(pa.int64()))

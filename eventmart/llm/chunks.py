"""Helpers for processing whole texts in size-bounded chunks within a Spark task."""

import gc
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from eventmart.llm.documents import text_or_empty

T = TypeVar("T")

CHUNK_BYTES = 1 << 22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def offsets(lengths) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=changed[1:])
    return np.flatnonzero(changed)


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each exceeding the budget by at most its last item."""
    return pairwise([*run_starts(offsets(costs)[:-1] // budget).tolist(), len(costs)])


def text_chunk_ranges(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    return split_by_budget(pc.binary_length(texts).to_numpy() + 64, chunk_bytes)


def strings(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array | list],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
    source: Column | None = None,
) -> Column:
    """Apply ``func`` to ``source`` in chunks; it must return one value per text.

    ``source`` must not contain nulls. It defaults to the ``text`` column, with nulls read as empty.
    """
    _set_default_batch_limit(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _with_memory_release(batches):
            for start, end in text_chunk_ranges(texts, chunk_bytes):
                yield pa.array(func(texts[start:end]), arrow_type)

    return apply_in_chunks(text_or_empty() if source is None else source)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with the same batch limit and memory release as ``map_text_chunks``."""
    _set_default_batch_limit(df.sparkSession)
    return df.mapInArrow(lambda batches: func(_with_memory_release(batches)), schema)


def _set_default_batch_limit(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as each batch has several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES * 3 // 4)


def _with_memory_release(batches: Iterator[T]) -> Iterator[T]:
    """Yield batches, periodically freeing memory so reused workers do not stay at peak usage."""
    for i, batch in enumerate(batches):
        if i % 8 == 0:
            gc.collect()
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
        yield batch


def cache_per_worker(spark: SparkSession, instance: T) -> Callable[[], T]:
    """Return a getter for one copy of ``instance`` per Python worker, so tasks share its caches."""
    worker_cache = spark.sparkContext.broadcast({})
    return lambda: worker_cache.value.setdefault("helper", instance)


class CachingWordEncoder:
    """Encodes texts as numbers word by word, caching each word's encoding.

    Texts are split on ASCII whitespace. ``convert`` returns each word's variable-length encoding
    as the bytes of a ``dtype`` array. Once the cache reaches ``memory_bytes``, no more words are
    added; frequent words should already be cached by then.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], Iterable[bytes]],
        dtype: str,
        memory_bytes: int = 32 << 20,
    ):
        self._convert = convert
        self._dtype = np.dtype(dtype)
        self._memory_bytes = memory_bytes
        self._words = pa.array([""])
        self._numbers = pa.array([b""])
        # Sorted hashes of the cached words, and the index of each in ``_words``.
        self._hashes = np.array([hash("")], np.int64)
        self._places = np.array([0], np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated encodings in text order, and each text's offsets into them."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_array = words.flatten().dictionary_encode()
        encodings = self._numbers_of(dict_array.dictionary).take(dict_array.indices)
        byte_offsets = offsets(pc.binary_length(encodings).to_numpy())[
            words.offsets.to_numpy()
        ]
        bounds = byte_offsets // self._dtype.itemsize
        return (
            np.frombuffer(encodings.buffers()[2] or b"", self._dtype, bounds[-1]),
            bounds,
        )

    def _numbers_of(self, words: pa.Array) -> pa.Array:
        hashes = np.fromiter(map(hash, strings(words)), np.int64, len(words))
        order = np.argsort(hashes)
        hashes = hashes[order]
        sorted_words = words.take(order)
        insert_at = np.searchsorted(self._hashes, hashes)
        hash_found = self._hashes.take(insert_at, mode="clip") == hashes
        indices = np.where(hash_found, self._places.take(insert_at, mode="clip"), 0)
        cache_misses = np.flatnonzero(
            pc.not_equal(self._words.take(indices), sorted_words)
        )
        indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = sorted_words.take(cache_misses)
        new_encodings = [
            pa.array(self._convert(strings(new_words[start:end])), pa.binary())
            for start, end in text_chunk_ranges(new_words, 1 << 15)
        ]
        encodings = pa.concat_arrays([self._numbers, *new_encodings])
        if (
            self._words.nbytes + new_words.nbytes + encodings.nbytes
            <= self._memory_bytes
        ):
            self._words, self._numbers = (
                pa.concat_arrays([self._words, new_words]),
                encodings,
            )
            self._hashes = np.insert(
                self._hashes, insert_at[cache_misses], hashes[cache_misses]
            )
            self._places = np.insert(
                self._places, insert_at[cache_misses], indices[cache_misses]
            )
        return encodings.take(indices[np.argsort(order)])

"""Language identification using rank-order profiles.

Follows Cavnar and Trenkle, "N-gram-based text categorization" (1994). A profile lists the most
frequent letter n-grams of a text or language, in descending frequency. Each document is assigned
the language whose profile has the smallest out-of-place distance from its own.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, pmod, row_number, xxhash64

from eventmart.llm.chunks import (
    map_batches,
    offsets,
    map_text_chunks,
    concat_ranges,
    run_starts,
    strings,
    text_chunk_ranges,
)
from eventmart.llm.documents import text_or_empty

UNDETERMINED = "und"

# Small enough for a chunk's n-grams to be sorted within the CPU cache.
_CHUNK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[language, i]`` is the rank of ``grams[i]``, or -1 if absent from that profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int

    def predict(self, doc_profile_size: int = 300) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, computed from ``text`` alone."""
        return map_text_chunks(
            lambda texts: self._classify(texts, doc_profile_size),
            "struct<lang_pred: string, score: double>",
            _CHUNK_BYTES,
        )

    def _classify(self, texts: pa.Array, doc_profile_size: int) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            text_ids, ngrams, ranks = _text_profiles(
                texts, self.longest_gram, doc_profile_size
            )
            distances = np.array(
                [
                    np.bincount(text_ids, penalties, len(texts))
                    for penalties in self._out_of_place(ngrams, ranks)
                ]
            )
            max_distances = np.bincount(text_ids, minlength=len(texts)) * self.size
            has_ngrams = max_distances > 0
            labels[has_ngrams] = np.array(self.languages, object)[
                distances.argmin(axis=0)[has_ngrams]
            ]
            scores[has_ngrams] = (
                1 - distances.min(axis=0)[has_ngrams] / max_distances[has_ngrams]
            )
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    def _out_of_place(
        self, ngrams: np.ndarray, doc_ranks: np.ndarray
    ) -> Iterator[np.ndarray]:
        indices = np.minimum(np.searchsorted(self.grams, ngrams), len(self.grams) - 1)
        in_vocab = self.grams[indices] == ngrams
        for language_ranks in self.ranks:
            expected_ranks = language_ranks[indices]
            rank_diffs = np.minimum(np.abs(expected_ranks - doc_ranks), self.size)
            yield np.where(in_vocab & (expected_ranks >= 0), rank_diffs, self.size)


def fit_profiles(
    docs: DataFrame, profile_size: int = 1000, max_n: int = 3, sample_size: int = 2000
) -> LanguageProfiles:
    """Fit a profile of ``profile_size`` n-grams for each value of ``lang``.

    Each language is fitted on a hash-based sample of up to about ``sample_size`` rows, deduplicated
    by text. Rows with a null ``lang`` or no letters are ignored. Only the final profiles are
    collected to the driver.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"),
        text_or_empty().alias("text"),
        xxhash64("doc_id", "text").alias("draw"),
    )
    # Safe to broadcast: one row per language, and the model holds a full profile for each anyway.
    lang_counts = broadcast(labelled.groupBy("lang").count())
    sample = labelled.join(lang_counts, "lang").filter(
        pmod("draw", "count") < sample_size
    )

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_chunk_ranges(batch["text"], 4 * _CHUNK_BYTES):
                labels = batch["lang"][start:end].dictionary_encode()
                texts = batch["text"][start:end]
                label_ids, ngrams, counts = _count_ngrams(
                    texts, labels.indices.to_numpy(), max_n
                )
                columns = [labels.dictionary.take(label_ids), ngrams, counts]
                yield pa.record_batch(columns, ["lang", "gram", "count"])

    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    distinct_texts = sample.select("lang", "text").distinct()
    top_ngrams = (
        map_batches(
            distinct_texts, count_batch_ngrams, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= profile_size)
        .toArrow()
    )
    languages, lang_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    vocab, ngram_indices = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(languages), len(vocab)), -1, np.int32)
    ranks[lang_indices, ngram_indices] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), vocab, ranks, profile_size, max_n)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, without a shuffle.

    The score is 1 when every n-gram has its expected rank and 0 when none is in the profile.
    Duplicate rows are preserved and texts are never truncated. Texts that are null or have no
    letters get ``und`` and 0, as do all texts if no language was fitted. Ties go to the language
    that sorts first by code point.
    """
    return docs.select("doc_id", profiles.predict().alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.6,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all fitted languages. Texts that are null or have no letters are
    dropped, as are all rows if no language was fitted.
    """
    target_languages = list(profiles.languages if languages is None else languages)
    prediction = profiles.predict()
    return docs.filter(
        prediction["lang_pred"].isin(target_languages)
        & (prediction["score"] >= min_score)
    )


def _letter_code_points(texts: pa.Array) -> np.ndarray:
    """Return lowercase code points, using 0 for non-letters and as a delimiter around texts."""
    code_points = np.frombuffer(
        " ".join(["", *strings(texts), ""]).encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if chr(code_point).isalpha():
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    return lowercase_lookup[code_points]


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray, max_n: int
) -> tuple[np.ndarray, ...]:
    """Return the group id, 32-bit hash and count of each distinct n-gram per group.

    ``group_ids`` has one entry per text. An n-gram never spans words, but may include the leading
    or trailing word boundary.
    """
    letters = _letter_code_points(texts)
    is_letter = letters > 0
    group_bits = np.repeat(
        group_ids.astype(np.int64) << 32, pc.utf8_length(texts).to_numpy() + 1
    )
    keys = []
    hashes = np.full(len(group_bits), _HASH_MULTIPLIER)
    inside_word = np.ones(len(group_bits), bool)
    for length in range(1, max_n + 1):
        last_chars = letters[length - 1 :][: len(group_bits)]
        count = len(last_chars)
        hashes = (hashes[:count] ^ last_chars) * _HASH_MULTIPLIER
        if length <= 2:
            is_valid = is_letter[:count] | (last_chars > 0)
        else:
            is_valid = inside_word = (
                inside_word[:count] & is_letter[length - 2 :][:count]
            )
        keys.append((group_bits[:count] | hashes)[is_valid])
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    return (
        distinct_keys >> 32,
        distinct_keys & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


def _text_profiles(
    texts: pa.Array, max_n: int, profile_size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and rank of each text's top n-grams, breaking ties by hash."""
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)), max_n)
    # Subtracting each count from its text's end offset sorts by text, then by descending count.
    ends = np.cumsum(np.bincount(text_ids, counts, len(texts)).astype(np.int64))
    sorted_keys = np.sort((ends[text_ids] - counts) << 32 | ngrams)
    distinct_counts = np.bincount(text_ids, minlength=len(texts))
    starts = offsets(distinct_counts)[:-1]
    top_indices = concat_ranges(starts, np.minimum(distinct_counts, profile_size))
    return (
        text_ids[top_indices],
        sorted_keys[top_indices] & 0xFFFFFFFF,
        top_indices - starts[text_ids[top_indices]],
    )

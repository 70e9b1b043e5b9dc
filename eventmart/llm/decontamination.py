"""Detection of test items that have leaked into training documents.

Items are indexed with BM25, and every passage of every document is run as a query. BM25 ignores
word order, so each candidate is then verified by the n-gram overlap of its question and its answer
with the passage. The documents are never shuffled.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_digest

from eventmart.llm.bm25 import BlockMaxIndex, with_term_weights
from eventmart.llm.chunks import CachingWordEncoder, offsets, map_text_chunks
from eventmart.llm.documents import (
    ROW_KEY,
    identity,
    prefiltered_left_join,
    pack_rows,
    text_or_empty,
)
from eventmart.runtime import materialize

# A term is a run of letters and digits, or a single character in scripts written without spaces.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}"
_TERM = regex.compile(
    rf"[[\p{{L}}\p{{M}}\p{{N}}]--[{_UNSPACED_SCRIPTS}]]+|[{_UNSPACED_SCRIPTS}]",
    regex.V1,
)

_MIN_STRIDE = 64
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, bm25_share: double, question_overlap: double,"
    " answer_overlap: double, first_word: long>>"
)

# The fields of a BlockMaxIndex, the indexed items, and the passage stride for their length.
_Index = tuple[dict, pa.Table, int]


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for deciding whether a passage contains a test item.

    The passage must score at least ``min_bm25_share`` of the item's own BM25 score. In addition,
    either the question and answer overlaps both reach ``min_overlap``, or the question overlap
    reaches ``min_question_alone``. Overlap is the fraction of words covered by n-grams of length
    ``phrase_words`` that also occur in the passage. Items shorter than ``min_item_words`` are
    skipped because they would match by chance.
    """

    min_bm25_share: float = 0.5
    min_overlap: float = 0.5
    min_question_alone: float = 0.8
    phrase_words: int = 3
    min_item_words: int = 5

    def confirm(self, question_overlap: float, answer_overlap: float) -> bool:
        both_match = min(question_overlap, answer_overlap) >= self.min_overlap
        return both_match or question_overlap >= self.min_question_alone

    def overlap(self, terms: list[int], passage: list[int]) -> float:
        n = min(self.phrase_words, len(terms))
        passage_ngrams = set(_ngrams(passage, n))
        starts = [
            i for i, ngram in enumerate(_ngrams(terms, n)) if ngram in passage_ngrams
        ]
        return len({i + offset for i in starts for offset in range(n)}) / max(
            len(terms), 1
        )


def prepare_question_items(items: DataFrame) -> DataFrame:
    """Tokenize items with an integer ``item_id``; a null ``question`` or ``answer`` is empty."""
    return items.select(
        col("item_id").cast("long"),
        _term_hashes("question").alias("question"),
        _term_hashes("answer").alias("answer"),
    )


def prepare_completion_items(
    items: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Tokenize each item's ``text``, using the last ``answer_fraction`` of it as the answer."""
    terms = col("terms")
    question_length = ceil(size(terms) * (1 - answer_fraction)).cast("int")
    return items.select("item_id", _term_hashes("text").alias("terms")).select(
        col("item_id").cast("long"),
        F.slice(terms, 1, question_length).alias("question"),
        F.slice(terms, question_length + 1, size(terms)).alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakThresholds = LeakThresholds(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Return one row per match between a row of ``docs`` and a prepared item.

    Each row has ``doc_id``, ``row_hash`` and ``item_id``, plus the best passage's ``bm25_share``,
    ``question_overlap``, ``answer_overlap`` and ``first_word``. Case, punctuation and whitespace
    are ignored. Passages cover texts of any length, and overlap so that an item always fits
    entirely within one. Null and empty texts never match, and items are deduplicated.

    Each index holds items of similar length. One scan of the documents searches as many indexes as
    fit in a broadcast of about ``index_words`` words; more items need more scans, which does not
    affect the result.
    """
    batches = _batch_indexes(_iter_indexes(items, rules, index_words), index_words)
    leak_columns = [
        _search_indexes(docs.sparkSession.sparkContext.broadcast(batch), rules)
        for batch in batches
    ]
    leak_dfs = [
        docs.select(*identity(), inline(leaks))
        for leaks in leak_columns or [array().cast(_LEAKS_SCHEMA)]
    ]
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and the maximum match scores for each row.

    Clean rows have no item IDs and scores of 0. Null IDs and duplicate rows are checked as usual.
    """
    score_columns = ["bm25_share", "question_overlap", "answer_overlap"]
    leaks_by_doc = (
        find_leaks(docs, items, **options)
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in score_columns),
        )
    )
    return prefiltered_left_join(docs.select(*identity()), leaks_by_doc).select(
        "doc_id",
        isnotnull("item_ids").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        *(coalesce(name, lit(0.0)).alias(name) for name in score_columns),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows for which ``find_leaks`` reports no match."""
    leaks = find_leaks(docs, items, **options).groupBy(*ROW_KEY).count()
    return (
        prefiltered_left_join(pack_rows(docs), leaks)
        .filter("count IS NULL")
        .select("row.*")
    )


def _iter_indexes(
    items: DataFrame, rules: LeakThresholds, index_words: int
) -> Iterator[tuple[int, _Index]]:
    """Yield (estimated word count, index) for each shard of similar-length items."""
    entries = materialize(
        items.select("item_id", "question", "answer")
        .distinct()
        .withColumn("terms", concat("question", "answer"))
        .filter(size("terms") >= max(rules.min_item_words, 1))
        .withColumn("entry", monotonically_increasing_id())
    )
    next_power_of_two = F.pow(lit(2), ceil(log2(size("terms")))).cast("int")
    stride_column = greatest(next_power_of_two, lit(_MIN_STRIDE))
    weighted = materialize(
        with_term_weights(entries).withColumn("stride", stride_column)
    )
    for stride, n_words in sorted(
        weighted.groupBy("stride").agg(F.sum(size("terms"))).collect()
    ):
        n_shards = -(-n_words // index_words)
        for shard in range(n_shards):
            in_shard = (col("stride") == stride) & (
                pmod(xxhash64("entry"), n_shards) == shard
            )
            table = weighted.filter(in_shard).drop("terms").toArrow()
            if table.num_rows:
                yield n_words // n_shards, _build_index(table, stride)


def _batch_indexes(
    indexes: Iterator[tuple[int, _Index]], index_words: int
) -> Iterator[list[_Index]]:
    batch, batch_words = [], 0
    for n_words, index in indexes:
        if batch and batch_words + n_words > index_words:
            yield batch
            batch, batch_words = [], 0
        batch.append(index)
        batch_words += n_words
    if batch:
        yield batch


def _build_index(table: pa.Table, stride: int) -> _Index:
    weights = table["weights"].combine_chunks()
    hashes, values = (field.to_numpy() for field in weights.flatten().flatten())
    index = BlockMaxIndex.build(
        weights.value_parent_indices().to_numpy(), hashes, values
    )
    return vars(index), table.select(["item_id", "question", "answer"]), stride


def _search_indexes(broadcast_indexes: Broadcast, rules: LeakThresholds) -> Column:
    """Return a column of the leaks found in ``text`` using a broadcast batch of indexes."""
    encoder = _build_term_encoder()

    def search(texts: pa.Array) -> list[list[tuple]]:
        hashes, bounds = encoder(texts)
        leaks = [[] for _ in range(len(texts))]
        for index in broadcast_indexes.value:
            for text_idx, leak in _find_verified_matches(index, hashes, bounds, rules):
                leaks[text_idx].append(leak)
        return leaks

    return map_text_chunks(search, _LEAKS_SCHEMA)


def _find_verified_matches(
    index: _Index, hashes: np.ndarray, bounds: np.ndarray, rules: LeakThresholds
) -> list[tuple[int, tuple]]:
    """Return (text index, leak) for the best verified passage of each text and item pair."""
    index_fields, items, stride = index
    best = {}
    candidates = _retrieve_candidates(
        BlockMaxIndex(**index_fields), hashes, bounds, stride, rules.min_bm25_share
    )
    for text_idx, start, entry, score in candidates:
        passage = hashes[bounds[text_idx] : bounds[text_idx + 1]][
            start : start + 2 * stride
        ].tolist()
        item_id, *parts = (column[entry].as_py() for column in items.columns)
        overlaps = [rules.overlap(part, passage) for part in parts]
        if rules.confirm(*overlaps):
            leak = (sum(overlaps), score, -start), (item_id, score, *overlaps, start)
            best[text_idx, entry] = max(
                leak, best.get((text_idx, entry), leak), key=lambda x: x[0]
            )
    return [(text_idx, leak) for (text_idx, _), (_, leak) in best.items()]


def _retrieve_candidates(
    index: BlockMaxIndex,
    hashes: np.ndarray,
    bounds: np.ndarray,
    stride: int,
    min_score: float,
) -> Iterator[tuple[int, int, int, float]]:
    """Query with each two-stride passage, yielding (text index, word offset, entry, score)."""
    lengths = np.diff(bounds)
    n_passages = np.maximum(-(-lengths // stride) - 1, 1)
    passage_offsets = offsets(n_passages)
    term = index.terms_of(hashes)
    in_vocab = np.flatnonzero(term >= 0)
    text_indices = np.repeat(np.arange(len(lengths)), lengths)[in_vocab]
    stride_idx = (in_vocab - bounds[text_indices]) // stride
    passages = [
        passage_offsets[text_indices]
        + np.clip(stride_idx - lag, 0, n_passages[text_indices] - 1)
        for lag in (0, 1)
    ]
    hits = index.search(np.concatenate(passages), np.tile(term[in_vocab], 2), min_score)
    for passage, entry, score in hits:
        text_idx = int(np.searchsorted(passage_offsets, passage, "right")) - 1
        yield text_idx, int(passage - passage_offsets[text_idx]) * stride, entry, score


def _term_hashes(column: str) -> Column:
    encoder = _build_term_encoder()

    def hash_terms(texts: pa.Array) -> pa.Array:
        hashes, bounds = encoder(texts)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), hashes)

    return map_text_chunks(hash_terms, "array<long>", source=text_or_empty(column))


def _build_term_encoder() -> CachingWordEncoder:
    return CachingWordEncoder(
        lambda words: [_hash_terms(word) for word in words], "<i8", 8 << 20
    )


def _hash_terms(word: str) -> bytes:
    normalized = unicodedata.normalize("NFKC", word).casefold()
    if normalized.isascii() and normalized.isalnum():
        return xxh3_64_digest(normalized.encode())
    return b"".join(
        [xxh3_64_digest(term.encode()) for term in _TERM.findall(normalized)]
    )


def _ngrams(terms: list[int], n: int) -> Iterator[tuple[int, ...]]:
    return zip(*(terms[offset:] for offset in range(n)))

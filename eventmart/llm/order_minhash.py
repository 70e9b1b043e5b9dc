"""Order MinHash document fingerprints, sensitive to both word order and word changes.

Follows Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit distance"
(2019). Each k-mer is tagged with its occurrence index, so repeats stay distinct. Each coordinate
takes the smallest few k-mers under a random ordering, sorts them by position and hashes the tuple.

The random orderings are rotations of one hash ring, each starting at a different offset. A text is
therefore sorted once rather than once per coordinate, and short texts leave no coordinate empty.
The whole computation is a single Spark expression.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from eventmart.llm.arrays import count_below, let

# Tokenize by word for scripts that precede Thai in Unicode, and by character from Thai onward,
# since many of those scripts are written without spaces.
_TOKEN = r"[\x21-\x{0DFF}]+|[^\x20\x09-\x0D]"

# Pack the hash (high bits) and text position (low bits) into one long, so a plain sort keeps both.
_POSITION_BITS = 27
_POSITION_MASK = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Signatures of ``coordinates`` tuples, each of ``tuple_size`` k-mers of ``k`` tokens."""

    k: int = 2
    tuple_size: int = 2
    coordinates: int = 64

    def signature(self, text: Column) -> Column:
        """Return an array of 32-bit hashes. A text with fewer than ``k`` tokens forms one k-mer."""
        tokens = regexp_extract_all(coalesce(text, lit("")), lit(_TOKEN), 0)
        return let(
            let(let(tokens, self._sorted_kmers), _hash_kmer_occurrences),
            self._coordinates,
        )

    def _sorted_kmers(self, tokens: Column) -> Column:
        def encode_kmer(start: Column) -> Column:
            return _pack(
                xxhash64(*(get(tokens, start + i) for i in range(self.k))), start
            )

        starts = sequence(lit(0), greatest(size(tokens) - self.k, lit(0)))
        return sort_array(transform(starts, encode_kmer))

    def _coordinates(self, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_kmers = (
                get(ring, (start + i) % size(ring)) for i in range(self.tuple_size)
            )
            in_text_order = sort_array(transform(array(*min_kmers), _unpack))
            return F.hash(in_text_order["hash"])

        ring_offsets = [
            (i << 64) // self.coordinates - (1 << 63) for i in range(self.coordinates)
        ]
        starts = transform(lit(ring_offsets), lambda offset: count_below(ring, offset))
        return transform(starts, hash_tuple)


def fingerprint_documents(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return ``doc_id`` and ``signature`` for every row, including duplicates, without a shuffle.

    Texts are never truncated, and null is treated as empty. Texts that differ only in the amount
    of whitespace have the same signature.
    """
    return docs.select("doc_id", minhash.signature(col("text")).alias("signature"))


def signature_similarity(signature: Column, other: Column) -> Column:
    """Return the fraction of equal coordinates: 1 for equal texts, lower as edit distance grows."""
    matches = zip_with(signature, other, lambda left, right: left == right)
    return size(array_remove(matches, False)) / size(signature)


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a string with eight hexadecimal digits per coordinate."""
    digits = transform(
        signature, lambda value: F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF))
    )
    return lower(array_join(transform(digits, lambda value: lpad(value, 8, "0")), ""))


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence index. Requires sorted input, so repeats are adjacent."""

    def hash_occurrence(entry: Column, index: Column) -> Column:
        kmer = entry.bitwiseAND(~_POSITION_MASK)
        occurrence = when(
            get(kmers, index - 1) >= kmer, index - count_below(kmers, kmer)
        ).otherwise(0)
        return _pack(xxhash64(kmer, occurrence), entry)

    return sort_array(transform(kmers, hash_occurrence))


def _pack(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(~_POSITION_MASK).bitwiseOR(
        position.bitwiseAND(_POSITION_MASK)
    )


def _unpack(entry: Column) -> Column:
    position = entry.bitwiseAND(_POSITION_MASK)
    kmer_hash = shiftright(entry, _POSITION_BITS)
    return struct(position.alias("position"), kmer_hash.alias("hash"))

import random
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from eventmart.llm.order_minhash import (
    OrderMinHash,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def compute_similarities(
    spark, pairs: list[tuple], method: OrderMinHash
) -> list[float]:
    similarity = signature_similarity(
        method.signature(col("a")), method.signature(col("b"))
    )
    rows = (
        spark.createDataFrame(pairs, "a string, b string").select(similarity).collect()
    )
    return [row[0] for row in rows]


def selected_tuples(text: str, method: OrderMinHash) -> list[tuple]:
    """Return the lowest-ranked k-mer occurrence hashes per permutation, sorting once for each."""

    def hash_parts(*parts: bytes) -> int:
        value = 42
        for part in parts:
            value = xxh64_intdigest(part, value)
        return value >> 27 << 27

    words = text.encode().split()
    occurrences = Counter()
    ring = []
    for pos in range(len(words) - method.k + 1):
        kmer = hash_parts(*words[pos : pos + method.k])
        ring.append(
            (
                pos,
                hash_parts(
                    struct.pack("<Q", kmer), struct.pack("<i", occurrences[kmer])
                ),
            )
        )
        occurrences[kmer] += 1
    tuples = []
    for coordinate in range(method.coordinates):
        origin = (coordinate << 64) // method.coordinates - 2**63
        lowest = sorted(ring, key=lambda entry: (entry[1] - origin) % 2**64)[
            : method.tuple_size
        ]
        tuples.append(tuple(value for _, value in sorted(lowest)))
    return tuples


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(1, tuple_size=3, coordinates=50)]
)
def test_similarity_matches_brute_force_tuple_selection(spark, method):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=rng.randint(5, 90))) for _ in range(120)]
    pairs = list(zip(texts[::2], texts[1::2]))
    expected = [
        sum(x == y for x, y in zip(*(selected_tuples(text, method) for text in pair)))
        for pair in pairs
    ]
    assert compute_similarities(spark, pairs, method) == [
        count / method.coordinates for count in expected
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = generate_text(1, 2000)
    words = text.split()
    variants = [
        text,
        " ".join(words[:1900] + generate_text(2, 100).split()),
        " ".join(words[:1000] + generate_text(2, 1000).split()),
        " ".join(words[1000:] + words[:1000]),
        f"{text} {text}",
        " ".join(reversed(words)),
        generate_text(3, 2000),
    ]
    actual = compute_similarities(
        spark, [(text, variant) for variant in variants], OrderMinHash(1, 2, 512)
    )
    assert actual == pytest.approx(
        [1, (19 / 21) ** 2, 1 / 9, 1 / 2, 1 / 4, 0, 0], abs=0.06
    )


def test_edge_case_signatures_are_full_length_and_match_only_for_equal_texts(spark):
    rows = [*EDGE_CASE_TEXTS, (1, "again " * 200_000), (2, "漢字" * 50 + "文")]
    result = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", signature_to_hex(col("signature")).alias("spelled")
    )
    signature_by_text = {}
    for (doc_id, text), row in zip(rows, result.collect(), strict=True):
        assert row.doc_id == doc_id and len(row.spelled) == 64 * 8
        assert (
            signature_by_text.setdefault((text or "").strip(), row.spelled)
            == row.spelled
        )
    assert len(set(signature_by_text.values())) == len(signature_by_text)
    assert fingerprint_documents(documents(spark, [])).collect() == []

import os
import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from eventmart.llm.chunks import CachingWordEncoder
from eventmart.llm.crc32c import crc32c
from eventmart.llm.encoding import TextEncoder
from eventmart.llm.queries import token_record_digests, word_encoder
from eventmart.llm.token_records import read_records, write_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_stored_rows,
)


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def encoder():
    return word_encoder()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def bitwise_crc32c(message: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in message:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (state & 1) * 0x82F63B78
    return state ^ 0xFFFFFFFF


def masked_crc32c(message: bytes) -> bytes:
    checksum = bitwise_crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def test_checksums_match_bitwise_reference():
    messages = [
        random.Random(n).randbytes(n)
        for n in (0, 1, 3, 127, 128, 129, 256, 5000, 70_001)
    ]
    assert crc32c(messages).tolist() == [
        bitwise_crc32c(message) for message in messages
    ]
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", " ", "́", "'s", "Σ", "<|endoftext|>"]
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, ids_of, texts):
    encoded = [
        np.frombuffer(ids, "<u2").tolist() for ids in encoder.encode(pa.array(texts))
    ]
    assert encoded == [ids_of(text) for text in texts]


def test_full_word_cache_does_not_change_results():
    caching_encoder = CachingWordEncoder(
        lambda words: [word.encode() for word in words], "u1", memory_bytes=2000
    )
    for seed in (1, 2, 1, 2):
        token_ids, _ = caching_encoder(pa.array([generate_text(seed, 100)]))
        assert token_ids.tobytes().decode() == generate_text(seed, 100).replace(" ", "")


def test_large_cached_word_is_not_copied_for_each_new_word():
    caching_encoder = CachingWordEncoder(lambda words: [b"."] * len(words), "u1")
    caching_encoder(pa.array([letter * 1_000_000 for letter in "abcdefgh"]))
    token_ids, _ = caching_encoder(pa.array([generate_text(1, 50_000)]))
    assert len(token_ids) == 50_000


def test_sample_digests_match_tokenizer(spark, sample_dir, ids_of, many_slices):
    expected, start = [], 0
    for row in sorted(
        read_stored_rows(sample_dir("sf0.001")), key=lambda row: row["doc_id"]
    ):
        ids = ids_of(row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert token_record_digests(spark, sample_dir("sf0.001")).collect() == expected


def test_edge_case_rows_round_trip_in_order_or_shuffled(
    spark, tmp_path, encoder, ids_of
):
    rows = [*EDGE_CASE_TEXTS, (5, generate_text(1, 200_000))]
    output_dir = str(tmp_path / "with a space")
    write_records(documents(spark, rows), output_dir, encoder)
    records = read_records(spark, output_dir).collect()
    assert sort_rows((r.doc_id, r.ids) for r in records) == sort_rows(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    assert [r.doc_id for r in records] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [r.start for r in records] == [
        0,
        *accumulate(r.n_tokens for r in records[:-1]),
    ]
    shuffled = read_records(spark, output_dir, shuffle_seed=1).collect()
    assert shuffled != records == sorted(shuffled, key=lambda r: r.start)
    assert shuffled == read_records(spark, output_dir, shuffle_seed=1).collect()


def test_framing_matches_spec_and_corruption_is_detected(
    spark, tmp_path, encoder, ids_of
):
    write_records(documents(spark, [(7, "hello")]), str(tmp_path), encoder)
    (shard,) = tmp_path.glob("*.records")
    payload = (
        struct.pack("<q?B", 7, True, 2) + np.array(ids_of("hello"), "<u2").tobytes()
    )
    length = struct.pack("<Q", len(payload))
    assert shard.read_bytes() == length + masked_crc32c(
        length
    ) + payload + masked_crc32c(payload)

    # The record is corrupted on purpose.
    shard.write_bytes(shard.read_bytes().replace(payload, payload[::-1]))
    with pytest.raises(PythonException, match="checksum"):
        read_records(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_records(documents(spark, []), str(tmp_path), encoder)


def test_whitespace_preserving_tokenizer_encodes_full_texts_with_wide_ids(
    spark, tmp_path
):
    vocab_path = vocabulary("byte_bpe_50k.json")
    with pytest.raises(ValueError):
        TextEncoder(vocab_path, end_id=0, by_word=True)
    write_records(
        documents(spark, [(1, "a  b\n")]),
        str(tmp_path),
        TextEncoder(vocab_path, 70_000),
    )
    expected = Tokenizer.from_file(vocab_path).encode("a  b\n").ids + [70_000]
    assert read_records(spark, str(tmp_path)).first().ids == expected


def test_empty_input_writes_no_records(spark, tmp_path, encoder):
    write_records(documents(spark, []), str(tmp_path), encoder)
    assert read_records(spark, str(tmp_path)).collect() == []

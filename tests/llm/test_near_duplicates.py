import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm import verification
from eventmart.llm.minhash import CirculantMinHash
from eventmart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from eventmart.llm.queries import near_duplicate_groups
from eventmart.llm.statements import NEAR_DUPLICATE_GROUPS
from tests.compare import assert_same_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    split_words,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    result = []
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, labels):
        ids = [
            member_id
            for (member_id, _), label in zip(rows, labels)
            if label == component
        ]
        min_id = min(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        result.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return sort_rows(result)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(2)}"
    return " ".join(words)


def test_signatures_estimate_similarity_and_bands_collide_at_threshold():
    minhash = CirculantMinHash()
    rng = np.random.default_rng(1)
    matches = []
    for _ in range(2000):
        shingles = rng.integers(2**64, size=80, dtype=np.uint64)
        matches.append(
            minhash.signature(shingles[:70]) == minhash.signature(shingles[10:])
        )
    assert np.mean(matches) == pytest.approx(0.75, abs=0.005)
    assert (
        np.reshape(matches, (-1, minhash.bands, minhash.band_rows))
        .all(axis=2)
        .any(axis=1)
        .all()
    )


def test_sample_matches_brute_force_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(conn.sql(NEAR_DUPLICATE_GROUPS).arrow())
    assert_same_table(
        near_duplicate_groups(spark, sample_dir("sf0.01")).toArrow(), expected
    )


def test_sparse_groups_chains_and_edge_cases_match_brute_force(spark):
    chain = generate_text(2, 400).split()
    boundary = generate_text(3, 44).split()
    long_text = generate_text(4, 60_000)
    texts = [
        *(
            apply_random_edits(generate_text(1, 120), seed, 1 + seed % 6)
            for seed in range(150)
        ),
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 10)),
        *(" ".join(boundary[:length]) for length in (44, 34)),
        " ".join(boundary[11:]),
        *[
            long_text,
            apply_random_edits(long_text, 1, 500),
            long_text[: len(long_text) // 2],
        ],
        *["Two Words", "two \n words", "É", "é"],
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS, (None, "two words")]
    result = group_near_duplicates(documents(spark, rows), block_shingles=3000)
    assert sort_rows(result.select(COLUMNS).collect()) == brute_force_near_duplicates(
        rows
    )


def test_bulk_duplicates_and_boilerplate_skip_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        verification, "plan_tiles", lambda *_: pytest.fail("pairs were compared")
    )
    texts = [
        *[generate_text(1, 50)] * 1000,
        *(f"{generate_text(2, 200)} page {i}" for i in range(1000)),
        *(f"{generate_text(3, 60)} {generate_text(100 + i, 40)}" for i in range(1000)),
    ]
    groups = group_near_duplicates(documents(spark, list(enumerate(texts))))
    assert sorted(row.doc_id for row in groups.filter("kept").collect()) == [
        0,
        1000,
        *range(2000, 3000),
    ]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    group = [(3, text), (1, f"{text} a"), (1, f"{text} b"), (None, text)]
    docs = documents(spark, group + EDGE_CASE_TEXTS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = [row[:2] for row in deduped_df.collect()]
    assert [doc_id for doc_id, doc_text in rows if text in (doc_text or "")] == [1]
    assert sort_rows(row for row in rows if row[0] != 1) == sort_rows(
        set(EDGE_CASE_TEXTS)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []

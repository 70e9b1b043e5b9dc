import math
import re
from collections import Counter

import numpy as np
import pytest

from eventmart.llm.bm25 import BlockMaxIndex, with_term_weights
from eventmart.llm.decontamination import (
    prepare_completion_items,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    prepare_question_items,
)
from eventmart.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_stored_rows,
)


def benchmark(spark, rows):
    return prepare_completion_items(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def test_term_weights_match_bm25_formula(spark):
    entries = [[1, 1, 2], [2, 3, 4, 5, 5, 5], [2]]
    entries_df = spark.createDataFrame(
        list(enumerate(entries)), "entry long, terms array<long>"
    )
    for row in with_term_weights(entries_df).collect():
        expected = {}
        for term, term_freq in Counter(row.terms).items():
            doc_freq = sum(term in terms for terms in entries)
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            expected[term] = (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.225 * len(row.terms)))
            )
        assert dict(row.weights) == pytest.approx(expected)


@pytest.mark.parametrize("min_share", [0.05, 0.3, 0.6, 0.999])
def test_block_max_search_matches_exhaustive_scoring(min_share):
    rng = np.random.default_rng(1)
    weights = rng.random((203, 60)) * (
        rng.random((203, 60)) < 1 / np.arange(1, 61) ** 0.7
    )
    query_matrix = rng.random((900, 60)) < rng.random((900, 1))
    entry_ids, word_ids = np.nonzero(weights)
    index = BlockMaxIndex.build(entry_ids, word_ids, weights[entry_ids, word_ids])
    query_ids, query_word_ids = np.nonzero(query_matrix)
    hits = sorted(index.search(query_ids, index.terms_of(query_word_ids), min_share))
    normalized_scores = query_matrix @ weights.T / weights.sum(axis=1)
    assert [hit[:2] for hit in hits] == list(
        zip(*np.nonzero(normalized_scores >= min_share))
    )
    assert np.allclose(
        [hit[2] for hit in hits], normalized_scores[normalized_scores >= min_share]
    )


def test_contamination_flags_match_substring_search_on_sample_data(spark, sample_dir):
    def normalize_text(row: dict) -> str:
        return " ".join(re.findall(r"\w+", row["text"].casefold()))

    input_dir = sample_dir("sf0.01")
    items = {
        row["item_id"]: normalize_text(row)
        for row in read_stored_rows(input_dir, "benchmark")
    }
    texts = {row["doc_id"]: normalize_text(row) for row in read_stored_rows(input_dir)}
    result = benchmark_contamination(spark, input_dir).collect()
    assert len(result) == len(texts) and any(row.contaminated for row in result)
    for row in result:
        expected_ids = {
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        }
        assert set(row.item_ids) == expected_ids and row.contaminated == bool(
            expected_ids
        )


def test_question_and_answer_overlap_are_scored_separately(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 4)
    words = question.split()
    items = spark.createDataFrame(
        [(1, question, answer), (2, generate_text(3, 12), None)],
        "item_id long, question string, answer string",
    )
    texts = [
        f"Q: {question.upper()}?\nAnswer: {answer}.",
        f"{question} and no answer",
        " ".join([*words[:20], answer]),
        generate_text(3, 12),
        " ".join(words[:20]),
        " ".join([*reversed(words), answer]),
        answer,
    ]
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))), prepare_question_items(items)
    )
    result = leaks.select(
        "doc_id", "item_id", "question_overlap", "answer_overlap"
    ).collect()
    assert sorted(result) == [
        (0, 1, 1, 1),
        (1, 1, 1, 0),
        (2, 1, 20 / 30, 1),
        (3, 2, 1, 0),
    ]


def test_finds_items_of_any_length_at_any_offset_with_multiple_indexes(spark):
    items = {
        n: generate_text(n, length) for n, length in enumerate([5, 20, 40, 64, 65, 300])
    }
    cases = [(n, offset) for n in items for offset in (0, 1, 63, 64, 65, 127, 500)] + [
        (1, 99_999)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(100, offset)} {items[n]} {generate_text(101, doc_id % 3 * 50)}",
        )
        for doc_id, (n, offset) in enumerate(cases)
    ]
    prepared_items = benchmark(spark, list(items.items()))
    result = flag_contaminated(
        documents(spark, rows), prepared_items, index_words=100
    ).collect()
    assert sorted(result) == [
        (doc_id, True, [n], 1, 1, 1) for doc_id, (n, _) in enumerate(cases)
    ]


def test_drops_only_contaminated_rows_with_edge_case_inputs(spark):
    item_text = generate_text(1, 20)
    null_id_text = generate_text(2, 20)
    items = benchmark(
        spark,
        [
            (1, item_text),
            (1, item_text),
            (None, null_id_text),
            (2, None),
            (3, "a"),
            (4, ""),
        ],
    )
    docs = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (9007, item_text),
            (None, item_text),
            (1, null_id_text),
            (1, null_id_text),
        ],
    )
    clean_docs = drop_contaminated(docs, items)
    assert sort_rows(clean_docs.collect()) == sort_rows(
        docs.collect()[: len(EDGE_CASE_TEXTS)]
    )
    assert flag_contaminated(documents(spark, []), items).collect() == []
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()


def test_mixed_length_items_use_single_pass_when_they_fit_in_broadcast(spark):
    texts = [
        generate_text(50 + i, length) for i, length in enumerate([20, 100, 200, 700])
    ]
    items = benchmark(spark, list(enumerate(texts)))
    rows = [(i, f"{generate_text(60 + i, 300)} {text}") for i, text in enumerate(texts)]
    docs = documents(spark, [*rows, (8, " ".join(texts)), (9, generate_text(70, 900))])
    expected = sorted(
        [(item, item) for item in range(4)] + [(8, item) for item in range(4)]
    )
    for index_words, expect_single_pass in [(2_000, True), (800, False)]:
        leaks = find_leaks(docs, items, index_words=index_words)
        assert (
            "Union" not in leaks._jdf.queryExecution().analyzed().toString()
        ) == expect_single_pass
        assert sorted(leaks.select("doc_id", "item_id").collect()) == expected

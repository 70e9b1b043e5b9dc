import zlib
from collections import Counter

import numpy as np
import pytest

from eventmart.llm import language
from eventmart.llm.language import fit_profiles, identify_languages, filter_by_language
from eventmart.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_stored_rows

SCHEMA = "doc_id long, text string, lang string"
ENGLISH = (
    "the weather in the north is rather cold and the nights there are getting longer"
)
GERMAN = (
    "das Wetter im Norden ist ziemlich kühl und die Nächte werden dort schon länger"
)


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, "sans nom", None),
        (4, None, "xx"),
    ]
    return fit_profiles(documents(spark, rows, SCHEMA))


def rank_ngrams(text: str, size: int) -> dict[int, int]:
    counts = Counter()
    for word in "".join(c.lower()[0] if c.isalpha() else " " for c in text).split():
        padded = f"\0{word}\0"
        ngrams = (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        counts.update(ngram_hash(ngram) for ngram in ngrams if ngram != "\0")
    ordered = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))
    return {ngram: rank for rank, ngram in enumerate(ordered[:size])}


def ngram_hash(ngram: str) -> int:
    value = multiplier = int(language._HASH_MULTIPLIER)
    for char in ngram:
        value = (value ^ ord(char)) * multiplier % 2**32
    return value


def test_scores_match_out_of_place_distance(spark, profiles, sample_dir):
    texts = [row["text"] for row in read_stored_rows(sample_dir("sf0.001"))[:40]]
    texts += ["A", EDGE_CASE_TEXTS[4][1]]
    lang_ranks = {"de": rank_ngrams(GERMAN, 1000), "en": rank_ngrams(ENGLISH, 1000)}
    for row in identify_languages(
        documents(spark, list(enumerate(texts))), profiles
    ).collect():
        doc_ranks = rank_ngrams(texts[row.doc_id], 300)
        dist, lang = min(
            (
                sum(
                    abs(ranks[g] - r) if g in ranks else 1000
                    for g, r in doc_ranks.items()
                ),
                lang,
            )
            for lang, ranks in lang_ranks.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - dist / 1000 / len(doc_ranks)),
        )


def test_held_out_documents_are_identified(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_dir("sf0.01"))
    }
    result = document_languages(spark, sample_dir("sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )


def test_every_edge_case_row_gets_a_prediction(spark, profiles):
    result = identify_languages(documents(spark, EDGE_CASE_TEXTS), profiles).collect()
    for (doc_id, text), row in zip(EDGE_CASE_TEXTS, result, strict=True):
        assert row.doc_id == doc_id and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, text or "")))


def test_long_text_is_not_truncated_and_ties_resolve_to_first_language(spark, profiles):
    rows = [(1, f"{ENGLISH} " * 500 + f"{GERMAN} " * 30_000), (2, "漢字")]
    long_row, unknown_row = identify_languages(
        documents(spark, rows), profiles
    ).collect()
    assert long_row.lang_pred == "de" and long_row.score > 0.6
    assert (unknown_row.lang_pred, unknown_row.score) == ("de", 0)


def test_filter_keeps_known_languages_and_preserves_columns(spark, profiles):
    docs = documents(
        spark, [(1, ENGLISH), (2, GERMAN), (3, "xqx jjq жизнь"), (4, None), (5, "7")]
    )
    assert filter_by_language(docs, profiles).collect() == docs.collect()[:2]
    assert (
        filter_by_language(docs, profiles, languages=["de"]).collect()
        == docs.collect()[1:2]
    )


def test_empty_profiles_predict_undetermined(spark):
    empty_df = documents(spark, [], SCHEMA)
    no_profiles = fit_profiles(empty_df)
    assert identify_languages(empty_df, no_profiles).collect() == []
    assert identify_languages(documents(spark, [(1, "a")]), no_profiles).collect() == [
        (1, "und", 0)
    ]

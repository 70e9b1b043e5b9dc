import random

import pytest

from eventmart.llm.line_runs import RunThreshold, delete_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    read_stored_rows,
)


def brute_force_line_runs(rows: list[tuple], threshold: RunThreshold) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        deleted = set()
        for start in range(len(nonblank)):
            for end in range(start + 1, min(start + 12, len(nonblank)) + 1):
                line_numbers, run = zip(*nonblank[start:end])
                if (
                    len(run) >= threshold.lines
                    or sum(map(len, run)) >= threshold.characters
                ):
                    deleted.update(line_numbers if run in seen else ())
                    seen.add(run)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        result.append(
            (doc_id, deduped_text, len(lines) if text else 0, sorted(deleted))
        )
    return result


@pytest.mark.parametrize(
    "long_run", [RunThreshold(), RunThreshold(4, 12), RunThreshold(1)]
)
def test_random_documents_match_brute_force(spark, long_run):
    rng = random.Random(1)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "bb",
        "ccc",
        "dddd",
        "e" * 7,
        "f" * 12,
        "g",
        "h",
        "i",
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(120)
    ]
    result = delete_repeated_runs(documents(spark, rows), long_run).collect()
    assert sorted(result) == brute_force_line_runs(rows, long_run)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_stored_rows(sample_dir("sf0.01"))
    ]
    result = delete_repeated_runs(documents(spark, rows)).collect()
    assert sorted(result) == brute_force_line_runs(rows, RunThreshold())


def test_preserves_edge_cases_and_keeps_only_first_occurrence_of_long_passage(spark):
    passage = generate_text(1, 51)
    long_text = "\n".join(map(str, range(50_000)))
    unchanged = [*EDGE_CASE_TEXTS, (1, passage), (1, passage), (3, long_text)]
    repeats = [
        (2, f"own\n{passage}"),
        (None, f"{passage}\nown"),
        (4, f"{long_text}\nown"),
        (5, "own\n" * 9),
    ]
    result = (
        delete_repeated_runs(documents(spark, unchanged + repeats))
        .select("doc_id", "text")
        .collect()
    )
    deduped = [(2, "own"), (None, "own"), (4, "own"), (5, "own\n")]
    assert sort_rows(result) == sort_rows(unchanged + deduped)


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(documents(spark, [])).collect() == []

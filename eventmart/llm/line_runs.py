"""Deduplicate runs of consecutive lines across the corpus using winnowing.

Winnowing is from Schleimer, Wilkerson and Aiken (SIGMOD 2003). In each minimal run that meets the
threshold, the line with the lowest hash is a fingerprint. The choice depends only on the run, so
all its occurrences are guaranteed to share it. Repeated fingerprints are extended in both
directions, and equal extensions are grouped rather than compared pairwise: even a line found in a
third of all documents costs only one row per document. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventmart.llm.arrays import let
from eventmart.llm.documents import (
    ROW_KEY,
    identity,
    prefiltered_left_join,
    text_or_empty,
)
from eventmart.operators.joins import join_null_safe
from eventmart.runtime import materialize


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size, in either ``lines`` or ``characters``, for a run to be deduplicated."""

    lines: int = 3
    characters: int = 200

    def holds_for(self, run: Column) -> Column:
        char_count = aggregate(run, lit(0), lambda acc, line: acc + line["length"])
        return (size(run) >= self.lines) | (char_count >= self.characters)


def delete_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_lines`` and 0-based ``deleted_lines`` per row.

    A line is deleted if and only if it is in a run that meets ``threshold`` and also starts earlier
    in the corpus: in a document with a smaller id, or earlier in the same document. Lines are split
    on line feeds and trimmed for comparison. Blank lines are ignored when matching and preserved.

    Null and empty texts are unchanged, and texts are never truncated. Null ids sort last, and ties
    on id are broken by a hash of the text. Duplicate rows are treated as one document, so they get
    the same result and are not deduplicated against each other.
    """
    doc_lines = materialize(
        docs.select(*identity(), _line_metadata(text_or_empty()).alias("lines"))
    )
    runs = materialize(
        _extend_seeds(_repeated_fingerprints(doc_lines, threshold), threshold)
    )
    texts = prefiltered_left_join(
        docs.select(*identity(), "text"), _find_duplicate_lines(runs)
    )

    def drop_deleted_lines(lines: Column) -> Column:
        indices = array_except(sequence(lit(0), size(lines) - 1), "deleted_lines")
        return array_join(transform(indices, lambda index: get(lines, index)), "\n")

    deduped_text = when(
        isnotnull("deleted_lines"), let(split("text", "\n"), drop_deleted_lines)
    )
    return texts.select(
        "doc_id",
        coalesce(deduped_text, "text").alias("text"),
        when(col("text") != "", size(split("text", "\n")))
        .otherwise(0)
        .alias("n_lines"),
        coalesce("deleted_lines", array()).alias("deleted_lines"),
    )


def _line_metadata(text: Column) -> Column:
    """Return the ``number``, ``hash`` and ``length`` of each non-blank line."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        line_hash = xxhash64(line).alias("hash")
        length = F.length(line).alias("length")
        return struct(line_number.alias("number"), line_hash, length)

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r")))
    return F.filter(transform(trimmed, to_line_struct), lambda line: line["length"] > 0)


def _repeated_fingerprints(doc_lines: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Join ``doc_lines`` with ``seeds``, the positions of fingerprints that occur more than once."""
    lines = col("lines")

    def find_min_hash_index(_: Column, start: Column) -> Column:
        runs = (
            F.slice(lines, start + 1, count + 1) for count in range(threshold.lines)
        )
        window = coalesce(
            *(when(threshold.holds_for(run), run["hash"]) for run in runs)
        )
        min_position = let(
            window, lambda hashes: array_position(hashes, array_min(hashes))
        )
        return start + min_position.cast("int") - 1

    def get_fingerprint(index: Column) -> Column:
        return struct(get(lines, index)["hash"].alias("fingerprint"), index.alias("at"))

    indices = array_distinct(array_compact(transform(lines, find_min_hash_index)))
    fingerprints = doc_lines.select(
        *ROW_KEY, inline(transform(indices, get_fingerprint))
    )
    duplicates = materialize(
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    seeds = (
        fingerprints.join(duplicates, "fingerprint", "semi")
        .groupBy(*ROW_KEY)
        .agg(collect_set("at").alias("seeds"))
    )
    return join_null_safe(doc_lines, seeds, ROW_KEY)


def _extend_seeds(seeded_docs: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return the ``run`` hash and line ``numbers`` of each qualifying run that contains a seed.

    Runs have at most ``threshold.lines`` lines. A longer match is covered by a chain of these
    runs, since each of its windows has its own fingerprint.
    """

    def get_covering_spans(seed: Column) -> Column:
        return array(
            *(
                struct((seed - offset).alias("first"), lit(count).alias("count"))
                for count in range(1, threshold.lines + 1)
                for offset in range(count)
            )
        )

    def to_run_struct(run: Column) -> Column:
        return struct(
            xxhash64(run["hash"]).alias("run"), run["number"].alias("numbers")
        )

    spans = F.filter(
        flatten(transform("seeds", get_covering_spans)),
        lambda span: span["first"].between(0, size("lines") - span["count"]),
    )
    runs = transform(
        spans, lambda span: F.slice("lines", span["first"] + 1, span["count"])
    )
    qualifying_runs = F.filter(runs, threshold.holds_for)
    return seeded_docs.select(
        *ROW_KEY, inline(transform(qualifying_runs, to_run_struct))
    )


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return ``deleted_lines`` per document, covering all but the first occurrence of each run."""
    position = struct(isnull("doc_id"), *ROW_KEY, col("numbers")[0])
    run_bounds = runs.groupBy("run").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    duplicate_runs = materialize(run_bounds.filter("first != last").drop("last"))
    return (
        runs.join(duplicate_runs, "run")
        .filter(position > col("first"))
        .select(*ROW_KEY, explode("numbers").alias("number"))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_set("number")).alias("deleted_lines"))
    )

"""Predefined queries over a directory containing the ``documents`` and ``benchmark`` tables."""

import os
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    sha2,
    size,
    transform,
)

from eventmart.llm.curriculum import plan_curriculum, round_robin_schedule
from eventmart.llm.decontamination import prepare_completion_items, flag_contaminated
from eventmart.llm.documents import read_table
from eventmart.llm.encoding import TextEncoder
from eventmart.llm.language import fit_profiles, identify_languages
from eventmart.llm.line_runs import delete_repeated_runs
from eventmart.llm.near_duplicates import group_near_duplicates
from eventmart.llm.pseudonyms import pseudonymize
from eventmart.llm.secret_scan import BASE_RULES, BlobLedger
from eventmart.llm.token_records import read_records, write_records
from eventmart.runtime import new_scratch_path

# Source weight curves with means of 1, 2 and 3: decreasing, peaking midway and increasing.
SOURCE_CURVES = ((1.5, 0.5), (1.5, 2.5, 1.5), (2.0, 4.0))

PSEUDONYM_KEY_SETTING = "spark.eventmart.pseudonyms.secret"
_EXAMPLE_KEY = "an example key that protects nothing"


def word_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Return the lowercasing word encoder from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return TextEncoder(
        os.path.join(vocab_dir, "word_bpe_49k.json"), end_id=2, by_word=True
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_record_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records in id order, then read back and checksum each record."""
    output_dir = new_scratch_path(spark, "token-records")
    write_records(read_table(spark, data_dir), output_dir, word_encoder(tokenizer_dir))
    return record_digests(spark, output_dir)


def record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the token offset, token count and CRC-32 of the ids for each record in ``folder``."""
    records = read_records(spark, folder, as_bytes=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents. The smallest id labels each group and is the one to keep."""
    groups = group_near_duplicates(read_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets: counts and a digest for the three base kinds, and all spans.

    Reuse the same ``ledger_dir`` across runs to scan incrementally.
    """
    ledger = BlobLedger(spark, ledger_dir or new_scratch_path(spark, "secret-ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(kinds: Sequence[str]) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir), ["doc_id"]).select(
        "doc_id",
        *(
            size(filter_findings([kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appeared earlier in the corpus."""
    result = delete_repeated_runs(read_table(spark, data_dir))
    return result.select(
        "doc_id", "text", "n_lines", size("deleted_lines").alias("n_deleted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matching items."""
    items = prepare_completion_items(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(read_table(spark, data_dir), items)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and curriculum positions, ordered by first use."""
    docs = read_table(spark, data_dir)
    plan = plan_curriculum(docs, round_robin_schedule(docs, SOURCE_CURVES))
    sampled_words = col("size") * size("positions")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "positions",
    ).orderBy(get("positions", 0).asc_nulls_last(), "doc_id")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the personal identifiers in each document using the session's configured key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _EXAMPLE_KEY)
    if key == _EXAMPLE_KEY:
        warnings.warn(f"anyone can undo these pseudonyms: set {PSEUDONYM_KEY_SETTING}")
    return pseudonymize(read_table(spark, data_dir), key.encode())

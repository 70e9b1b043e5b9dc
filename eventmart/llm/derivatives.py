"""Extraction of metadata (WAT) and plain-text (WET) records from WARC responses."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode_outer,
    lit,
    octet_length,
    regexp_extract_all,
    sha1,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from eventmart.llm import warc
from eventmart.llm.chunks import map_text_chunks, strings
from eventmart.llm.responses import RESPONSE_SCHEMA, parse_response


def derive_records(records: DataFrame) -> DataFrame:
    """Derive two records (``header``, ``block``) from each response, without a shuffle.

    The ``metadata`` record is JSON with all of the response's WARC and HTTP headers, its digests,
    and the page's title and links. The ``conversion`` record is the page's full text. Both
    reference the response in ``WARC-Refers-To`` and keep its URI and date; the conversion also
    references the metadata in ``WARC-Concurrent-To``. Record IDs are deterministic, so duplicate
    responses produce duplicate IDs.

    A non-text response, or one whose block is null or unparseable, produces only a metadata record
    stating the reason. An empty page produces an empty conversion. Fields missing from the response
    are omitted. Records of other types, or with a null header, are skipped.
    """
    responses = records.filter(warc.field("WARC-Type") == "response").select(
        "header", coalesce("block", lit(b"")).alias("block")
    )
    parsed = responses.select(
        "*",
        map_text_chunks(_parse_all, RESPONSE_SCHEMA, source=col("block")).alias("http"),
        warc.digest(col("block")).alias("digest"),
    )
    sources = parsed.select(
        warc.field("WARC-Record-ID").alias("source_id"),
        warc.field("WARC-Target-URI").alias("uri"),
        warc.field("WARC-Date").alias("date"),
        sha1(concat("header", "digest")).alias("origin"),
        create_map(
            lit("metadata"), _metadata(), lit("conversion"), col("http.text")
        ).alias("contents"),
    )
    # With a plain explode, Spark would infer a filter and re-parse every response to evaluate it.
    derived = (
        sources.select("*", explode_outer("contents").alias("kind", "content"))
        .filter("content IS NOT NULL")
        .withColumn("block", col("content").cast("binary"))
    )
    is_text = col("kind") == "conversion"
    fields = {
        "WARC-Type": col("kind"),
        "WARC-Record-ID": warc.record_id(col("kind"), col("origin")),
        "WARC-Refers-To": col("source_id"),
        "WARC-Concurrent-To": when(
            is_text, warc.record_id(lit("metadata"), col("origin"))
        ),
        "WARC-Target-URI": col("uri"),
        "WARC-Date": col("date"),
        "Content-Type": when(is_text, "text/plain; charset=utf-8").otherwise(
            "application/json"
        ),
    }
    return derived.select(warc.header(fields, col("block")).alias("header"), "block")


def build_derivatives(records: DataFrame, output_dir: str) -> DataFrame:
    """Write WAT and WET files for ``records`` to a new directory, and read them back."""
    warc.write_archives(derive_records(records), output_dir)
    return read_derivatives(records.sparkSession, output_dir)


def read_derivatives(spark: SparkSession, path: str) -> DataFrame:
    """Read WAT and WET records, with reference headers as columns and the block as text."""
    return warc.read_archives(spark, path).select(
        warc.field("WARC-Type").alias("record_type"),
        warc.field("WARC-Record-ID").alias("record_id"),
        warc.field("WARC-Refers-To").alias("refers_to"),
        warc.field("WARC-Concurrent-To").alias("concurrent_to"),
        warc.field("WARC-Target-URI").alias("target_uri"),
        warc.field("WARC-Block-Digest").alias("block_digest"),
        col("block").cast("string").alias("content"),
    )


def _parse_all(blocks: pa.Array) -> list[dict]:
    return [parse_response(block) for block in strings(blocks)]


def _metadata() -> Column:
    def parse_header_line(line: Column) -> Column:
        parts = split(line, r":[ \t]*", 2)
        return struct(parts[0].alias("name"), parts[1].alias("value"))

    lines = regexp_extract_all(
        "header", lit(r"\n([^\r\n:]+:[^\r\n]*(?:\r?\n[ \t].*)*)"), 1
    )
    payload = substr("block", col("http.payload_start") + 1)
    payload_digest = coalesce(warc.field("WARC-Payload-Digest"), warc.digest(payload))
    return to_json(
        struct(
            transform(lines, parse_header_line).alias("warc_headers"),
            col("digest").alias("block_digest"),
            octet_length("block").alias("block_length"),
            payload_digest.alias("payload_digest"),
            col("http.status").alias("http_status"),
            col("http.headers").alias("http_headers"),
            "http.title",
            "http.links",
            "http.problem",
        )
    )

"""Read and write Web ARChive (WARC) files, with one row per record.

A record consists of a ``header`` (the raw version line and named fields) and a binary ``block``.
Files are written with one gzip member per record, as crawlers and related tools expect.
"""

import io
import re
import string
import zlib
from collections.abc import Iterator, Mapping
from contextlib import ExitStack

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    sha1,
    substring,
    to_json,
    translate,
)

from eventmart.llm.arrays import let
from eventmart.llm.chunks import CHUNK_BYTES, map_batches, strings
from eventmart.llm.task_files import create_output_folder, create, open_file, part_name
from eventmart.runtime import materialize

# Metadata and plain text records are written to separate WAT and WET files.
_SUFFIXES = {"metadata": ".warc.wat.gz", "conversion": ".warc.wet.gz"}
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
# Spark's conv emits the base32hex alphabet, while WARC digests use standard base32.
_BASE32HEX_ALPHABET = string.digits + string.ascii_uppercase[:22]
_BASE32_ALPHABET = string.ascii_uppercase + "234567"


def field(name: str) -> Column:
    """Extract the first value of a named field from ``header``, or null if missing or empty."""
    value = regexp_extract("header", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def digest(content: Column) -> Column:
    """Return the base32-encoded SHA-1 of ``content``, prefixed with ``sha1:``."""

    def format_digest(hex_digest: Column) -> Column:
        parts = (
            conv(substring(hex_digest, i + 1, 10), 16, 32) for i in range(0, 40, 10)
        )
        encoded = concat(*(lpad(part, 8, "0") for part in parts))
        return concat(
            lit("sha1:"), translate(encoded, _BASE32HEX_ALPHABET, _BASE32_ALPHABET)
        )

    return let(sha1(content), format_digest)


def record_id(*names: Column) -> Column:
    """Return a name-based UUID that is deterministic across task retries and reruns."""
    name_hash = sha1(to_json(array(*names)))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def header(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC header from the non-null fields plus the block's digest and length."""
    block_fields = {
        "WARC-Block-Digest": digest(block),
        "Content-Length": octet_length(block),
    }
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value.cast("string"), r"[\r\n]", " "))
        for name, value in {**fields, **block_fields}.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""))


def write_archives(
    records: DataFrame, folder: str, compression_level: int = 1
) -> DataFrame:
    """Write records to a new folder with no shuffle; return each ``file`` and its ``n_records``."""
    output_uri = create_output_folder(records.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams, counts = {}, {}
        with ExitStack() as open_files:
            for batch in batches:
                for record_type, header_text, block in zip(
                    *map(strings, batch.columns)
                ):
                    name = part_name(_SUFFIXES.get(record_type, ".warc.gz"))
                    if name not in streams:
                        streams[name] = open_files.enter_context(
                            create(output_uri, name)
                        )
                    record = b"%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
                    streams[name].write(
                        zlib.compress(record, compression_level, wbits=31)
                    )
                    counts[name] = counts.get(name, 0) + 1
        if counts:
            yield pa.record_batch(
                {"file": list(counts), "n_records": list(counts.values())}
            )

    typed_records = records.select(field("WARC-Type").alias("kind"), "header", "block")
    return materialize(
        map_batches(typed_records, write_partition, "file string, n_records long")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file``, ``header`` and ``block`` of each record in plain or gzipped archives.

    Files are streamed, so they may be larger than memory. A corrupt file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in strings(batch["uri"])):
            for header_text, block in _iter_records(uri):
                rows.append(
                    {
                        "file": uri.rpartition("/")[2],
                        "header": header_text,
                        "block": block,
                    }
                )
                buffered_bytes += len(header_text) + len(block)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    listing = spark.read.format("binaryFile").load(path)
    uris = listing.select(col("_metadata.file_path").alias("uri"))
    return map_batches(uris, read_partition, "file string, header string, block binary")


def _iter_records(uri: str) -> Iterator[tuple[str, bytes]]:
    with open_file(uri) as file:
        is_gzipped = file.read_at(2, 0) == b"\x1f\x8b"
        file.seek(0)
        content = pa.CompressedInputStream(file, "gzip") if is_gzipped else file
        stream = io.BufferedReader(content, 1 << 20)
        for line in stream:
            if not line.strip():
                continue
            header_lines = [line]
            while (
                line.startswith(b"WARC/") and (next_line := stream.readline()).strip()
            ):
                header_lines.append(next_line)
            header_bytes = b"".join(header_lines)
            length = _CONTENT_LENGTH.search(header_bytes)
            if not length or len(block := stream.read(int(length[1]))) < int(length[1]):
                raise ValueError(f"{uri} has a damaged record: {header_bytes[:200]!r}")
            yield header_bytes.decode(errors="replace"), block

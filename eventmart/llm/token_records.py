"""Store token ids as length-delimited binary records, with an offset index for random access.

A folder holds ``part-N.records`` shards and an ``index`` Parquet table. Records use TFRecord
framing, and all numbers are little-endian::

    uint64 payload length | uint32 masked length CRC-32C | payload | uint32 masked payload CRC-32C

    payload: int64 doc_id | bool doc_id is not null | uint8 bytes per token id | token ids

The index has one row per record: ``doc_id``, ``file``, ``offset`` and ``length`` in bytes,
``n_tokens``, and ``start``, the total number of tokens in all preceding records.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from eventmart.llm.chunks import (
    CHUNK_BYTES,
    map_batches,
    offsets,
    cache_per_worker,
    split_by_budget,
    strings,
    text_chunk_ranges,
)
from eventmart.llm.crc32c import crc32c
from eventmart.llm.documents import text_or_empty
from eventmart.llm.encoding import TextEncoder
from eventmart.llm.task_files import (
    create_output_folder,
    create,
    folder_uri,
    open_file,
    part_name,
)
from eventmart.runtime import materialize

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
_MASK_DELTA = np.uint32(0xA282EAD8)
_INDEX_SCHEMA = (
    "doc_id long, file string, offset long, length long, n_tokens long, start long"
)


def write_records(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    sort_cols: Sequence[str] = ("doc_id",),
) -> None:
    """Tokenize each row's full text and write it to a new folder in ascending ``sort_cols`` order.

    Null text is treated as empty and produces only the end token. Nulls sort first, ties are broken
    by a hash of the text, and duplicate rows are preserved. The index is written last, so a folder
    without one is incomplete.
    """
    output_uri = create_output_folder(docs.sparkSession, folder)
    get_encoder = cache_per_worker(docs.sparkSession, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[a:b] for batch in batches for a, b in text_chunk_ranges(batch["text"])
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        file_name = part_name(".records")
        byte_offsets = [0]
        token_offsets = [0]
        with create(output_uri, file_name) as shard:
            for chunk in chain([first_chunk], chunks):
                sequences = get_encoder().encode(chunk["text"])
                headers = (
                    struct.pack(
                        _PAYLOAD_HEADER_FORMAT,
                        doc_id or 0,
                        doc_id is not None,
                        encoder.id_bytes,
                    )
                    for doc_id in chunk["doc_id"].to_pylist()
                )
                records = frame_records(
                    [header + ids for header, ids in zip(headers, sequences)]
                )
                shard.write(b"".join(records))
                byte_offsets = byte_offsets[-1] + offsets(
                    [len(record) for record in records]
                )
                token_offsets = token_offsets[-1] + offsets(
                    [len(ids) // encoder.id_bytes for ids in sequences]
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "file": [file_name] * len(records),
                        "offset": byte_offsets[:-1],
                        "length": np.diff(byte_offsets),
                        "n_tokens": np.diff(token_offsets),
                        "start": token_offsets[:-1],
                    }
                )

    keyed_docs = docs.select(
        F.struct(*sort_cols, xxhash64(text_or_empty())).alias("place"),
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )
    sorted_docs = (
        keyed_docs.repartitionByRange("place")
        .sortWithinPartitions("place")
        .drop("place")
    )
    entries = materialize(map_batches(sorted_docs, write_shard, _INDEX_SCHEMA))
    # An unpartitioned window is safe here because its input has only one row per shard.
    preceding_shards = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    shard_totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    shard_offsets = shard_totals.select(
        "file", F.sum("tokens").over(preceding_shards).alias("before")
    ).fillna(0)
    index = entries.join(shard_offsets, "file").withColumn(
        "start", col("start") + col("before")
    )
    index.select(*entries.columns).write.parquet(f"{folder}/index")


def read_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each record's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, verifying checksums.

    Rows are returned in write order, or shuffled by ``shuffle_seed``. Only the index is sorted;
    tasks then fetch their records by offset. With ``as_bytes``, the ids are little-endian unsigned
    32-bit integers in one binary value instead of an array. A corrupt record fails the job.
    """
    source_uri = folder_uri(spark, folder)
    sort_cols = [col("start")]
    if shuffle_seed is not None:
        sort_cols.insert(0, xxhash64(lit(shuffle_seed), "start"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_budget(batch["length"].to_numpy(), CHUNK_BYTES):
                entries = batch[start:end]
                doc_ids, ids = zip(
                    *map(
                        _parse_payload,
                        unframe_records(list(_fetch_records(source_uri, entries))),
                    )
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": entries["start"],
                        "n_tokens": [len(sequence) for sequence in ids],
                        "ids": (
                            [sequence.tobytes() for sequence in ids]
                            if as_bytes
                            else list(ids)
                        ),
                    }
                )

    # Set the partition count explicitly, or AQE would coalesce the small index into a few tasks.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = spark.read.parquet(f"{folder}/index").select(
        "file", "offset", "length", "start"
    )
    ids_type = "binary" if as_bytes else "array<int>"
    sorted_index = index.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_index,
        read_partition,
        f"doc_id long, start long, n_tokens long, ids {ids_type}",
    )


def frame_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Frame each payload with a length prefix and checksums of the length and the payload."""
    lengths = [len(payload).to_bytes(_LENGTH_BYTES, "little") for payload in payloads]
    parts = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return [b"".join(record) for record in parts]


def unframe_records(records: Sequence[bytes]) -> list[bytes]:
    """Extract the payloads of complete records. Raise ``ValueError`` if any record is corrupt."""
    payloads = [
        record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES] for record in records
    ]
    if frame_records(payloads) != list(records):
        raise ValueError("a record does not match its length or checksum")
    return payloads


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    checksums = crc32c(messages)
    masked = (checksums >> 15 | checksums << 17) + _MASK_DELTA
    return [value.to_bytes(_CHECKSUM_BYTES, "little") for value in masked.tolist()]


def _fetch_records(folder: str, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the records for the given index entries, using one read per contiguous byte range."""
    byte_offsets = entries["offset"].to_numpy()
    lengths = entries["length"].to_numpy()
    # Within a contiguous range, the offset minus the cumulative length is constant.
    range_keys = list(
        zip(strings(entries["file"]), (byte_offsets - offsets(lengths)[:-1]).tolist())
    )
    for (file_name, _), indices in groupby(range(len(entries)), range_keys.__getitem__):
        indices = list(indices)
        bounds = offsets(lengths[indices]).tolist()
        with open_file(f"{folder}/{file_name}") as shard:
            buffer = shard.read_at(bounds[-1], int(byte_offsets[indices[0]]))
        yield from (buffer[start:end] for start, end in pairwise(bounds))


def _parse_payload(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, id_bytes = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{id_bytes}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids.astype("<i4")

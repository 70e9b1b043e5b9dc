import base64
import gzip
import hashlib
import json
import time

import pytest
from pyspark.errors import PythonException

from eventmart.llm.derivatives import build_derivatives
from eventmart.llm.responses import parse_page, parse_response
from eventmart.llm.warc import read_archives, write_archives
from tests.llm.corpus import documents, sort_rows

SCHEMA = "header string, block binary"
# The crawl data in these tests is synthetic.
PAGE = (
    '<html><head><title>Caf&eacute;</title><script>var t="</p>";</script></head><!-- <p>no -->'
    "<p>One <b>bold</b>\nline<br>1 &lt; 2<p><a title='a>b' HREF=\"/x?a=1&amp;b=2\">more</a>"
)
TEXT = "Café\nOne bold line\n1 < 2\nmore"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def http(payload: bytes, *headers: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + payload


def record(
    record_id: int, block: bytes | None, record_type: str = "response"
) -> tuple[str, bytes | None]:
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
        f"WARC-Target-URI: http://example.com/{record_id}\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
        f"X-Twice: a\r\nX-Twice: b\r\nContent-Length: {len(block or b'')}\r\n"
    )
    return header, block


def build_archive(*records: tuple[str, bytes]) -> bytes:
    return b"".join(
        header.encode() + b"\r\n" + block + b"\r\n\r\n" for header, block in records
    )


def test_builds_linked_metadata_and_text_records(spark, tmp_path):
    block = http(
        PAGE.encode(), "Content-Type: text/html", "Set-Cookie: a", "Set-Cookie: b"
    )
    (tmp_path / "crawl.warc").write_bytes(
        build_archive(record(0, b"GET /", "request"), record(1, block))
    )
    crawl_df = read_archives(spark, str(tmp_path / "crawl.warc"))
    text_record, metadata_record = sorted(
        build_derivatives(crawl_df, str(tmp_path / "out")).collect()
    )

    assert (text_record.record_type, text_record.content) == ("conversion", TEXT)
    assert (
        text_record.concurrent_to == metadata_record.record_id != text_record.record_id
    )
    for derived in (text_record, metadata_record):
        assert (derived.refers_to, derived.target_uri) == (
            "<urn:test:1>",
            "http://example.com/1",
        )
        assert derived.block_digest == sha1(derived.content.encode())
    metadata = json.loads(metadata_record.content)
    header_lines = [
        f"{header['name']}: {header['value']}" for header in metadata["warc_headers"]
    ]
    assert header_lines == record(1, block)[0].splitlines()[1:]
    assert [header["value"] for header in metadata["http_headers"]] == [
        "text/html",
        "a",
        "b",
    ]
    assert (metadata["block_digest"], metadata["payload_digest"]) == (
        sha1(block),
        sha1(PAGE.encode()),
    )
    assert (metadata["title"], metadata["links"]) == (
        "Café",
        [{"url": "/x?a=1&b=2", "text": "more"}],
    )
    (wet_path,) = (tmp_path / "out").glob("*.warc.wet.gz")
    expected_suffix = f"Content-Length: {len(TEXT.encode())}\r\n\r\n{TEXT}\r\n\r\n"
    assert gzip.decompress(wet_path.read_bytes()).decode().endswith(expected_suffix)


def test_warc_records_round_trip(spark, tmp_path):
    blocks = [
        b"",
        bytes(range(256)) * 40_000,
        build_archive(record(9, b"inner")),
        b"\r\n\r\n",
    ]
    records = [record(record_id, block) for record_id, block in enumerate(blocks * 3)]
    manifest_df = write_archives(
        documents(spark, records, SCHEMA).coalesce(2), str(tmp_path / "a b")
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(records)
    actual = (
        read_archives(spark, str(tmp_path / "a b")).select("header", "block").collect()
    )
    assert sorted(actual) == sorted(records)


def test_truncated_archive_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(build_archive(record(1, b"x" * 100))[:-50])
    with pytest.raises(PythonException, match="damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_metadata_reports_text_extraction_failures(spark, tmp_path):
    records = [
        record(1, None),
        record(2, http(b"\x89PNG", "Content-Type: image/png")),
        record(3, http(b"not zipped", "Content-Encoding: gzip")),
        *[record(4, http(b""))] * 2,
        record(5, http(b"<p>word" * 200_000)),
        ("WARC/1.1\r\nWARC-Type: response\r\n", http(b"bare")),
        (None, http(b"no header")),
    ]
    derived = build_derivatives(
        documents(spark, records, SCHEMA), str(tmp_path / "a")
    ).collect()
    texts = [
        (row.refers_to, row.content)
        for row in derived
        if row.record_type == "conversion"
    ]
    long_text = "\n".join(["word"] * 200_000)
    expected = [
        *[("<urn:test:4>", "")] * 2,
        ("<urn:test:5>", long_text),
        (None, "bare"),
    ]
    assert sort_rows(texts) == sort_rows(expected)
    metadata = [
        json.loads(row.content) for row in derived if row.record_type == "metadata"
    ]
    assert (len(metadata), sum("problem" in entry for entry in metadata)) == (7, 3)
    assert (
        build_derivatives(documents(spark, [], SCHEMA), str(tmp_path / "b")).collect()
        == []
    )


def test_decodes_transfer_encodings_and_charsets():
    compressed = gzip.compress("<p>süß".encode("latin-1"))
    chunks = b"".join(
        b"%x\r\n%b\r\n" % (len(part), part)
        for part in (compressed[:9], compressed[9:], b"")
    )
    encoding_headers = ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]
    blocks = [
        http(chunks, "Content-Type: text/html; charset=ISO-8859-1", *encoding_headers),
        http('<meta charset="cp1252">süß'.encode("cp1252")),
        http(
            "süß".encode(),
            "Content-Type: text/plain; charset=nonsense",
            encoding_headers[0],
        ),
    ]
    assert [parse_response(block)["text"] for block in blocks] == ["süß"] * 3


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a href="', "<script>", "<!--", "<p '", "<title>"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_page(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_entity_decoding_preserves_query_params_and_tolerates_invalid_entities():
    page = parse_page(f'<a href="/?a&copy=1&amp;b">&copy &#{"9" * 5000};</a>')
    assert page["links"] == [("/?a&copy=1&b", "© \ufffd")]

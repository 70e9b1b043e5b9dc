"""Compare JSON ingestion with Python's built-in parser. The malformed lines are synthetic."""

import json
import random
import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from eventmart.audits.json_fields import field_inventory
from eventmart.audits.queries import json_field_drift
from eventmart.schema import FLAT_COLUMNS
from eventmart.sources.json_lines import JsonExportStore, read_lines
from eventmart.sources.queries import ingest_json_export
from eventmart.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import TODAY, datetime_at, values, write_feeds

DATE_FIELD = '"event_date":"20240130"'
VALID_LINE = "{" + DATE_FIELD + "}"
INTEGERS = (
    *(
        "1",
        '"1"',
        "-0",
        '"-007"',
        "null",
        "9223372036854775807",
        '"-9223372036854775808"',
    ),
    *(
        "9223372036854775808",
        '"+1"',
        '" 1"',
        '"1\\n"',
        '""',
        '"-"',
        "1.0",
        "1e3",
        '"１"',
    ),
    *("true", "[1]", "{}", '"null"', "01", "NaN", '"\\u0031"', '"' + "0" * 40 + '1"'),
)
EDGE_CASE_LINES = (
    *(
        "",
        " ",
        "null",
        "1",
        '"text"',
        "[]",
        f"[{VALID_LINE}]",
        "{}",
        "{",
        "}",
        f" \t{VALID_LINE}\r\n",
    ),
    *(
        VALID_LINE + suffix
        for suffix in (
            " x",
            VALID_LINE,
            f",{VALID_LINE}",
            "]",
            "]}",
            ",",
            "}",
            "\0",
            "//",
            ',"a":1',
        )
    ),
    VALID_LINE + ',{"_seal":"1"}]}',
    *(
        "{'event_date':'20240130'}",
        '{event_date:"20240130"}',
        "\ufeff" + VALID_LINE,
        "\xa0" + VALID_LINE,
    ),
    *(
        f'{{"event_date":"{text}"}}'
        for text in ("20240230", "2024-01-30", "20240130 ", "")
    ),
    *(
        "{" + DATE_FIELD + "," + member + "}"
        for member in (
            *(
                "",
                '"x":"\\q"',
                '"x":"a\tb"',
                '"x":tru',
                '"x":[1,]',
                '"x":-Infinity',
                '"x":1.',
            ),
            *(
                '"user_id":"\\u00e9\\n\\ud83d\\ude00\\"\\/"',
                '"user_id":"\\x"',
                '"Event_Name":"x"',
            ),
            *(
                '"_seal":5',
                '"_seal":{"a":[1]}',
                '"error":"x"',
                '"items":1',
                '"x":1e999',
            ),
            *(
                '"a":{"b":{"c":{}},"":null},"a.b":[{"d":1}]',
                '"x":1,"x":{"y":true}',
                '"geo":{}',
            ),
            *(
                '"event_params":[null,{},{"key":"page_title","value":null}]',
                '"event_params":null',
            ),
            '"ecommerce":{"purchase_revenue":3}',
            *(f'"event_timestamp":{number}' for number in INTEGERS),
            *(
                f'"event_params":[{{"key":"ga_session_id","value":{{"int_value":{number}}}}}]'
                for number in INTEGERS
            ),
        )
    ),
    '{"event_bundle_sequence_id":"x","event_date":"also bad"}',
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def lines_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir("sf0.01")
    rng = random.Random(5)
    valid_json = '{"x":{"y":[1,"a\\"b",{"z":null}],"w":-1.5e3},"t":true}'
    fuzzed_lines = []
    for _ in range(1_000):
        position = rng.randrange(len(valid_json))
        replacement = rng.choice([*'{}[]",:\\ 0e', ""])
        fuzzed_lines.append(
            valid_json[:position]
            + replacement
            + valid_json[position + rng.randrange(3) :]
        )
    raw_lines = [*EDGE_CASE_LINES, VALID_LINE, VALID_LINE, *fuzzed_lines]
    rows = [
        {
            "file_name": f"dump/{index % 3}.json",
            "line_no": index // 3 + 1,
            "json_text": text,
        }
        for index, text in enumerate(raw_lines)
    ]
    input_dir = tmp_path_factory.mktemp("lines")
    pq.write_table(pa.Table.from_pylist(rows), input_dir / "export_lines.parquet")
    return str(input_dir)


def parsed_lines(input_dir: str):
    """Yield (file name, line number, record); record is None unless the line is a JSON object."""
    for line in pq.read_table(Path(input_dir, "export_lines.parquet")).to_pylist():
        try:
            value = json.loads(line["json_text"], parse_constant=int)
        except ValueError:
            value = None
        yield line["file_name"], line["line_no"], (
            value if isinstance(value, dict) else None
        )


def classify_record(record: dict | None) -> str:
    """Return the expected ingestion status, casting the record's integer fields in place."""
    if record is None:
        return "malformed"
    field_names = (
        "event_timestamp",
        "event_previous_timestamp",
        "event_bundle_sequence_id",
    )
    int_fields = [(record, name) for name in field_names]
    for entry in filter(None, record.get("event_params") or ()):
        int_fields.append((entry.get("value") or {}, "int_value"))
    for parent, name in int_fields:
        if (number := parent.get(name)) is not None:
            if (
                not re.fullmatch("-?[0-9]+", str(number))
                or not -(2**63) <= int(number) < 2**63
            ):
                return "bad_value"
            parent[name] = int(number)
    try:
        date.fromisoformat(re.fullmatch("[0-9]{8}", record.get("event_date"))[0])
    except (TypeError, ValueError):
        return "bad_date"
    return "ok"


def test_ingested_status_and_values_match_strict_parser(spark, lines_dir, tmp_path):
    lines = [
        (*line, classify_record(record), record)
        for *line, record in parsed_lines(lines_dir)
    ]
    result = ingest_json_export(spark, lines_dir)
    assert values(result, "file_name", "line_no", "status") == sorted(
        line[:3] for line in lines
    )

    export_metadata = {"shard_date": TODAY, "exported_at": datetime_at(TODAY)}
    valid_records = [
        record | export_metadata for *_, status, record in lines if status == "ok"
    ]
    write_feeds(spark, tmp_path, valid_records)
    loaded_df = result.filter("status = 'ok'").select(*FLAT_COLUMNS)
    assert_matches_sql(
        loaded_df, str(tmp_path), load_statement("tables", "sink_partitioned")
    )
    assert result.filter("status != 'ok'").dropna("all", subset=FLAT_COLUMNS).isEmpty()


def test_invalid_lines_are_quarantined_verbatim_and_reload_is_idempotent(
    spark, lines_dir, tmp_path
):
    lines_df = read_lines(spark, lines_dir)
    store = JsonExportStore(spark, str(tmp_path / "events"))
    for _ in range(2):
        store.load(lines_df)
    quarantined_df = store.quarantine.read_all().select(*lines_df.columns)
    rejected_df = lines_df.join(
        store.events.read_all(), ["file_name", "line_no"], "anti"
    )
    assert_same_rows(quarantined_df, rejected_df)
    assert store.events.read_all().count() + quarantined_df.count() == lines_df.count()


def test_field_inventory_matches_recursive_traversal(spark, lines_dir):
    def walk_fields(obj: dict, parent_path: tuple):
        for name, value in obj.items():
            type_by_prefix = dict(
                zip(
                    '"{[ntf',
                    ["string", "object", "array", "null", "boolean", "boolean"],
                )
            )
            yield ".".join((*parent_path, name)), type_by_prefix.get(
                json.dumps(value)[0], "number"
            )
            if isinstance(value, dict):
                yield from walk_fields(value, (*parent_path, name))

    files_by_field = defaultdict(list)
    for file, _, record in parsed_lines(lines_dir):
        for field in set(walk_fields(record or {}, ())):
            files_by_field[field].append(file)
    expected = [
        (*field, len(files), len(set(files)), min(files), max(files))
        for field, files in files_by_field.items()
    ]
    assert values(json_field_drift(spark, lines_dir)) == sorted(expected)


def test_deeply_nested_json_is_fully_traversed_or_raises(spark):
    def build_inventory(depth: int):
        line = ("deep.json", '{"a":' * depth + "1" + "}" * depth)
        return field_inventory(
            spark.createDataFrame([line], "file_name STRING, json_text STRING")
        )

    assert build_inventory(200).count() == 200
    with pytest.raises(SparkRuntimeException, match="too deep to read, in deep.json"):
        build_inventory(50_000)

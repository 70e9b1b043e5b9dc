from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from eventmart.llm.documents import read_table
from eventmart.llm.token_records import read_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(
    spark, output_dir: Path, rows: list[tuple], items: list[tuple]
) -> None:
    documents(spark, rows, SCHEMA).write.parquet(str(output_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, many_slices):
    item_text = generate_text(1000, 25)
    texts = {n: generate_text(n, 80) for n in range(60)} | {60: generate_text(60, 5000)}
    texts |= {
        100: "жизнь прекрасна",
        101: f"{texts[1]} more",
        102: f"{generate_text(102, 90)} {item_text}",
    }
    rows = [
        (n, text, "xx" if n % 10 else None, f"s{n % 3}", None)
        for n, text in texts.items()
    ]
    rows += [(*row, None, None, None) for row in EDGE_CASE_TEXTS] + [rows[0]]
    write_tables(spark, tmp_path, rows, [(1, item_text)])

    docs = input_docs = read_table(spark, str(tmp_path))
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        part_files = sorted((tmp_path / name).glob("part-*"))
        ids_by_stage.append(
            [
                n
                for path in part_files
                for n in pq.read_table(path)["doc_id"].to_pylist()
            ]
        )

    language_filtered, deduplicated, decontaminated, mixed, _ = (
        [n for n in ids if n in texts] for ids in ids_by_stage
    )
    assert sorted(language_filtered) == [0, *range(61), 101, 102]
    assert not {9001, 9002, 9003, 9004} & set(ids_by_stage[0])
    assert sorted(deduplicated) == [*range(61), 102]
    assert sorted(decontaminated) == list(range(61))
    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) == 3
    assert [row.doc_id for row in docs.orderBy("start").collect()] == ids_by_stage[3]


def test_pipeline_writes_readable_records_for_sample_data(spark, sample_dir, tmp_path):
    digests = corpus_pipeline.run(spark, sample_dir("sf0.001"), str(tmp_path)).collect()
    records = read_records(spark, str(tmp_path)).collect()
    assert len(records) > 100
    assert [row[:3] for row in digests] == [
        (r.doc_id, r.start, len(r.ids)) for r in records
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Pipeline that converts raw documents into token records in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its
output is written to Parquet and read back by the next stage, which avoids recomputation.
"""

from pyspark.sql import DataFrame, SparkSession

from eventmart.llm.curriculum import (
    apply_curriculum,
    plan_curriculum,
    round_robin_schedule,
)
from eventmart.llm.decontamination import prepare_completion_items, drop_contaminated
from eventmart.llm.documents import read_table, storage_order_columns
from eventmart.llm.language import fit_profiles, filter_by_language
from eventmart.llm.near_duplicates import drop_near_duplicates
from eventmart.llm.queries import SOURCE_CURVES, record_digests, word_encoder
from eventmart.llm.token_records import write_records
from eventmart.runtime import new_scratch_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus.

    Documents whose text is null or has no letters are dropped. A language label is not required.
    """
    return filter_by_language(docs, fit_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Rows without words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    return drop_contaminated(
        docs, prepare_completion_items(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times in curriculum order, skipping rows without words."""
    return apply_curriculum(
        docs, plan_curriculum(docs, round_robin_schedule(docs, SOURCE_CURVES))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one token record per row in storage order, then read them back and return digests.

    Null text yields only the end token id. Rows not read directly from files are ordered by id.
    """
    folder = folder or new_scratch_path(spark, "token-records")
    write_records(docs, folder, word_encoder(), storage_order_columns(docs))
    return record_digests(spark, folder)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, records_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing records to ``records_dir`` or a scratch path."""
    docs = read_table(spark, sf_dir)
    staging_dir = new_scratch_path(spark, "corpus")
    *preprocessing_stages, (_, export_stage) = STAGES
    for name, stage in preprocessing_stages:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return export_stage(spark, docs, sf_dir, records_dir)

"""Document keys and helpers for joining per-document results without shuffling every text.

``doc_id`` may be null or duplicated, so results are joined on ``ROW_KEY``: a composite key of the
id and a hash of the text.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from eventmart.operators.joins import join_null_safe
from eventmart.runtime import materialize

ROW_KEY = ("doc_id", "row_hash")
WORD = r"[^\x20\x09-\x0D]+"

# Number of 64-bit slots in the broadcast Bloom filter. Caps its size regardless of the key count.
_FILTER_SLOTS = 1 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def identity() -> list[Column]:
    """Return the ``ROW_KEY`` columns, derived from ``doc_id`` and ``text``."""
    doc_id = col("doc_id").cast("long")
    return [doc_id.alias("doc_id"), xxhash64(doc_id, "text").alias("row_hash")]


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``keys_df`` and non-matches.

    Above roughly ten million keys the filter saturates and false positives increase. The exact join
    that must follow then shuffles more rows, but its result is unchanged.
    """
    key_hash = xxhash64(key)
    slot = pmod(key_hash, lit(_FILTER_SLOTS))
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pmod(part, lit(64)).cast("int"))
        for part in (shiftright(key_hash, 40), shiftright(key_hash, 50))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom = broadcast(
        keys_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (slot == col("_slot")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(bloom, might_contain, "semi"), df.join(bloom, might_contain, "anti")


def prefiltered_left_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left join on ``ROW_KEY``, using a Bloom filter so definite non-matches skip the shuffle."""
    right_df = materialize(right_df)
    candidates, unmatched = split_by_bloom_filter(left_df, right_df, "row_hash")
    joined = join_null_safe(candidates, right_df, ROW_KEY, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest all input columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*identity(), struct("*").alias("row"))


def storage_order_columns(docs: DataFrame) -> tuple[str, ...]:
    """Return the columns that sort rows in Parquet storage order, falling back to ``doc_id``.

    A scan assigns files to tasks by size, so it does not preserve the order of a sorted table.
    """
    metadata_columns = ("_metadata.file_path", "_metadata.row_index")
    try:
        docs.select(*metadata_columns)
    except AnalysisException:
        return ("doc_id",)
    return metadata_columns

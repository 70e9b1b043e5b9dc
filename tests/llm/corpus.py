"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_hash",
    "group",
    "count",
    "size",
    "score",
    "lang_pred",
    "position",
    "place",
    "start",
    "blob",
    "rules",
    "lines",
    "spans",
    "signature",
    "node",
    "wins",
    "new",
    "item_id",
    "_slot",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "12 345 ?!"),
    (9005, "😀 𝔘nicode İstanbul ΟΔΟΣ 漢字 é x y\x00z"),
    (9006, "a repeated row"),
    (9006, "a repeated row"),
    (9007, "one id with this text"),
    (9007, "and with that other one"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that is unique to ``seed``."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ghijklmnop", k=5)) for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    return spark.createDataFrame(rows, schema).select(
        "*", *(lit("x").alias(n) for n in CONFLICTING_COLUMNS)
    )


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)

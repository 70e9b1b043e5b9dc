"""Built-in query that ingests a JSON Lines export from a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventmart.operators.flatten import flatten
from eventmart.runtime import new_scratch_path
from eventmart.schema import FLAT_COLUMNS
from eventmart.sources.json_lines import JsonExportStore, read_lines


def ingest_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export and read back each line's status and flat columns (null if invalid)."""
    store = JsonExportStore(spark, new_scratch_path(spark, "json-export"))
    store.load(read_lines(spark, data_dir))
    line_key = ("file_name", "line_no")
    valid_df = flatten(store.deliveries()).select(
        *line_key, lit("ok").alias("status"), *FLAT_COLUMNS
    )
    invalid_df = store.quarantine.read_all().select(*line_key, "status")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)

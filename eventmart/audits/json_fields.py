"""Field and type discovery for raw JSON dumps that have no predefined schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    greatest,
    lit,
    map_entries,
    map_from_arrays,
    parse_json,
    raise_error,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from eventmart.functions.json_text import is_json_object
from eventmart.runtime import configured, materialize, ensure_min_parallelism

# Maps Spark type name prefixes to JSON types. Any other type is a number.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Approximate nesting depth at which Spark's JSON parser treats input as malformed.
_MAX_PARSER_DEPTH = 998


def field_inventory(lines: DataFrame) -> DataFrame:
    """Count the lines and files that contain each dotted field path and JSON type.

    Lines that are not a single JSON object are skipped. A line that may be valid but exceeds
    Spark's nesting limit fails the job instead of being silently dropped.
    """
    text = col("json_text")
    depth_error = raise_error(
        concat(lit("a line nests too deep to read, in "), "file_name")
    )
    fields = when(is_json_object(text), _extract_field_paths(text)).when(
        _is_too_deep(text), depth_error
    )
    type_and_path = split("field", ":", 2)
    with configured(lines.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        return materialize(
            ensure_min_parallelism(lines.select("file_name", "json_text"))
            .select("file_name", explode(fields).alias("field"))
            .groupBy("file_name", "field")
            .count()
            .groupBy(
                type_and_path[1].alias("field_path"),
                type_and_path[0].alias("json_type"),
            )
            .agg(
                F.sum("count").alias("line_count"),
                count("file_name").alias("file_count"),
                F.min("file_name").alias("first_file"),
                F.max("file_name").alias("last_file"),
            )
        )


def _extract_field_paths(text: Column) -> Column:
    """Return each distinct ``type:path`` in a JSON object using a breadth-first traversal."""

    def make_node(path: Column, json_type: Column, value: Column) -> Column:
        return struct(path.alias("path"), json_type.alias("kind"), value.alias("value"))

    def get_children(parent: Column) -> Column:
        def make_child(entry: Column) -> Column:
            path = concat_ws(".", parent["path"], entry["key"])
            return make_node(path, _json_type_name(entry["value"]), entry["value"])

        return transform(
            map_entries(parent["value"].cast("map<string, variant>")), make_child
        )

    def visit_level(acc: Column, _: Column) -> Column:
        objects = F.filter(acc["level"], lambda node: node["kind"] == "object")
        paths = transform(
            acc["level"], lambda node: concat(node.kind, lit(":"), node.path)
        )
        next_state = struct(
            flatten(transform(objects, get_children)).alias("level"),
            concat(acc["found"], paths).alias("found"),
        )
        return when(size(acc["level"]) > 0, next_state).otherwise(acc)

    root = make_node(lit(None).cast("string"), lit("object"), parse_json(text))
    initial = struct(
        array(root).alias("level"), array().cast("array<string>").alias("found")
    )
    levels = sequence(lit(0), regexp_count(text, lit(r"\{")))
    return array_distinct(
        array_compact(aggregate(levels, initial, visit_level)["found"])
    )


def _json_type_name(value: Column) -> Column:
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    spark_type = coalesce(schema_of_variant(value), lit("VOID"))
    return coalesce(try_element_at(type_map, spark_type.substr(1, 3)), lit("number"))


def _is_too_deep(text: Column) -> Column:
    """Check whether text starts an object, has balanced brackets and reaches the depth limit."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc["now"] + when(bracket.isin("{", "["), 1).otherwise(-1)
        return struct(depth.alias("now"), greatest(depth, acc["most"]).alias("most"))

    without_strings = regexp_replace(regexp_replace(text, r"\\.", ""), '"[^"]*"', "")
    return text.rlike(r"\A\s*\{") & aggregate(
        regexp_extract_all(without_strings, lit(r"[{}\[\]]"), 0),
        struct(lit(0).alias("now"), lit(0).alias("most")),
        update_depth,
        lambda acc: (acc["now"] == 0) & (acc["most"] >= _MAX_PARSER_DEPTH),
    )

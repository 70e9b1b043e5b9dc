"""DuckDB SQL equivalents of the text queries that can be expressed in plain SQL."""

from importlib.resources import files

NEAR_DUPLICATE_GROUPS = (
    files(__package__)
    .joinpath("sql", "near_duplicate_groups.sql")
    .read_text(encoding="utf-8")
)

"""Reference SQL for the built-in queries, in DuckDB's dialect.

Each package stores its statements in its ``sql`` directory, named after the query. They favor
simplicity over scalability, so they serve as a readable specification and an independent test
oracle. For approximations and ML models, they compute the exact values used for evaluation.
"""

from importlib.resources import files


def with_shared_views(query: str) -> str:
    """Make the views in ``shared_views.sql``, such as ``mart``, available to a query."""
    return f"{_read_sql('operators', 'shared_views')}\nSELECT * FROM (\n{query}\n)"


def load_statement(package: str, name: str) -> str:
    """Return the full SQL statement for a query. Table names match their Parquet file names."""
    return with_shared_views(_read_sql(package, name))


def _read_sql(package: str, name: str) -> str:
    return (
        files(f"eventmart.{package}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )

"""Reference DuckDB SQL for cross-checking query results on a second engine.

Each package stores its statements in its ``sql`` directory, one file per query. They favour clear
correctness over performance. They expect the inputs as views and return timezone-naive UTC
timestamps.
"""

from importlib.resources import files


def _read_sql_file(package: str, name: str) -> str:
    return (files(f"chartstate.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def load_crosscheck_sql(package: str, name: str) -> str:
    """Return the full SQL statement for the named query, prefixed with the shared CTEs."""
    return f"{_read_sql_file('operators', 'common_terms')}SELECT * FROM (\n{_read_sql_file(package, name)})"

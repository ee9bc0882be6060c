"""Reference DuckDB SQL for cross-checking corpus query results on a second engine."""

from importlib.resources import files


def load_corpus_sql(name: str) -> str:
    """Load the named SQL query, which expects the dataset's tables to be registered as views."""
    return (files("chartstate.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")

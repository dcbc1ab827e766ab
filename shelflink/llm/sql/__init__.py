"""Brute-force DuckDB SQL equivalents of some reports in ``queries``, run against views named after the tables."""

from importlib.resources import files


def get_sql_statement(query_name: str) -> str:
    """Return the SQL statement for the named query. Both produce the same columns."""
    return (files(__name__) / f"{query_name}.sql").read_text(encoding="utf-8")

"""Reference implementations of the relational jobs in DuckDB SQL, over views named after the input tables.

These independent queries are used to verify the Spark jobs on small datasets. Each file is named after its job
and may use the CTEs in ``common.sql``. The directive ``-- include <job>`` expands to the query of another job.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_job_names() -> list[str]:
    names = (
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(name for name in names if name != "common")


def _load_sql(name: str) -> str:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"-- include (\w+)", lambda match: _load_sql(match[1]), sql)


def build_statement(job_name: str) -> str:
    """Build a self-contained SQL statement that returns the same columns as the job."""
    return f"{_load_sql('common')}SELECT * FROM (\n{_load_sql(job_name)})"

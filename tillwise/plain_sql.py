"""Reference SQL implementations of the jobs, for DuckDB.

The ``<job>.sql`` file next to a job's module defines its result as simply as possible, ignoring
scalability. It documents the job, and the tests compare the two. The queries read views named after
the source files, such as ``raw_orders``, and may use the definitions in ``shared_definitions.sql``.
"""

from collections.abc import Callable
from importlib.resources import files


def prepend_definitions(statement: str) -> str:
    """Prepend the shared definitions to a SQL statement."""
    definitions = (files("tillwise.plans") / "shared_definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def load_job_sql(job: Callable) -> str | None:
    """Load a job's full reference query, or None if it has no SQL equivalent (e.g. a model)."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return (
        prepend_definitions(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )

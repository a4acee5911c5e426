"""Reference queries in DuckDB SQL, for verifying job results independently of the Spark code.

A job's query is the ``.sql`` file of the same name next to its module. It references the source
tables by name and may reference the shared views in ``plans/commercial`` by file name.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return the full reference query for a job, or None if it has no SQL equivalent."""
    sql_file = files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    return (
        with_shared_views(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )


def with_shared_views(query: str) -> str:
    """Prepend the shared views that ``query`` depends on, directly or transitively, as CTEs."""
    shared_views = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files("fieldlens.plans.commercial").iterdir()
        if file.name.endswith(".sql")
    }
    required_views: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_views and name not in required_views:
                resolve_dependencies(shared_views[name])
                required_views[name] = shared_views[name]

    resolve_dependencies(query)
    if not required_views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in required_views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"

"""Reference SQL for the jobs whose result can be stated exactly.

Each ``<job>.sql`` file states, in plain SQL over the source tables
(registered as views under their own names), what the job of the same name
returns with its default parameters.  The statements use direct
``EXISTS`` / window formulations rather than the rewrites the Spark jobs
use, so comparing the two checks the rewrites.  They are written in the
DuckDB dialect.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of a job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

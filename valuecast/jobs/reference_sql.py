"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file beside the job modules computes the job's result
directly over the tables, registered as views under their names.  Tests run
both and compare; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    pkg = resources.files("valuecast.jobs")
    return sorted(p.name[:-4] for p in pkg.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("valuecast.jobs") / f"{name}.sql").read_text()

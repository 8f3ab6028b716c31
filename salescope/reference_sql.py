"""Reference SQL for the jobs whose result can be stated exactly.

Each ``<job>.sql`` file sits in the ``sql`` folder of the package that holds the job's code.
The SQL is DuckDB's dialect over views named after the five shop tables; the tests run every
job against it.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("salescope.operators", "salescope.plans", "salescope.sources", "salescope.streaming")


def _files() -> dict[str, object]:
    found = {}
    for package in _PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if folder.is_dir():
            for path in folder.iterdir():
                if path.name.endswith(".sql"):
                    found[path.name[:-4]] = path
    return found


def reference_sql(name: str) -> str | None:
    """The reference SQL text of job ``name``, or None when it has none."""
    path = _files().get(name)
    return path.read_text() if path is not None else None


def reference_sql_names() -> list[str]:
    return sorted(_files())

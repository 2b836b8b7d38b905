"""The warehouse jobs: dimensions, fact, bridges, reports, audits, refreshes,
the full load and the stand-in data generators."""

import os as _os

_HERE = _os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The DuckDB reference query for a job, when one states its result.

    These queries restate a job's definition over the source tables (registered
    as views under their names); tests compare each job with its query.
    """
    path = _os.path.join(_HERE, f"{name}.sql")
    if not _os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list:
    return sorted(f[:-4] for f in _os.listdir(_HERE) if f.endswith(".sql"))

"""Reference SQL of the gate's queries, for checking results with another engine.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; the shared
``sql/staged_drops.sql`` defines the staging rules as common table
expressions. Table names are the input tables' names.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "staged_drops"


def _read(name: str) -> str:
    return resources.files("trustgate.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    files = resources.files("trustgate.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] != PRELUDE)


def reference_sql(name: str) -> str:
    """Complete SQL text of query ``name``: the shared prelude and its SELECT."""
    prelude = "\n".join(line for line in _read(PRELUDE).splitlines()
                        if not line.lstrip().startswith("--"))
    body = _read(name)
    if body.lstrip().upper().startswith("WITH "):
        return f"WITH {prelude},\n{body.lstrip()[5:]}"
    return f"WITH {prelude}\n{body}"

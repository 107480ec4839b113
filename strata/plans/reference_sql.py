"""Reference SQL for the queries whose result can be stated in plain SQL.

Each ``sql/<query>.sql`` file computes the same rows as the query of that name,
over the raw tables registered as views under their table names (written for
DuckDB). Tests run both and compare; the SQL is a specification, not an
execution path of the library.
"""

from __future__ import annotations

from importlib import resources


def all_queries() -> dict[str, str]:
    folder = resources.files("strata.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def query(name: str) -> str:
    return all_queries()[name]

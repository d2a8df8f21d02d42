"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``stacklens/operators/sql/<query>.sql`` file computes what the query of
that name returns, over tables registered as views under their own names.  The
test suite runs them with DuckDB and compares them with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("stacklens.operators") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }

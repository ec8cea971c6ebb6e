"""Reference SQL (DuckDB dialect) stating what some jobs return, used to check them.

Each ``.sql`` file in ``sql/`` is named after the job it states, reads the
landed tables as views under their own names, and returns the job's columns.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tidewatch.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out

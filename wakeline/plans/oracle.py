"""DuckDB reference SQL for the queries whose result plain SQL can state; used by the tests.

Each ``sql/<name>.sql`` file computes the named query over views named after the tables
(``positions``, ``position_increments``, ``curated_positions``, ``position_rejects``).
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    folder = resources.files("wakeline.plans").joinpath("sql")
    out = {}
    for f in sorted(folder.iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out

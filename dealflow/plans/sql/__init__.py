"""DuckDB reference SQL for queries whose result can be stated in SQL.

Each ``<query>.sql`` file here computes, over the raw tables registered as
views under their own names, what the query of the same name returns. Tests
run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql") and not f.name.startswith("_"):
            out[f.name[:-4]] = f.read_text()
    return out

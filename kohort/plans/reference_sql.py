"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/{job}.sql`` file reads the raw tables registered as views under
their own names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def load_reference_sql() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    out = {}
    for entry in resources.files("kohort.plans").joinpath("sql").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))

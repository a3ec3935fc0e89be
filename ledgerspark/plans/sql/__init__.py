"""Reference SQL (DuckDB dialect) stating what some jobs return with their default parameters.

Each file is one query over views named after the ledger tables. The test
suite runs it in DuckDB and compares the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()

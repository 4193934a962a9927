"""Reference SQL statements that state what some jobs return.

Each ``sql/<name>.sql`` file is plain SQL over the tables as views named after
the tables (``products``, ``customers``, ``purchase_orders``, ...). They run
on a single-process SQL engine in tests and serve as executable
specifications of the Spark jobs' results with default parameters.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return resources.files("storeledger.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("storeledger.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

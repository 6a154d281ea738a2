"""End-to-end jobs: loading the warehouse, maintaining the customer report,
and the report jobs that read a warehouse folder."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job of the same name returns, used in tests.

    The SQL reads the tables as views named after them.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()

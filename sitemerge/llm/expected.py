"""DuckDB reference queries for the expected output of corpus jobs, where SQL can express it.

The queries in ``sql/`` are written for clarity, not for scale, and share no logic with the Spark code.
"""

from __future__ import annotations

from importlib.resources import files


def load_expected_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text()

"""Composed jobs over a folder of tables, one function per report or job.

Each job takes a SparkSession and the folder holding the tables as
``<folder>/<table>.parquet`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    """Plain SQL stating what job ``name`` returns, for checking it on another engine."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

"""Whole jobs over a folder of Parquet tables.

Each public job takes ``(spark, tables_dir)`` plus keyword options and
returns a DataFrame; jobs that publish results also take an output path.
Reference SQL for a job, where its result can be stated in SQL, lives in a
``.sql`` file of the same name beside the job's module and is read with
``reference_sql(name)``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name`` (DuckDB dialect, tables as views)."""
    return resources.files("shoplens.plans").joinpath("sql", f"{name}.sql").read_text()

"""The analyses, one module per theme.

Each analysis is a function from canonical DataFrames to a result DataFrame,
usable on batch input or inside a streaming ``foreachBatch``. Each module also
offers ``run_<name>(spark, folder)`` to run an analysis over the stored tables
in ``folder``. Where an analysis's result can be stated in plain SQL, a
``<name>.sql`` file beside the module states it over the raw tables (as DuckDB
SQL); the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The plain-SQL statement of an analysis, over the raw tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

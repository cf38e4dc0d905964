"""Jobs over a data folder, and the reference SQL that states their results.

Each job is a function ``(spark, data_dir) -> DataFrame``; see
:mod:`boxroll.jobs.core` for the folder layout. Where a job's result can be
stated in plain SQL, a file ``<job name>.sql`` beside its code holds that
statement in DuckDB's dialect over views named after the tables; tests
compare the job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of the job ``name``."""
    return resources.files(__package__).joinpath(f"sql/{name}.sql").read_text()

"""Reference SQL queries that define each job's expected output.

A job's query is ``sql/<job>.sql`` in the job's own package. It is written for DuckDB, reads views
named after the source tables, assumes the default clock, and favours obvious correctness over
performance. The tests compare each job's output with its reference query.
"""

from collections.abc import Callable
from importlib import resources


def load_statement(package: str, name: str) -> str:
    """Load the named SQL statement from a package."""
    return resources.files(package).joinpath("sql", f"{name}.sql").read_text("utf-8")


def load_job_statement(job: Callable) -> str:
    """Load the reference SQL query for a job."""
    return load_statement(job.__module__.rpartition(".")[0], job.__name__)

"""Reference SQL for each job's expected result, used to validate jobs on small data with DuckDB.

A job's statement is the file `sql/<job>.sql` in the job's package. Statements refer to the input
tables by name and may use the shared definitions in this package's `sql/terms.sql`.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def prepend_shared_sql(statement: str) -> str:
    """Prepend the shared SQL definitions to make a statement self-contained."""
    shared_sql = (
        files(__package__).joinpath("sql", "terms.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{statement})"


def _get_sql_file(job: Callable) -> Traversable:
    package = job.__module__.rpartition(".")[0]
    return files(package).joinpath("sql", f"{job.__name__}.sql")


def has_statement(job: Callable) -> bool:
    """Return whether the job has reference SQL. Estimates and trained models cannot have any."""
    return _get_sql_file(job).is_file()


def load_statement(job: Callable) -> str:
    """Load the reference SQL for a library job, including the shared definitions."""
    return prepend_shared_sql(_get_sql_file(job).read_text(encoding="utf-8"))

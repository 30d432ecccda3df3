"""Input table schemas and schema validation.

There are two id spaces. `job_applications` references the integer `jobs.id` and `users.id`.
All other references, including `rec_history.job_id`, use string global ids.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

SCHEMAS = {
    "sheet_exports": "export_id bigint, sheet_id string, fetched_at timestamp, body string",
    "worklist_rows": (
        "row_no bigint, global_id string, sent_by string, name string, additional_cc string"
    ),
    "jobs": "id bigint, global_id string, title string",
    "users": "id bigint, global_id string",
    "job_applications": "job_id bigint, user_id bigint, applied_at timestamp, loaded_at timestamp",
    "rec_history": "job_id string, recommend_at date, candidate_id string",
    "staff": "user_global_id string",
    "scores": "job_global_id string, candidate_id string, nationality string, score double",
    "versioned_scores": (
        "job_global_id string, candidate_id string, nationality string, score double, "
        "version string"
    ),
    "responses": "job_global_id string, http_status int, body string, error string",
    "webhook_faults": "job_global_id string, candidate_id string, http_status int, error string",
    "webhook_hops": (
        "job_global_id string, candidate_id string, hop int, http_status int, took_ms int"
    ),
    "receipts": (
        "run_id string, job_global_id string, pos int, candidate_id string, http_status int, "
        "response string, error string, sent_at timestamp"
    ),
}

# Source types that can be cast to each declared type. Warehouses return integers as zero-scale
# decimals, and may store ids as variants and dates as strings.
_INTEGER_TYPE_PATTERN = r"tinyint|smallint|int|bigint|decimal\(\d+,0\)"
_COMPATIBLE_TYPES = {
    "bigint": _INTEGER_TYPE_PATTERN,
    "int": _INTEGER_TYPE_PATTERN,
    "double": r"float|double|decimal\(\d+,\d+\)",
    "string": r"string|variant",
    "date": r"date|string",
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def get_declared_types(table_name: str) -> dict[str, str]:
    """Return the table's declared types by column name, in schema order."""
    return dict(column.split() for column in SCHEMAS[table_name].split(", "))


def get_actual_types(df: DataFrame) -> dict[str, str]:
    """Return the types of `df` by lowercase column name.

    Spark is case-insensitive, and warehouses return uppercase column names.
    """
    return {name.lower(): dtype for name, dtype in df.dtypes}


def conform_to_schema(
    df: DataFrame, table_name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Validate and select `columns` (default: all declared), cast to their declared types."""
    declared_types = get_declared_types(table_name)
    actual_types = get_actual_types(df)
    select_exprs, errors = [], []
    for name in columns or declared_types:
        declared_type = declared_types[name]
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif (actual_types[name], declared_type) == ("timestamp_ntz", "timestamp"):
            # Interpret timezone-naive timestamps as UTC rather than in the session time zone.
            select_exprs.append(f"CAST(string({name}) || 'Z' AS timestamp) AS {name}")
        elif re.fullmatch(
            _COMPATIBLE_TYPES.get(declared_type, declared_type), actual_types[name]
        ):
            select_exprs.append(f"CAST({name} AS {declared_type}) AS {name}")
        else:
            errors.append(f"column {name} is {actual_types[name]}, not {declared_type}")
    if errors:
        raise SchemaError(f"table {table_name}: {'; '.join(errors)}")
    return df.selectExpr(*select_exprs)

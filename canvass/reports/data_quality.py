"""Data quality checks for IDs that a run would silently drop, skip or mismatch."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL
from canvass.functions.text import ascii_lower, normalize_id
from canvass.operators.skew import skew_join
from canvass.operators.typos import edit_distance_join
from canvass.operators.worklist import get_all_jobs
from canvass.sources.files import checkpoint_dataframe, materialize
from canvass.sources.tables import Inputs, Tables, open_tables

# Maps each foreign key column to the column it references.
LINKS = {
    "job_applications.job_id": "jobs.id",
    "job_applications.user_id": "users.id",
    "worklist_rows.global_id": "jobs.global_id",
    "rec_history.job_id": "jobs.global_id",
    "scores.job_global_id": "jobs.global_id",
    "rec_history.candidate_id": "users.global_id",
    "scores.candidate_id": "users.global_id",
    "staff.user_global_id": "users.global_id",
}

# Characters that corrupt an ID when it is interpolated into SQL, JSON or a serialized list.
_UNSAFE_CHARS_PATTERN = r"""[ \n,'"\\\[\]]"""

# Entered IDs shorter than this are too ambiguous for prefix matching.
_MIN_PREFIX_LENGTH = 8


def _audit_foreign_key(tables: Tables, foreign_key: str) -> DataFrame:
    key_counts_df = (
        tables.read(*foreign_key.split(".")).toDF("id").groupBy("id").count()
    )
    referenced_keys_df = (
        tables.read(*LINKS[foreign_key].split(".")).toDF("target").distinct()
    )
    is_orphan_sql = "id IS NOT NULL AND target IS NULL"
    return key_counts_df.join(
        referenced_keys_df, F.expr("id = target"), "left"
    ).selectExpr(
        f"'{foreign_key}' AS link",
        "nvl(sum(count), 0) AS n_rows",
        "nvl(sum(count) FILTER (WHERE id IS NULL), 0) AS n_null",
        f"nvl(sum(count) FILTER (WHERE {is_orphan_sql}), 0) AS n_orphan_rows",
        f"count_if({is_orphan_sql}) AS n_orphan_ids",
    )


def orphan_id_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count null and orphaned IDs for each foreign key in `LINKS`."""
    tables = open_tables(spark, inputs)
    return reduce(
        DataFrame.unionByName,
        (_audit_foreign_key(tables, foreign_key) for foreign_key in LINKS),
    )


def global_id_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List job and user IDs that are duplicated, differ only in case, or are unsafe unescaped."""
    tables = open_tables(spark, inputs)
    jobs_df, users_df = (
        tables.read(entity, "id", "global_id").selectExpr(f"'{entity}' AS entity", "*")
        for entity in ("jobs", "users")
    )
    ids_df = (
        jobs_df.unionByName(users_df)
        .filter("global_id IS NOT NULL")
        .groupBy("entity", "global_id")
        .agg(F.expr("count(*) AS n_rows"), F.expr("min(id) AS first_id"))
        .withColumn("folded", ascii_lower("global_id"))
        .withColumn(
            "unsafe",
            F.expr("global_id = ''") | F.col("global_id").rlike(_UNSAFE_CHARS_PATTERN),
        )
    )
    case_collisions_df = ids_df.groupBy("entity", "folded").count().filter("count > 1")
    return (
        skew_join(ids_df, case_collisions_df, ["entity", "folded"], "left")
        .selectExpr(
            "entity",
            "global_id",
            "n_rows",
            "first_id",
            "count IS NOT NULL AS case_twin",
            "unsafe",
        )
        .filter("n_rows > 1 OR case_twin OR unsafe")
    )


def unknown_job_repairs(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List worklist IDs that match no job, and suggest a correction when it is unambiguous.

    Matching ignores whitespace and ASCII case, and allows truncated IDs. To match prefixes with an
    equi-join, each job ID is exploded into its prefixes at the lengths of the unmatched IDs.
    """
    tables = open_tables(spark, inputs)
    jobs_df = get_all_jobs(tables)
    unmatched_df = checkpoint_dataframe(
        tables.read("worklist_rows", "global_id", "row_no")
        .filter("global_id IS NOT NULL")
        .groupBy("global_id")
        .agg(F.expr("min(row_no) AS first_row_no"))
        .join(jobs_df.toDF("global_id"), "global_id", "left_anti")
        .withColumn("stem", normalize_id("global_id"))
    )
    prefix_eligible_df = unmatched_df.filter(f"length(stem) >= {_MIN_PREFIX_LENGTH}")
    prefix_lengths_df = prefix_eligible_df.selectExpr("collect_set(length(stem))")
    prefixes_sql = (
        "transform(filter(lengths, n -> n < length(loose)), n -> left(loose, n))"
    )
    job_prefixes_df = (
        jobs_df.select(
            JOB_ID_COL,
            normalize_id(JOB_ID_COL).alias("loose"),
            prefix_lengths_df.scalar().alias("lengths"),
        )
        .filter("loose != ''")
        .selectExpr(JOB_ID_COL, f"explode(array_append({prefixes_sql}, loose)) AS stem")
    )
    matches_df = (
        skew_join(
            job_prefixes_df, unmatched_df.select("stem").distinct(), "stem", "left_semi"
        )
        .groupBy("stem")
        .agg(F.expr("count(*) AS n_matches"), F.min(JOB_ID_COL).alias(JOB_ID_COL))
    )
    return skew_join(unmatched_df, matches_df, "stem", "left").selectExpr(
        "global_id AS typed_id",
        "first_row_no",
        "nvl(n_matches, 0) AS n_matches",
        f"IF(n_matches = 1, {JOB_ID_COL}, NULL) AS suggested_id",
    )


def near_miss_ids(
    spark: SparkSession, inputs: Inputs, max_distance: int = 2
) -> DataFrame:
    """Find known IDs within `max_distance` edits of each unmatched worklist or staff ID.

    A mistyped job ID skips the job, and a mistyped staff ID lets that person be contacted. `entity`
    is the table of the match, and `suggested` is true if it is the unique closest match.
    """
    tables = open_tables(spark, inputs)

    def read_ids(entity: str, table_name: str, id_col: str = "global_id") -> DataFrame:
        return tables.read(table_name, id_col).selectExpr(
            f"'{entity}' AS entity", f"{id_col} AS id"
        )

    known_ids_df = read_ids("jobs", "jobs").union(read_ids("users", "users")).distinct()
    entered_ids_df = (
        read_ids("jobs", "worklist_rows")
        .union(read_ids("users", "staff", "user_global_id"))
        .distinct()
    )
    unmatched_df = entered_ids_df.join(known_ids_df, ["entity", "id"], "left_anti")
    matches_df = materialize(
        edit_distance_join(unmatched_df, known_ids_df, max_distance, within=["entity"])
    )
    nearest_df = (
        matches_df.groupBy("entity", "typed_id", "distance")
        .count()
        .groupBy("entity", "typed_id")
        .agg(F.expr("min(struct(distance, count)) AS nearest"))
    )
    return skew_join(matches_df, nearest_df, ["entity", "typed_id"]).selectExpr(
        *matches_df.columns,
        "distance = nearest.distance AND nearest.count = 1 AS suggested",
    )

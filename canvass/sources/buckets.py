"""Recommendation history stored as a bucketed Spark table, so that runs never shuffle it.

The bucket column is a (job, candidate) struct. Bucketing by job alone would skew a hot job into one
task; bucketing by pair spreads every job across all buckets. Aggregations and joins on the pair
then read each bucket without a shuffle, and a pair lookup is pruned to one bucket. Files are
sorted, so a job lookup skips the Parquet pages of other jobs.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL
from canvass.operators.skew import replicate_rows
from canvass.sources import files
from canvass.sources.schemas import conform_to_schema
from canvass.sources.store import StoredTable
from canvass.sources.tables import Location

ROWS_PER_BUCKET = 10_000_000
FILES_PER_BUCKET = 16

# Each folder records its layout in an empty marker file named with this prefix and the bucket count.
_BUCKET_MARKER_PREFIX = "_buckets-"


def pair_key(job_col: Column, candidate_col: Column) -> Column:
    """Build the (job, candidate) struct used as the bucket column."""
    return F.struct(
        job_col.alias(JOB_ID_COL), candidate_col.alias(CANDIDATE_ID_COL)
    ).alias("pair")


def _read_bucket_count(spark: SparkSession, folder: str) -> int:
    (marker_name,) = files.glob_names(spark, folder, f"{_BUCKET_MARKER_PREFIX}*")
    return int(marker_name.removeprefix(_BUCKET_MARKER_PREFIX))


def _register_table(spark: SparkSession, folder: str) -> str:
    """Register `folder` as a table if needed and return the table name.

    Spark only reads bucketing metadata from its catalog.
    """
    qualified_path = files.qualify_path(spark, folder)
    table_name = (
        f"canvass_history_{hashlib.sha256(qualified_path.encode()).hexdigest()[:32]}"
    )
    if not spark.catalog.tableExists(table_name):
        escaped_path = qualified_path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {table_name}
                (pair struct<{JOB_ID_COL}: string, {CANDIDATE_ID_COL}: string>, recommend_at date) USING parquet
                CLUSTERED BY (pair) SORTED BY (pair) INTO {_read_bucket_count(spark, folder)} BUCKETS
                LOCATION '{escaped_path}'""")
    return table_name


def _insert_rows(rows: DataFrame, folder: str) -> None:
    """Insert history rows, writing at most one file per bucket."""
    spark = rows.sparkSession
    keyed_df = rows.select(
        pair_key(F.col("job_id"), F.col(CANDIDATE_ID_COL)), "recommend_at"
    )
    repartitioned_df = keyed_df.repartition(_read_bucket_count(spark, folder), "pair")
    repartitioned_df.write.insertInto(_register_table(spark, folder))


@dataclass(frozen=True)
class BucketedHistory(Location):
    """The location of a bucketed history. Pass it to `Tables` as `rec_history`, or to `History`.

    The folder at `path` is self-describing, so any session can open it with or without a metastore.
    """

    @classmethod
    def create(cls, rows: DataFrame, path: str, buckets: int | None = None) -> Self:
        """Write history rows to `path`, atomically replacing any existing rows.

        The bucket count defaults to one per `ROWS_PER_BUCKET` rows, and at least one per core.
        """
        spark, rows = rows.sparkSession, conform_to_schema(rows, "rec_history")
        num_cores = spark.sparkContext.defaultParallelism
        buckets = buckets or max(rows.count() // ROWS_PER_BUCKET + 1, num_cores)

        def write_buckets(folder: str) -> None:
            files.touch(spark, f"{folder}/{_BUCKET_MARKER_PREFIX}{buckets:d}")
            _insert_rows(rows, folder)

        StoredTable(spark, path).replace_with(write_buckets)
        return cls(path)

    def compact(self, spark: SparkSession, buckets: int | None = None) -> None:
        """Rewrite the table to merge small files from appends or to change the bucket count."""
        self.create(self.load(spark), self.path, buckets)

    def tidy(
        self,
        spark: SparkSession,
        rows_per_bucket: int = ROWS_PER_BUCKET,
        files_per_bucket: int = FILES_PER_BUCKET,
    ) -> bool:
        """Compact the history if its buckets have too many rows or files; return whether it did.

        Each bucket is read by one task, and every append adds a file to it. The bucket count is
        doubled until the rows fit, so growth rewrites each row only about twice on average.
        """
        stored_df = self._keyed(spark)
        buckets = _read_bucket_count(spark, StoredTable(spark, self.path).last_full())
        doublings = (
            max(stored_df.count() - 1, 0) // (buckets * rows_per_bucket)
        ).bit_length()
        if (
            needs_compaction := doublings > 0
            or files.count_files(stored_df) > buckets * files_per_bucket
        ):
            self.compact(spark, buckets << doublings)
        return needs_compaction

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the current rows using the declared column names."""
        return _flatten_pair_key(self._keyed(spark))

    def append(self, rows: DataFrame, types: Mapping[str, str] | None = None) -> None:
        """Append rows to their buckets. Only the new rows are shuffled."""
        _insert_rows(rows, StoredTable(rows.sparkSession, self.path).last_full())

    def lookup(
        self, spark: SparkSession, job_id: str, candidate_id: str | None = None
    ) -> DataFrame:
        """Return the rows for one job, optionally filtered to one candidate."""
        rows = self._keyed(spark).filter(F.col("pair")[JOB_ID_COL] == job_id)
        if candidate_id is not None:
            rows = rows.filter(
                F.col("pair") == pair_key(F.lit(job_id), F.lit(candidate_id))
            )
        return _flatten_pair_key(rows)

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return each distinct `pair` and its two fields. Join on `pair` to avoid a shuffle."""
        non_null_df = self._keyed(spark).filter(
            F.col("pair")[CANDIDATE_ID_COL].isNotNull()
        )
        return non_null_df.select("pair").distinct().select("pair", "pair.*")

    def drop_recorded(self, rows: DataFrame) -> DataFrame:
        """Drop rows whose (job, candidate) pair is in the history. Only `rows` is shuffled."""
        keyed_df = rows.withColumn(
            "pair", pair_key(F.col(JOB_ID_COL), F.col(CANDIDATE_ID_COL))
        )
        recorded_pairs_df = self.pairs(rows.sparkSession).select("pair").hint("merge")
        return keyed_df.join(recorded_pairs_df, "pair", "left_anti").drop("pair")

    def lacking(self, wanted: DataFrame, condition: Column) -> DataFrame:
        """Return `wanted` minus the stored rows matching `condition`, preserving duplicates."""
        keyed_df = wanted.select(
            pair_key(F.col("job_id"), F.col(CANDIDATE_ID_COL)), "recommend_at"
        )
        stored_df = self._keyed(wanted.sparkSession).filter(condition)
        counts_by_date = F.expr(
            "map_from_entries(collect_list((recommend_at, count))) AS held"
        )
        stored_counts_df = (
            stored_df.groupBy("pair", "recommend_at")
            .count()
            .groupBy("pair")
            .agg(counts_by_date)
        )
        wanted_counts_df = keyed_df.groupBy("pair", "recommend_at").count()
        missing_counts_df = wanted_counts_df.join(
            stored_counts_df.hint("merge"), "pair", "left"
        ).selectExpr(
            "pair", "recommend_at", "count - nvl(held[recommend_at], 0) AS n_lacking"
        )
        return _flatten_pair_key(replicate_rows(missing_counts_df, "n_lacking"))

    def _keyed(self, spark: SparkSession) -> DataFrame:
        table_name = _register_table(spark, StoredTable(spark, self.path).last_full())
        spark.catalog.refreshTable(table_name)
        return spark.table(table_name)


def _flatten_pair_key(keyed_df: DataFrame) -> DataFrame:
    return keyed_df.selectExpr(
        f"pair.{JOB_ID_COL} AS job_id", "recommend_at", f"pair.{CANDIDATE_ID_COL}"
    )

"""The append-only history table, which is both an input and an output of every run."""

from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.digests import diff_tables
from canvass.operators.skew import replicate_rows
from canvass.sources import files
from canvass.sources.buckets import BucketedHistory
from canvass.sources.schemas import conform_to_schema, get_actual_types
from canvass.sources.tables import Location, Tables


class History:
    """An append-only history table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.location = location

    @classmethod
    def copy_of(cls, tables: Tables, path: str) -> Self:
        """Return the Parquet history at `path`, backfilled with any missing `rec_history` rows."""
        replica = cls(tables.spark, Location(path))
        if files.exists(tables.spark, path) and files.glob_names(
            tables.spark, path, "[^._]*"
        ):
            replica.catch_up(tables.read("rec_history"))
        else:
            replica.location.append(tables.read("rec_history"))
        return replica

    def read(self, day: date | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to one day."""
        return conform_to_schema(self.location.load(self.spark), "rec_history").filter(
            _matches_date(day)
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplicating. Use `top_up` to recover from an interrupted append."""
        self.location.append(conform_to_schema(rows, "rec_history"), self._types)

    def top_up(self, wanted: DataFrame, day: date | None = None) -> None:
        """Append missing rows until each is stored at least as often as it occurs in `wanted`.

        This is idempotent, and completes an interrupted append. If all rows in `wanted` share one
        date, pass it as `day` to avoid scanning other dates.
        """
        wanted = conform_to_schema(wanted, "rec_history")
        stored_df = self.location.load(self.spark)
        if isinstance(self.location, BucketedHistory):
            missing_df = self.location.lacking(wanted, _matches_date(day))
        else:
            missing_df = wanted.exceptAll(
                conform_to_schema(stored_df, "rec_history").filter(_matches_date(day))
            )
        self.location.append(missing_df, get_actual_types(stored_df))

    def catch_up(self, source_df: DataFrame) -> None:
        """Like `top_up`, but from another full history. Only possibly missing rows are shuffled.

        Dates that exist only in this history, such as those of its own runs, are skipped.
        """
        missing_df = _diff_histories(source_df, self.read(), surplus_only=True)
        self.append(replicate_rows(missing_df, "n_one - n_other"))

    def sync_with(self, other: Self) -> DataFrame:
        """Append missing rows to both histories until every row has the same count in each.

        Returns the rows whose counts differed before the sync: `n_one` in this history and
        `n_other` in `other`. A side with no missing rows is not written to. Rerun if interrupted.
        """
        diff_df, missing_counts = files.materialize_with_metrics(
            _diff_histories(self.read(), other.read()),
            here="count_if(n_one < n_other)",
            there="count_if(n_other < n_one)",
        )
        if missing_counts["here"]:
            self.append(replicate_rows(diff_df, "n_other - n_one"))
        if missing_counts["there"]:
            other.append(replicate_rows(diff_df, "n_one - n_other"))
        return diff_df

    @cached_property
    def _types(self) -> dict[str, str]:
        return get_actual_types(self.location.load(self.spark))


def _matches_date(day: date | None) -> Column:
    return F.lit(True) if day is None else F.col("recommend_at") == F.lit(day)


def _diff_histories(
    left_df: DataFrame, right_df: DataFrame, surplus_only: bool = False
) -> DataFrame:
    """Diff two histories, comparing whole days first since they usually differ in only a few runs."""
    return diff_tables(
        left_df, right_df, roots=["recommend_at"], surplus_only=surplus_only
    )

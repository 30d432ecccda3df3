"""Versioned output tables with atomic, crash-safe writes.

Each write goes to a new numbered subfolder and is committed by its `_SUCCESS` marker. Nothing is
overwritten or deleted, so a job can read a table while writing its next version. Concurrent writers
to the same table are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canvass.operators.skew import bloom_semi_join, skew_join
from canvass.session import run_concurrently
from canvass.sources import files

# Subfolder suffixes: "full" is a snapshot of the whole table, "part" is an incremental append.
_FULL, _PART = "full", "part"

# Fail on malformed JSON records instead of returning nulls, and lift the string length limit.
_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}


class StoredTable:
    """A table that supports atomic replace and append."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self._declared = self._schema = schema
        self._format = file_format

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.folders())

    def folders(self) -> list[str]:
        """Return the subfolders of the current version, oldest first. All others are obsolete."""
        active_folders = []
        for name in reversed(self._attempts()):
            if files.is_write_complete(self.spark, f"{self.path}/{name}"):
                active_folders.insert(0, f"{self.path}/{name}")
                if name.endswith(_FULL):
                    break
        return active_folders

    def last_full(self) -> str:
        """Return the subfolder of the latest full snapshot."""
        if not (folders := self.folders()):
            raise FileNotFoundError(f"no complete write at {self.path}")
        return folders[0]

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result."""
        return self.load(self.folders())

    def load(self, folders: list[str]) -> DataFrame:
        """Read the given subfolders of the table."""
        if not folders:
            raise FileNotFoundError(f"no complete write at {self.path}")
        return self.spark.read.load(
            folders, self._format, self._schema, **_READ_OPTIONS
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and read them back from storage."""
        self._write(rows, _FULL)
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append `rows` atomically."""
        self._write(rows, _PART)

    def appender(self) -> Callable[[DataFrame], DataFrame]:
        """Return a function that appends a batch and reads only that batch back from storage.

        Intended for a long series of appends. Existing versions are listed only once, so nothing
        else may write to the table while the function is in use.
        """
        versions = count(self.next_number())
        return lambda rows: self.load([self._write(rows, _PART, next(versions))])

    def write_once(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, first building and writing it if no earlier attempt committed."""
        return self.read() if self.exists() else self.replace(build_fn())

    def replace_with(self, save_fn: Callable[[str], None]) -> str:
        """Replace the contents with an artifact, such as a model, and return its subfolder.

        `save_fn` is called with the subfolder to write to.
        """
        return self._write_with(save_fn, _FULL)

    def append_with(self, save_fn: Callable[[str], None]) -> str:
        """Like `replace_with`, but append to the existing contents."""
        return self._write_with(save_fn, _PART)

    def next_number(self) -> int:
        """Return the next version number, which exceeds that of every write, committed or not."""
        return (
            max((int(name.partition("-")[0]) for name in self._attempts()), default=0)
            + 1
        )

    def _attempts(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if name.endswith((_FULL, _PART))]

    def _next_folder(self, write_type: str, version: int | None = None) -> str:
        return f"{self.path}/{version or self.next_number():010d}-{write_type}"

    def _write_with(self, save_fn: Callable[[str], None], write_type: str) -> str:
        save_fn(folder := self._next_folder(write_type))
        files.touch(self.spark, f"{folder}/_SUCCESS")
        return folder

    def _write(
        self, rows: DataFrame, write_type: str, version: int | None = None
    ) -> str:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(folder := self._next_folder(write_type, version), self._format)
        if write_type == _FULL or self._schema is None:
            self._schema = self._declared or rows.schema
        return folder


class StoredBundle:
    """A group of related tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._writes = StoredTable(spark, path)

    def folders(self) -> list[str]:
        """Return the subfolders of the latest full snapshot and later appends, oldest first."""
        return self._writes.folders()

    def replace(self, **tables: DataFrame | DataFrameWriter) -> None:
        """Write `tables` concurrently as a new snapshot. Pass a writer to set a table's layout."""
        self._writes.replace_with(partial(self._save, tables))

    def append(self, **tables: DataFrame | DataFrameWriter) -> None:
        """Append `tables` to the bundle in a new subfolder."""
        self._writes.append_with(partial(self._save, tables))

    def read(
        self, schemas: Mapping[str, str], folder: str | None = None
    ) -> dict[str, DataFrame]:
        """Read the tables named in `schemas` from `folder` (default: the latest full snapshot)."""
        spark, folder = self._writes.spark, folder or self._writes.last_full()
        return {
            name: spark.read.load(f"{folder}/{name}", "parquet", schema)
            for name, schema in schemas.items()
        }

    def _save(
        self, tables: Mapping[str, DataFrame | DataFrameWriter], folder: str
    ) -> None:
        write_fns = [
            partial(getattr(table, "write", table).parquet, f"{folder}/{name}")
            for name, table in tables.items()
        ]
        run_concurrently(self._writes.spark, *write_fns)


class KeyedTable:
    """A merge-on-read table backed by an append-only log, with last-write-wins semantics per key.

    A key may have multiple rows and must not be null. Upserts do not read the table, except that
    every `compact_after`th write compacts it. Upserts are idempotent, so a streaming query can
    safely replay a batch after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_after: int = 128,
    ):
        self.key = list(key)
        self._log = StoredTable(spark, path)
        self._compact_after = compact_after

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._log.exists()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        If `near` is given, a Bloom filter on the first key column prunes nearly all rows that have
        no match in it during the scan.
        """

        def load_filtered(folders: list[str]) -> DataFrame:
            rows = self._log.load(folders)
            return rows if near is None else bloom_semi_join(rows, near, self.key[0])

        folders = self._log.folders()
        current_df = rows = load_filtered(folders).filter("_is_row")
        if change_folders := folders[1:]:
            latest_versions_df = (
                load_filtered(change_folders)
                .groupBy(*self.key)
                .agg(F.max("_write").alias("_last"))
            )
            current_df = skew_join(rows, latest_versions_df, self.key, "left").filter(
                "(_write < _last) IS NOT TRUE"
            )
        return current_df.select(*rows.columns).drop("_is_row", "_write")

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self._log.replace(rows.selectExpr("*", "true AS _is_row", "0 AS _write"))

    def upsert(self, rows: DataFrame, cleared: DataFrame | None = None) -> None:
        """Upsert `rows` by key, and delete previously stored rows whose key is in `cleared`."""
        changes_df = rows.withColumn("_is_row", F.lit(True))
        version = self._log.next_number()
        if cleared is not None:
            changes_df = changes_df.unionByName(
                cleared.select(*self.key), allowMissingColumns=True
            )
        self._log.append(changes_df.withColumn("_write", F.lit(version)))
        if version % self._compact_after == 0:
            self.replace(self.read())

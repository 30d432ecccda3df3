"""Input table locations and readers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.session import run_concurrently
from canvass.sources.schemas import SCHEMAS, conform_to_schema


@dataclass(frozen=True)
class Location:
    """A catalog table, or any Spark data source that provides its own schema.

    Attributes:
        path: A file or directory, for file-based formats.
        table: A table name in the session catalog. If set, `path` and `format` are ignored.
        format: The data source format, such as "parquet", "orc" or "jdbc".
        options: Data source options, such as "url" and "dbtable". May contain credentials.
        columns: Mapping from declared to stored column names, for columns where they differ.
    """

    path: str | None = None
    table: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    def load(self, spark: SparkSession) -> DataFrame:
        """Load the current data and rename stored columns to their declared names."""
        reader = spark.read.options(**self.options)
        df = (
            reader.table(self.table)
            if self.table
            else reader.load(self.path, self.format)
        )
        if not self.columns:
            return df
        shadowed_cols = [
            name for name in self.columns if name not in self.columns.values()
        ]
        stored_to_declared = {stored: name for name, stored in self.columns.items()}
        df = df.drop(*shadowed_cols)
        return df.toDF(*(stored_to_declared.get(name, name) for name in df.columns))

    def append(self, rows: DataFrame, types: Mapping[str, str] | None = None) -> None:
        """Append rows using the stored column names, casting to the stored `types` if given."""
        types = types or dict(rows.dtypes)
        stored_cols = [
            F.col(name).cast(types[name]).alias(self.columns.get(name, name))
            for name in rows.columns
        ]
        rows = rows.select(*stored_cols)
        if self.table:
            rows.sparkSession.sql(
                "INSERT INTO IDENTIFIER(:name) BY NAME SELECT * FROM {rows}",
                args={"name": self.table},
                rows=rows,
            )
        else:
            rows.write.options(**self.options).save(
                self.path, self.format, mode="append"
            )


class Tables:
    """A job's input tables, loaded lazily and validated against their schemas.

    Each table is opened only once, so repeated reads within a job see the same files.
    """

    def __init__(self, spark: SparkSession, **sources: Location | DataFrame):
        self.spark = spark
        self._sources = sources
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Return the tables at `<folder>/<table>.parquet`, each a file or a directory."""
        return cls(
            spark, **{table: Location(f"{folder}/{table}.parquet") for table in SCHEMAS}
        )

    def replacing(self, **sources: Location | DataFrame) -> Self:
        """Return a copy with the given table sources overridden."""
        tables = type(self)(self.spark, **{**self._sources, **sources})
        opened = dict(self._opened)
        tables._opened = {
            table: df for table, df in opened.items() if table not in sources
        }
        return tables

    def open(self, *tables: str) -> Self:
        """Open tables concurrently, since each blocks on file listing and schema discovery."""
        stored_tables = [
            table for table in tables if isinstance(self.source(table), Location)
        ]
        if unopened := [table for table in stored_tables if table not in self._opened]:
            run_concurrently(
                self.spark, *(partial(self.as_stored, table) for table in unopened)
            )
        return self

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns, or all declared columns. Other columns need not exist."""
        return conform_to_schema(self.as_stored(table), table, columns)

    def source(self, table: str) -> Location | DataFrame:
        """Return the configured source of a table."""
        if table not in self._sources:
            raise LookupError(f"no location was given for table {table}")
        return self._sources[table]

    def as_stored(self, table: str) -> DataFrame:
        """Return a table with its source types and all columns, including undeclared ones."""
        if not isinstance(source := self.source(table), Location):
            return source
        if table not in self._opened:
            self._opened[table] = source.load(self.spark)
        return self._opened[table]


Inputs = Tables | str


def open_tables(spark: SparkSession, inputs: Inputs) -> Tables:
    """Return `inputs` as `Tables`, treating a path as a folder of Parquet tables."""
    return (
        inputs if isinstance(inputs, Tables) else Tables.in_folder(spark, str(inputs))
    )

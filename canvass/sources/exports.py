"""Read and write sheet exports as JSON files."""

from pyspark.sql import DataFrame, SparkSession

from canvass.sources.store import StoredTable

# Each archived export is one JSON line. The body stays a string so malformed bodies are preserved,
# and the timestamp is stored as epoch microseconds to avoid precision loss and time zone ambiguity.
_ARCHIVE_SCHEMA = "export_id bigint, sheet_id string, fetched_at_us bigint, body string"


def archive_exports(exports_df: DataFrame, path: str) -> None:
    """Write exports to `path` as JSON Lines, replacing any existing archive."""
    archive_df = exports_df.selectExpr(
        "export_id", "sheet_id", "unix_micros(fetched_at) AS fetched_at_us", "body"
    )
    StoredTable(exports_df.sparkSession, path, _ARCHIVE_SCHEMA, "json").replace(
        archive_df
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as a `sheet_exports` table."""
    archive_df = StoredTable(spark, path, _ARCHIVE_SCHEMA, "json").read()
    return archive_df.selectExpr(
        "export_id", "sheet_id", "timestamp_micros(fetched_at_us) AS fetched_at", "body"
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read files saved as `<folder>/<sheet id>/<any name>.json` as a `sheet_exports` table.

    Each file holds one sheet service response. Its modification time is used as `fetched_at`.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(path) AS export_id",
        "element_at(split(path, '/'), -2) AS sheet_id",
        "modificationTime AS fetched_at",
        "string(content) AS body",
    )

"""Corpus table definitions and helpers for joining results back to their source documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}

# Join key for per-document results. Rows with the same id but different text get separate results.
DOCUMENT_KEY_COLS = ["doc_id", "version"]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the declared columns of `<folder>/<table>.parquet`."""
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*TABLE_COLUMNS[table])


def version() -> Column:
    """Return the `version` column, a hash of the document's text."""
    return F.xxhash64("text").alias("version")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, replacing existing columns with the same names."""
    temp_col = get_unused_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_results(
    docs: DataFrame, results: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join `results`, which must be unique on `DOCUMENT_KEY_COLS`, to `docs` as struct `name`."""
    result_col = F.col(name)
    join_condition = F.col("doc_id").eqNullSafe(result_col["doc_id"]) & (
        F.xxhash64("text") == result_col["version"]
    )
    return docs.join(results.select(F.struct("*").alias(name)), join_condition, how)


def extract_byte_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the substrings between the given UTF-8 byte offsets in one pass over the text."""

    def slice_bytes(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: data.substr(start + 1, end - start).cast("string"),
        )

    return F.transform(F.array(text.cast("binary")), slice_bytes)[0]

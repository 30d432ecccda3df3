"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output and the corpus directory. All stages but
the last return only the `documents` columns. Nulls, duplicate rows and empty input are handled as
documented by each stage's operator; empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.corpus import TABLE_COLUMNS, read_table
from canvass.llm.decontamination import drop_contaminated, find_contamination
from canvass.llm.line_dedup import dedup_lines
from canvass.llm.packing import pack_documents
from canvass.llm.quality import classify_quality, fit_quality_model
from canvass.llm.simhash_dedup import drop_near_duplicates
from canvass.sources.files import delete_materialized, materialize_with_cleanup


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*TABLE_COLUMNS["documents"])


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier trained on the labeled subset of `docs`."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _select_document_columns(
        classify_quality(_select_document_columns(docs), model).filter("keep")
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents and update `n_chars` for affected documents."""
    n_chars = F.when(F.size("dropped") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _select_document_columns(
        dedup_lines(_select_document_columns(docs)).withColumn("n_chars", n_chars)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(_select_document_columns(docs), shingle=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    contamination_df = find_contamination(
        _select_document_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _select_document_columns(drop_contaminated(contamination_df))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the segments with their token IDs."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs

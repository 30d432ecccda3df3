"""Queries that run each corpus operator on a folder of tables with its standard settings.

The reports reduce texts and token ids to digests, so runs can be compared without storing either.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.backoff import score_by_backoff
from canvass.llm.collocations import count_phrases, rank_collocations
from canvass.llm.corpus import read_table
from canvass.llm.decontamination import measure_contamination
from canvass.llm.fingerprints import to_hex
from canvass.llm.language import fit_language_model, identify_language
from canvass.llm.line_dedup import dedup_lines
from canvass.llm.nearest import search
from canvass.llm.packing import pack_documents
from canvass.llm.quality import fit_quality_model, score_quality
from canvass.llm.simhash_dedup import near_duplicate_groups
from canvass.llm.spelling import group_spellings, extract_words
from canvass.llm.substring_dedup import find_repeats, remove_repeats
from canvass.llm.vector_index import VectorIndex


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` quarter from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and its `keep` flag."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_table(spark, folder, "labels"))
    )
    suffixes = ("score", "evidence", "prior")
    return scored.select(
        "doc_id",
        "keep",
        *(f"{label}_{suffix}" for label in ("quality", "toxic") for suffix in suffixes),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    chunks = pack_documents(read_table(spark, folder, "documents"))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark items, and the items' digest."""
    docs, benchmark = (
        read_table(spark, folder, table) for table in ("documents", "benchmark")
    )
    return measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of common lines removed and a digest of the remaining text."""
    return dedup_lines(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(nvl(text, ''), 256) AS kept_sha256",
    )


def deduplicated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count words removed as duplicates of earlier text per document, and hash the remainder."""
    docs = read_table(spark, folder, "documents")
    return remove_repeats(docs, find_repeats(docs)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint = to_hex(F.col("fingerprint")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on all other documents."""
    return score_by_backoff(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2,000 strongest collocations of two to four words for each language."""
    return rank_collocations(count_phrases(read_table(spark, folder, "documents")))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each recurring word to a more frequent spelling at edit distance 1, if one exists."""
    return group_spellings(extract_words(read_table(spark, folder, "documents")))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return search(VectorIndex.build(embeddings), embeddings.filter("vec_id % 20 = 0"))

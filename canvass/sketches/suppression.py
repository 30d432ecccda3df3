"""Bloom filters for exclusions, using about three bytes per excluded pair and no plaintext ids.

The filters have no false negatives and a false positive rate of about 0.15%. Each job's filter is
sized to its exclusion count and stored as one row per 64-bit word. All bits for an id fall in one
word (a blocked Bloom filter; Putze, Sanders and Singler, 2007), so building and probing are plain
aggregations and joins that distribute a hot job's filter across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL
from canvass.operators.exclusions import get_job_exclusions, staff_ids
from canvass.operators.selection import filter_eligible_scores, highest_per_pair
from canvass.operators.skew import skew_join
from canvass.operators.worklist import listed_jobs, filter_and_merge_by_jobs
from canvass.settings import NATIONALITIES
from canvass.sources.files import resolve_output_folder, materialize
from canvass.sources.store import StoredBundle
from canvass.sources.tables import Inputs, Tables, open_tables

FILTER_SCHEMAS = {
    "sizes": "job_global_id string, n_words bigint",
    "words": "job_global_id string, word_no bigint, bits bigint",
    "staff": "fingerprint bigint",
}

_IDS_PER_WORD = 3
_BITS_PER_ID = 6

# Include the job id in the hash so that no candidate is a false positive in every job's filter.
_DIGEST_SQL = f"xxhash64({JOB_ID_COL}, candidate_id) AS digest"
_WORD_INDEX_SQL = "pmod(xxhash64(digest), n_words) AS word_no"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((digest >> {6 * bit}) & 63))" for bit in range(_BITS_PER_ID)
)

# Staff exclusions apply to every job, so a false positive would exclude a candidate from all jobs.
# Store a full 64-bit fingerprint per staff id instead.
_FINGERPRINT_SQL = "xxhash64(candidate_id) AS fingerprint"


def build_filters(tables: Tables, jobs: DataFrame, filters: StoredBundle) -> None:
    """Build and store the exclusion Bloom filters for `jobs`, along with staff fingerprints."""
    digests_df = materialize(
        get_job_exclusions(tables, jobs).selectExpr(JOB_ID_COL, _DIGEST_SQL).distinct()
    )
    sizes_df = digests_df.groupBy(JOB_ID_COL).agg(
        F.expr(f"ceil(count(*) / {_IDS_PER_WORD}) AS n_words")
    )
    words_df = (
        skew_join(digests_df, sizes_df, JOB_ID_COL)
        .groupBy(JOB_ID_COL, F.expr(_WORD_INDEX_SQL))
        .agg(F.expr(f"bit_or({_BIT_MASK_SQL}) AS bits"))
    )
    filters.replace(
        sizes=sizes_df,
        words=words_df,
        staff=staff_ids(tables).selectExpr(_FINGERPRINT_SQL),
    )


def screen(df: DataFrame, filters: StoredBundle) -> DataFrame:
    """Return the (job, candidate) rows that are definitely not excluded.

    The guarantee only holds for jobs that the filters were built for.
    """
    filter_tables = filters.read(FILTER_SCHEMAS)
    hashed_df = df.selectExpr("*", _DIGEST_SQL, _FINGERPRINT_SQL)
    non_staff_df = hashed_df.join(filter_tables["staff"], "fingerprint", "left_anti")
    indexed_df = skew_join(
        non_staff_df, filter_tables["sizes"], JOB_ID_COL, "left"
    ).selectExpr("*", _WORD_INDEX_SQL)
    probed_df = skew_join(
        indexed_df, filter_tables["words"], [JOB_ID_COL, "word_no"], "left"
    )
    return probed_df.filter(f"(({_BIT_MASK_SQL}) & ~nvl(bits, 0)) != 0").select(
        *df.columns
    )


def approx_suppression(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    nationalities: Sequence[str] = NATIONALITIES,
) -> DataFrame:
    """Store filters for the worklist jobs and screen their eligible scores using only those."""
    tables = open_tables(spark, inputs)
    jobs_df = listed_jobs(tables)
    filters = StoredBundle(
        spark, f"{resolve_output_folder(spark, output)}/exclusion_filters"
    )
    build_filters(tables, jobs_df, filters)
    scores_df = filter_eligible_scores(tables.read("scores"), nationalities)
    return screen(
        filter_and_merge_by_jobs(scores_df, jobs_df, highest_per_pair), filters
    )

"""Job similarity based on applicant overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators.exclusions import applicants, build_exclusion_pairs
from canvass.operators.overlaps import OTHER_JOB, ApplicantGraph, OverlapThreshold
from canvass.operators.skew import skew_join
from canvass.operators.worklist import get_all_jobs, listed_jobs
from canvass.sources.files import materialize
from canvass.sources.tables import Inputs, open_tables

# The minimum applicant overlap that links two jobs into the same family.
FAMILY_LINK_THRESHOLD = OverlapThreshold(3, Fraction(1, 5))


def similar_jobs_by_applicants(
    spark: SparkSession, inputs: Inputs, k: int = 10
) -> DataFrame:
    """Find each job's `k` most similar jobs among those sharing at least two applicants with it."""
    graph = ApplicantGraph(applicants(open_tables(spark, inputs)))
    return graph.nearest(k).select(
        JOB_ID_COL, "pos", OTHER_JOB, "n_shared", "similarity"
    )


def _with_family_id(jobs: DataFrame, members: DataFrame) -> DataFrame:
    joined = skew_join(jobs, members, JOB_ID_COL, "left")
    return joined.withColumn("family_id", F.coalesce("family_id", JOB_ID_COL))


def job_families(
    spark: SparkSession, inputs: Inputs, link: OverlapThreshold = FAMILY_LINK_THRESHOLD
) -> DataFrame:
    """Group jobs that are transitively connected by shared applicants, such as reposts.

    Exclusions apply per job, so each member of a family may contact the same candidates again. A
    family is identified by its lowest job id.
    """
    tables = open_tables(spark, inputs)
    members = ApplicantGraph(applicants(tables)).families(link)
    sizes = members.groupBy("family_id").agg(F.expr("count(*) + 1 AS size"))
    jobs_with_sizes = skew_join(
        _with_family_id(get_all_jobs(tables), members), sizes, "family_id", "left"
    )
    return jobs_with_sizes.selectExpr(
        JOB_ID_COL, "family_id", "nvl(size, 1) AS family_size"
    )


def family_exclusions(
    spark: SparkSession, inputs: Inputs, link: OverlapThreshold = FAMILY_LINK_THRESHOLD
) -> DataFrame:
    """Compute each listed job's exclusions from the applicants and history of its whole family.

    Returns one row per job and candidate, with a flag for each reason. `inherited` marks candidates
    excluded only by another family member, whom a repost would otherwise contact again.

    Exclusions are aggregated per family before being joined to its listed jobs, so that no
    intermediate step produces more rows than the result.
    """
    tables = open_tables(spark, inputs)
    members = ApplicantGraph(applicants(tables)).families(link)
    listed = materialize(_with_family_id(listed_jobs(tables), members))
    families = listed.select("family_id").distinct()
    root_jobs = families.selectExpr(f"family_id AS {JOB_ID_COL}", "family_id")
    non_root_jobs = skew_join(members, families, "family_id", "left_semi")
    family_jobs = materialize(root_jobs.unionByName(non_root_jobs))

    flags = ("applied", "recommended", "is_staff")
    exclusions = materialize(build_exclusion_pairs(tables, family_jobs))
    by_family = skew_join(exclusions, family_jobs, JOB_ID_COL).groupBy(
        "family_id", CANDIDATE_ID_COL
    )
    by_family = by_family.agg(*(F.expr(f"any({flag}) AS {flag}") for flag in flags))
    return (
        skew_join(by_family, listed, "family_id")
        .join(
            exclusions.selectExpr(*PAIR_KEY_COLS, "true AS own"), PAIR_KEY_COLS, "left"
        )
        .selectExpr(*PAIR_KEY_COLS, "family_id", *flags, "own IS NULL AS inherited")
    )


def approx_duplicate_postings(
    spark: SparkSession,
    inputs: Inputs,
    min_applicants: int = 5,
    min_similarity: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Find postings with nearly the same applicants, which are probably reposts under a new id.

    Uses an exact search rather than MinHash, where one high-degree applicant can put most jobs into
    the same bucket. As a result, no pair is missed and all similarities are exact.
    """
    graph = ApplicantGraph(applicants(open_tables(spark, inputs)))
    eligible_jobs = graph.sizes.filter(f"size >= {min_applicants:d}")
    return (
        graph.overlaps(
            OverlapThreshold(similarity=min_similarity), suspects=eligible_jobs
        )
        .filter(
            f"{JOB_ID_COL} < {OTHER_JOB} AND least(size, other_size) >= {min_applicants:d}"
        )
        .selectExpr(f"{JOB_ID_COL} AS job_a", f"{OTHER_JOB} AS job_b", "similarity")
    )

"""Set-similarity join of jobs by shared applicants, avoiding all-pairs joins on hot applicants.

Most applicants are low-degree ("quiet"): they apply to a handful of jobs, and their overlap is
counted directly. High-degree ("busy") applicants are handled separately. Each job sorts its busy
applicants by descending degree, and two jobs with enough of them in common must share one past the
head of both lists (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006). An applicant who applies
to everything is at the head of every list and therefore generates no job pairs. Busy applicants are
then looked up for the pairs generated by either path, so every count is exact.

Jobs that each have a different mix of a few busy applicants would still all be paired. To avoid
that, a cheap pre-pass compares jobs that are close in MinHash sort order. It yields either a lower
bound on the similarity a match needs, or the jobs already known to be connected. The exact search
then runs on shorter lists, and a bit signature of each job's busy applicants prunes pairs that
cannot meet the threshold inside the join.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL
from canvass.operators.components import find_component_roots
from canvass.operators.ordered import add_running_aggregates, top_k
from canvass.operators.skew import skew_join
from canvass.operators.worklist import filter_by_jobs
from canvass.sources.files import checkpoint_dataframe, materialize

OTHER_JOB = "other_job_id"

# Applicants with more jobs than this are busy (high-degree). Affects performance, not results.
BUSY_ABOVE = 40

# MinHash pre-pass settings: the number of sort orders, the MinHash values per sort key, and the
# approximate number of jobs per page within which signatures are compared.
_ORDERS, _HASHES, _PAGE = 6, 4, 64

# A job's 128-bit signature has one bit set per busy applicant. Each bit that differs between two
# signatures implies an applicant who belongs to only one of the jobs.
_SIGNATURE_SQL = ", ".join(
    f"bit_or(IF(n_jobs > 0 AND (hash({CANDIDATE_ID_COL}) & 64) = {half}, 1L << hash({CANDIDATE_ID_COL}), 0))"
    for half in (0, 64)
)
_MAX_SHARED_BUSY_SQL = """least(n_busy, other_n_busy, (
    n_busy + other_n_busy - bit_count(signature[0] ^ other_signature[0])
                        - bit_count(signature[1] ^ other_signature[1])) DIV 2)"""

# The same upper bound for two jobs joined on their lowest-degree shared busy applicant.
_MAX_REMAINING_OVERLAP_SQL = (
    f"least(n_busier + 1, other_n_busier + 1, {_MAX_SHARED_BUSY_SQL})"
)

# Two hashes whose running sums fingerprint the set of a job's higher-degree applicants.
_CANDIDATE_HASHES = {
    "mark": "hash(candidate_id)",
    "check": "xxhash64(candidate_id) >> 32",
}


@dataclass(frozen=True)
class OverlapThreshold:
    """The minimum shared applicant count and Jaccard similarity required of a job pair."""

    shared: int = 1
    similarity: Fraction = Fraction(0)

    def met_by(self, n_shared: str, other_size: str = "other_size") -> str:
        """Build the SQL predicate, in integer arithmetic, for jobs of `size` and `other_size`."""
        n_union = f"size + ({other_size}) - ({n_shared})"
        numerator, denominator = self.similarity.as_integer_ratio()
        return f"{n_shared} >= {self.shared:d} AND ({n_shared}) * {denominator} >= ({n_union}) * {numerator}"


def _met_through_busy(
    probes: DataFrame, targets: DataFrame, threshold: OverlapThreshold, wanted: str
) -> DataFrame:
    """Return job pairs matching predicate `wanted` that may qualify on busy applicants alone."""
    column_mapping = {JOB_ID_COL: OTHER_JOB, CANDIDATE_ID_COL: CANDIDATE_ID_COL}
    renamed_targets = targets.toDF(
        *(column_mapping.get(name, f"other_{name}") for name in targets.columns)
    )
    job_pairs = skew_join(probes, renamed_targets, CANDIDATE_ID_COL).filter(
        f"{JOB_ID_COL} != {OTHER_JOB} AND {wanted}"
    )
    return job_pairs.filter(threshold.met_by(_MAX_REMAINING_OVERLAP_SQL)).select(
        JOB_ID_COL, OTHER_JOB
    )


class ApplicantGraph:
    """Bipartite graph of distinct (job, applicant) pairs, split by applicant degree.

    Attributes:
        pairs: The materialized pairs.
        sizes: Per-job applicant count (`size`), busy applicant count (`n_busy`) and bit
            `signature` of the busy applicants.
    """

    def __init__(self, pairs: DataFrame):
        self.pairs = materialize(pairs)
        degrees = self.pairs.groupBy(CANDIDATE_ID_COL).agg(F.expr("count(*) AS n_jobs"))
        busy_applicants = materialize(degrees.filter(f"n_jobs > {BUSY_ABOVE}"))
        flagged_pairs = skew_join(self.pairs, busy_applicants, CANDIDATE_ID_COL, "left")
        self.sizes = materialize(
            flagged_pairs.groupBy(JOB_ID_COL).agg(
                F.expr("count(*) AS size"),
                F.expr("count(n_jobs) AS n_busy"),
                F.expr(f"array({_SIGNATURE_SQL}) AS signature"),
            )
        )
        self._quiet = flagged_pairs.filter("n_jobs IS NULL").drop("n_jobs")
        self._busy = materialize(
            skew_join(
                flagged_pairs.filter("n_jobs IS NOT NULL"), self.sizes, JOB_ID_COL
            )
        )

    def overlaps(
        self,
        threshold: OverlapThreshold,
        jobs: DataFrame | None = None,
        rivals: int | None = None,
        suspects: DataFrame | None = None,
        floors: DataFrame | None = None,
    ) -> DataFrame:
        """Pair each of `jobs` (default: all) with the other jobs whose overlap meets the threshold.

        Rows contain both sizes, `n_shared`, the shared busy applicant count `n_busy_shared`, and
        the Jaccard `similarity`. The number of pairs that share only busy applicants can be
        quadratic, e.g. when many jobs are duplicates or all attract the same few applicants. The
        following options prune those pairs:

        Args:
            rivals: Skip a match that has this many substitutes, one of which may be the job itself.
                Jobs with the same busy applicant and the same higher-degree ones substitute for
                each other, and the smallest of them are the most similar to any job that shares
                no lower-degree applicant with them.
            suspects: Restrict the search for such pairs to these jobs.
            floors: For some jobs, the minimum similarity (`floor`) below which such a pair can be
                skipped.
        """
        suffixes = targets = self._tails(threshold, suspects)
        if rivals is not None:
            targets = top_k(
                suffixes,
                [CANDIDATE_ID_COL, *_CANDIDATE_HASHES],
                ["size", JOB_ID_COL],
                rivals,
            )
        elif jobs is None and floors is None:
            # Both jobs of a pair are on the probe side, so only the larger must find the smaller.
            targets = suffixes.filter(
                threshold.met_by("n_busier + 1", other_size="size")
            )
        probes = filter_by_jobs(suffixes, jobs)
        predicate = "true"
        if floors is not None:
            probes = skew_join(probes, floors, JOB_ID_COL, "left").fillna({"floor": 0})
            probes = probes.filter("(n_busier + 1) / size >= floor")
            predicate = f"{_MAX_REMAINING_OVERLAP_SQL} / (size + other_size - {_MAX_REMAINING_OVERLAP_SQL}) >= floor"
        job_pairs = _met_through_busy(probes, targets, threshold, predicate)
        return filter_by_jobs(
            self._measure(threshold, job_pairs, self._met_through_quiet(jobs)), jobs
        )

    def nearest(
        self,
        k: int,
        threshold: OverlapThreshold = OverlapThreshold(2),
        jobs: DataFrame | None = None,
    ) -> DataFrame:
        """Return each job's exact `k` nearest neighbours, ranked by `pos`; lower id wins ties."""
        similarity_order = [F.desc("similarity"), OTHER_JOB]
        # The pre-pass ignores quiet applicants, which can only underestimate the lower bounds.
        prepass_matches = self._measure(
            threshold, self._sorted_neighbours(threshold, k, jobs)
        )
        floors = top_k(prepass_matches, [JOB_ID_COL], similarity_order, k).filter(
            f"pos = {k:d}"
        )
        floors = materialize(floors.selectExpr(JOB_ID_COL, "similarity AS floor"))
        matches = self.overlaps(threshold, jobs, rivals=k + 1, floors=floors)
        return top_k(matches, [JOB_ID_COL], similarity_order, k)

    def families(self, threshold: OverlapThreshold) -> DataFrame:
        """Label each non-root job with the lowest id in its connected component, as `family_id`.

        After the pre-pass, only jobs in different components need to be compared. For each busy
        applicant, jobs in the largest component are left off the probe side because the other jobs
        find them.
        """
        neighbours = self._sorted_neighbours(threshold, k=2)
        prepass_matches = self._measure(
            threshold, neighbours, self._met_through_quiet(None)
        )
        initial_components = find_component_roots(
            prepass_matches.select(JOB_ID_COL, OTHER_JOB)
        ).toDF(JOB_ID_COL, "family_id")
        suffixes = skew_join(
            self._tails(threshold), initial_components, JOB_ID_COL, "left"
        )
        suffixes = materialize(
            suffixes.withColumn("family_id", F.coalesce("family_id", JOB_ID_COL))
        )
        component_counts = suffixes.groupBy(CANDIDATE_ID_COL, "family_id").count()
        largest_components = top_k(
            component_counts, [CANDIDATE_ID_COL], [F.desc("count"), "family_id"], 1
        )
        probes = skew_join(
            suffixes, largest_components, [CANDIDATE_ID_COL, "family_id"], "left_anti"
        )
        targets = top_k(
            suffixes,
            [CANDIDATE_ID_COL, *_CANDIDATE_HASHES, "family_id"],
            ["size", JOB_ID_COL],
            1,
        )
        job_pairs = _met_through_busy(
            probes, targets, threshold, "family_id != other_family_id"
        )
        edges = initial_components.union(
            self._measure(threshold, job_pairs).select(JOB_ID_COL, OTHER_JOB)
        )
        return find_component_roots(edges).toDF(JOB_ID_COL, "family_id")

    def lookalikes(self, threshold: OverlapThreshold) -> DataFrame:
        """Return the jobs that could meet the threshold on busy applicants alone, with their sizes.

        Jobs with the same size and busy applicants form a `pool`, identified by its lowest job id.
        """
        hash_exprs = ", ".join(
            f"bit_xor(xxhash64({seed}, candidate_id))" for seed in (1, 2)
        )
        fingerprints = (
            self._able(threshold)
            .groupBy(JOB_ID_COL, "size", "n_busy")
            .agg(F.expr(f"struct(size, {hash_exprs}) AS fingerprint"))
        )
        pools = fingerprints.groupBy("fingerprint").agg(F.min(JOB_ID_COL).alias("pool"))
        return skew_join(fingerprints, pools, "fingerprint").drop("fingerprint")

    def _met_through_quiet(self, jobs: DataFrame | None) -> DataFrame:
        """Return a row per job pair and shared quiet applicant.

        The self-join emits fewer than `BUSY_ABOVE` rows per application.
        """
        targets = self._quiet.selectExpr("*", "true AS wanted")
        if jobs is not None:
            targets = skew_join(
                self._quiet,
                jobs.selectExpr(JOB_ID_COL, "true AS wanted"),
                JOB_ID_COL,
                "left",
            )
        return (
            filter_by_jobs(self._quiet, jobs)
            .join(targets.withColumnRenamed(JOB_ID_COL, OTHER_JOB), CANDIDATE_ID_COL)
            .filter(f"{JOB_ID_COL} < {OTHER_JOB} OR wanted IS NULL")
            .select(JOB_ID_COL, OTHER_JOB)
        )

    def _able(self, threshold: OverlapThreshold) -> DataFrame:
        """Return the busy applicants of jobs that could meet the threshold on those alone."""
        return self._busy.filter(threshold.met_by("n_busy", other_size="n_busy"))

    def _sorted_neighbours(
        self, threshold: OverlapThreshold, k: int, jobs: DataFrame | None = None
    ) -> DataFrame:
        """Return, per job and MinHash sort order, the `k` jobs on its page closest by signature."""
        minhashes = [
            F.min(F.hash(F.lit(seed), CANDIDATE_ID_COL))
            for seed in range(_ORDERS * _HASHES)
        ]
        sort_keys = F.array(
            *(F.array(*band) for band in batched(minhashes, _HASHES))
        ).alias("keys")
        keyed = self._able(threshold).groupBy(*self.sizes.columns).agg(sort_keys)
        keyed = keyed.selectExpr(
            *self.sizes.columns, "posexplode(keys) AS (order_no, key)"
        )
        pages = (
            add_running_aggregates(
                keyed, ["order_no"], ["key", "size", JOB_ID_COL], sums={"place": "1"}
            )
            .groupBy("order_no", F.expr(f"place DIV {_PAGE + k:d}"))
            .agg(F.collect_list(F.struct(*self.sizes.columns)).alias("page"))
        )
        max_shared_sql = _MAX_SHARED_BUSY_SQL.replace("other_", "other.")
        ranked_sql = f"""sort_array(transform(
            filter(page, other -> other.{JOB_ID_COL} != {JOB_ID_COL}),
            other -> struct(-{max_shared_sql} / (size + other.size - {max_shared_sql}), other.{JOB_ID_COL} AS id)))"""
        page_jobs = pages.selectExpr("page", "inline(page)")
        neighbours = page_jobs.selectExpr(
            JOB_ID_COL, f"explode(slice({ranked_sql}.id, 1, {k:d})) AS {OTHER_JOB}"
        )
        return filter_by_jobs(neighbours, jobs)

    def _tails(
        self, threshold: OverlapThreshold, suspects: DataFrame | None = None
    ) -> DataFrame:
        """Return the suffix of each job's busy applicant list that passes prefix filtering.

        An applicant is kept if they and the `n_busier` preceding ones could meet the threshold.
        """
        busy_pairs = filter_by_jobs(self._able(threshold), suspects)
        max_shared_sql = "n_busier + 1"
        ranked = add_running_aggregates(
            busy_pairs,
            [JOB_ID_COL],
            [F.desc("n_jobs"), CANDIDATE_ID_COL],
            {"n_busier": "1", **_CANDIDATE_HASHES},
        )
        return checkpoint_dataframe(
            ranked.filter(threshold.met_by(max_shared_sql, other_size=max_shared_sql))
        )

    def _measure(
        self,
        threshold: OverlapThreshold,
        job_pairs: DataFrame,
        quiet_job_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Return the given pairs that meet the threshold, in both directions, with their counts."""
        job_pairs = job_pairs.selectExpr("*", "false AS quiet")
        if quiet_job_pairs is not None:
            job_pairs = job_pairs.union(
                quiet_job_pairs.selectExpr("*", "true AS quiet")
            )
        job_pairs = job_pairs.groupBy(
            F.least(JOB_ID_COL, OTHER_JOB).alias(JOB_ID_COL),
            F.greatest(JOB_ID_COL, OTHER_JOB).alias(OTHER_JOB),
        ).agg(F.expr("count_if(quiet) AS n_quiet"))
        other_sizes = self.sizes.toDF(
            OTHER_JOB, "other_size", "other_n_busy", "other_signature"
        )
        viable_pairs = skew_join(
            skew_join(job_pairs, self.sizes, JOB_ID_COL), other_sizes, OTHER_JOB
        ).filter(threshold.met_by(f"n_quiet + {_MAX_SHARED_BUSY_SQL}"))
        forward_cols = f"{JOB_ID_COL}, {OTHER_JOB}, size, other_size"
        reverse_cols = f"{OTHER_JOB}, {JOB_ID_COL}, other_size, size"
        return (
            self._count_shared(
                checkpoint_dataframe(viable_pairs.drop("signature", "other_signature"))
            )
            .filter(threshold.met_by("n_shared"))
            .selectExpr(
                f"stack(2, {forward_cols}, {reverse_cols}) AS ({forward_cols})",
                "n_shared",
                "n_busy_shared",
                "n_shared / (size + other_size - n_shared) AS similarity",
            )
        )

    def _count_shared(self, job_pairs: DataFrame) -> DataFrame:
        """Count each pair's shared applicants, probing from the job with fewer busy applicants."""
        group_cols = [JOB_ID_COL, OTHER_JOB, "size", "other_size"]
        oriented_pairs = job_pairs.selectExpr(
            *group_cols,
            f"IF(n_busy <= other_n_busy, {JOB_ID_COL}, {OTHER_JOB}) AS asker",
            f"IF(n_busy <= other_n_busy, {OTHER_JOB}, {JOB_ID_COL}) AS holder",
        )
        probes = skew_join(
            oriented_pairs,
            self._busy.selectExpr(f"{JOB_ID_COL} AS asker", CANDIDATE_ID_COL),
            "asker",
        )
        targets = self._busy.selectExpr(f"{JOB_ID_COL} AS holder", CANDIDATE_ID_COL)
        return (
            skew_join(probes, targets, ["holder", CANDIDATE_ID_COL])
            .unionByName(job_pairs, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                F.expr("max(n_quiet) + count(candidate_id) AS n_shared"),
                F.expr("count(candidate_id) AS n_busy_shared"),
            )
        )

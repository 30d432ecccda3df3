"""Exclusions stored as exact bitmaps, for filtering scores without querying the warehouse.

Before compression, a pair takes two bytes in a sparse exclusion set and as little as one bit in a
dense one. Unlike with `sketches.suppression`, there are no false positives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS
from canvass.operators import bitmaps
from canvass.operators.exclusions import get_job_exclusions, staff_ids
from canvass.operators.ordered import add_row_numbers
from canvass.operators.selection import filter_eligible_scores, highest_per_pair
from canvass.operators.skew import broadcast_if_small, skew_join
from canvass.operators.worklist import listed_jobs, filter_and_merge_by_jobs
from canvass.settings import NATIONALITIES
from canvass.sources.files import (
    resolve_output_folder,
    delete_materialized,
    materialize,
)
from canvass.sources.store import StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables


class ExclusionBitmaps:
    """Per-job exclusion sets, stored as bitmaps under `path`.

    Attributes:
        people: A dictionary table that maps each excluded candidate to a dense surrogate key,
            `number`. Keys are stable, so new exclusions only require appends. An erased
            candidate's key stays reserved, with a null id.
        pages: Each job's set of surrogate keys; see `operators.bitmaps`.
        staff: The staff ids, which are excluded for every job.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.people = StoredTable(
            spark, f"{path}/people", "candidate_id string, number bigint"
        )
        self.pages = StoredTable(
            spark,
            f"{path}/pages",
            "job_global_id string, page bigint, places array<smallint>, bitmap binary",
        )
        self.staff = StoredTable(spark, f"{path}/staff", "candidate_id string")

    def update(self, tables: Tables, jobs: DataFrame | None = None) -> None:
        """Add the applicants and history candidates of `jobs`, and overwrite the staff list.

        `tables` only needs to contain the new applications and history rows. Adding a pair is
        idempotent, so an interrupted update can safely be retried.
        """
        pairs = materialize(
            get_job_exclusions(tables, jobs).select(*PAIR_KEY_COLS).distinct()
        )
        self._enrol(pairs)
        self.pages.append(
            bitmaps.to_pages(
                skew_join(pairs, self.people.read(), CANDIDATE_ID_COL), [JOB_ID_COL]
            )
        )
        self.staff.replace(staff_ids(tables))
        delete_materialized(pairs)

    def forget(self, candidates: DataFrame) -> None:
        """Erase the candidates in the column `candidate_id`, for example after account closure.

        Only the dictionary links a bit to a candidate, so no pages are read or written. Erased
        candidates are no longer excluded, unless they are staff or a later update adds them under
        new keys. Their ids remain in old versions of `people` until a retention policy removes those.
        """
        dictionary = self.people.read()
        to_erase = candidates.selectExpr(CANDIDATE_ID_COL, "true AS gone").distinct()
        flagged = dictionary.dropna().join(to_erase, CANDIDATE_ID_COL, "left")
        redacted = flagged.selectExpr(
            f"IF(gone, NULL, {CANDIDATE_ID_COL}) AS {CANDIDATE_ID_COL}", "number"
        )
        self.people.replace(
            redacted.unionByName(dictionary.filter(f"{CANDIDATE_ID_COL} IS NULL"))
        )

    def compact(self) -> None:
        """Merge the pages of all updates into one row per job and page."""
        self.pages.replace(bitmaps.union_pages(self.pages.read(), [JOB_ID_COL]))

    def screen(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose candidate is not excluded for their job, with all columns."""
        non_staff = skew_join(df, self.staff.read(), CANDIDATE_ID_COL, "left_anti")
        # Temporarily rename non-key columns to avoid name collisions with the stored tables.
        temp_names = [
            name if name in PAIR_KEY_COLS else f"_{i}"
            for i, name in enumerate(df.columns)
        ]
        renamed = non_staff.select(*df.columns).toDF(*temp_names)
        # Candidates missing from the dictionary get negative hashed keys, which spread them over
        # pages that no job has.
        encoded = skew_join(
            renamed, self.people.read(), CANDIDATE_ID_COL, "left"
        ).withColumn(
            "number", F.expr(f"nvl(number, -abs(bigint(hash({CANDIDATE_ID_COL}))))")
        )
        allowed = bitmaps.anti_join_pages(encoded, self.pages.read(), [JOB_ID_COL])
        return allowed.select(*temp_names).toDF(*df.columns)

    def pairs(self) -> DataFrame:
        """Decode the bitmaps into (job, candidate) pairs. The staff list is not included."""
        members = bitmaps.to_members(self.pages.read(), [JOB_ID_COL]).distinct()
        return skew_join(members, self.people.read().dropna(), "number").select(
            *PAIR_KEY_COLS
        )

    def sizes(self) -> DataFrame:
        """Return the cardinality and byte size of each job's exclusion set, without the staff list."""
        return bitmaps.compute_set_sizes(
            bitmaps.union_pages(self.pages.read(), [JOB_ID_COL]), [JOB_ID_COL]
        )

    def _enrol(self, pairs: DataFrame) -> None:
        """Assign keys to new candidates, most frequently excluded first to cluster them in few pages."""
        new_candidates = pairs.groupBy(CANDIDATE_ID_COL).count()
        offset = 0
        if self.people.exists():
            dictionary = self.people.read()
            new_candidates = new_candidates.join(
                dictionary, CANDIDATE_ID_COL, "left_anti"
            )
            offset = dictionary.count()
        numbered = add_row_numbers(
            new_candidates, [], [F.desc("count"), CANDIDATE_ID_COL], "number"
        )
        self.people.append(
            numbered.selectExpr(CANDIDATE_ID_COL, f"number + {offset} AS number")
        )


def bitmap_suppression(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    nationalities: Sequence[str] = NATIONALITIES,
) -> DataFrame:
    """Store the listed jobs' exclusions as bitmaps, and filter their scores using only the bitmaps."""
    tables = open_tables(spark, inputs)
    jobs = broadcast_if_small(listed_jobs(tables), JOB_ID_COL)
    exclusion_bitmaps = ExclusionBitmaps(
        spark, f"{resolve_output_folder(spark, output)}/exclusion_bitmaps"
    )
    exclusion_bitmaps.update(tables, jobs)
    scores = filter_eligible_scores(tables.read("scores"), nationalities)
    return exclusion_bitmaps.screen(
        filter_and_merge_by_jobs(scores, jobs, highest_per_pair)
    )

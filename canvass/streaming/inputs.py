"""Streaming updates to a run's inputs: worklists, applicants, shortlists and the outbox.

Each `start_*` function starts a job on any stream. Each `stream_*` function replays a stored table
through that job and returns the final table. Results do not depend on arrival order or batch
boundaries, and a job restarted with the same `output` resumes from its checkpoint.

Job state is held in Spark's state store. Each micro-batch appends its changes to the stored table
without reading it.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, PAIR_KEY_COLS, ROUTING_COLS
from canvass.operators import sheets
from canvass.operators.exclusions import (
    read_applications,
    get_job_exclusions,
    exclude_staff,
)
from canvass.operators.outbox import attach_routing, notifications
from canvass.operators.responses import (
    get_rejected_responses,
    get_valid_candidate_lists,
)
from canvass.operators.selection import select_top_per_job, filter_eligible_scores
from canvass.operators.skew import bloom_semi_join
from canvass.operators.worklist import listed_jobs, filter_by_jobs, get_pending_worklist
from canvass.settings import LIMIT, NATIONALITIES
from canvass.sources.files import (
    resolve_output_folder,
    delete_materialized,
    materialize,
)
from canvass.sources.store import KeyedTable, StoredTable
from canvass.sources.tables import Inputs, Tables, open_tables
from canvass.streaming.queries import (
    await_queries,
    replay_as_stream,
    start_append_query,
    start_two_stage_pipeline,
    start_merge_query,
)

# Passing a group's state to Python takes milliseconds, so jobs are hashed into this many buckets.
# Checkpoints store each shortlist by bucket and cannot be resumed with a different bucket count.
_SHELVES = 4_096


def open_worklists_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of entries from each sheet's latest valid export."""
    return KeyedTable(spark, f"{output}/worklists", ["sheet_id"])


def start_worklist_updates(
    exports: DataFrame, output: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Replace a sheet's entries whenever a valid export newer than its current one arrives.

    Invalid exports are quarantined in the `rejected_exports` table with the rejection reason.
    """
    worklists = open_worklists_table(exports.sparkSession, output)
    quarantine = KeyedTable(
        exports.sparkSession, f"{output}/rejected_exports", ["export_id"]
    )
    validated_df = sheets.validate_exports(exports)
    latest_export = F.expr(
        "max_by(struct(export_id, offsets, rows), struct(fetched_at, export_id))"
    )
    latest_df = (
        sheets.filter_accepted_exports(validated_df)
        .groupBy("sheet_id")
        .agg(latest_export.alias("export"))
    )

    def upsert_worklists(batch_df: DataFrame) -> None:
        changed_df = materialize(batch_df.select("sheet_id", "export.*"))
        worklists.upsert(
            sheets.build_sheet_worklists(changed_df, ["sheet_id", "export_id"]),
            cleared=changed_df,
        )
        delete_materialized(changed_df)

    rejected_df = sheets.filter_rejected_exports(validated_df)
    checkpoint_root = f"{output}/progress"
    return [
        start_merge_query(
            latest_df,
            f"{checkpoint_root}/worklists",
            upsert_worklists,
            trigger_interval,
        ),
        start_merge_query(
            rejected_df,
            f"{checkpoint_root}/rejected_exports",
            quarantine.upsert,
            trigger_interval,
        ),
    ]


def stream_current_worklist(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Replay all exports and return each sheet's worklist, ignoring invalid and stale exports."""
    output = resolve_output_folder(spark, output)
    await_queries(
        *start_worklist_updates(
            replay_as_stream(open_tables(spark, inputs), "sheet_exports", output),
            output,
        )
    )
    worklists = open_worklists_table(spark, output).read()
    return worklists.select(
        "sheet_id", JOB_ID_COL, "export_id", "job_pos", *ROUTING_COLS
    )


def open_applicants_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of each job's applicants, with their earliest application and load times."""
    return KeyedTable(spark, f"{output}/applicants", PAIR_KEY_COLS)


def start_applicant_upserts(
    applications: DataFrame,
    tables: Tables,
    output: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert job-candidate pairs from incoming applications, keeping the earliest timestamps."""
    timestamp_cols = ("first_applied_at", "first_loaded_at")

    def aggregate_earliest(df: DataFrame) -> DataFrame:
        return df.groupBy(*PAIR_KEY_COLS).agg(
            *(F.min(name).alias(name) for name in timestamp_cols)
        )

    def resolve_applicants(batch_df: DataFrame) -> DataFrame:
        df = read_applications(
            tables.replacing(job_applications=batch_df), "applied_at", "loaded_at"
        )
        return aggregate_earliest(df.toDF(*PAIR_KEY_COLS, *timestamp_cols))

    upsert = open_applicants_table(tables.spark, output).upsert
    return start_two_stage_pipeline(
        applications,
        resolve_applicants,
        aggregate_earliest,
        upsert,
        output,
        "applicants",
        trigger_interval,
    )


def stream_applicant_exclusions(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Replay all applications, including late arrivals, and return the applicants to exclude."""
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    await_queries(
        *start_applicant_upserts(
            replay_as_stream(tables, "job_applications", output), tables, output
        )
    )
    return open_applicants_table(spark, output).read()


def open_shortlists_table(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table of each listed job's current top contactable candidates."""
    return KeyedTable(spark, f"{output}/shortlists", [JOB_ID_COL])


def _update_shortlist_state(
    key: tuple, frames: Iterator[pd.DataFrame], state: GroupState, limit: int
) -> Iterator[pd.DataFrame]:
    """Merge new scores into one bucket's shortlists and emit the shortlists that changed.

    Each shortlist is stored as a JSON string, so those without new scores are never parsed.
    """
    json_by_job = dict(zip(*state.get)) if state.exists else {}
    shortlists = {}
    for pdf in frames:
        scores_by_job = defaultdict(list)
        for job_id, *scored in zip(
            *(pdf[name].tolist() for name in (*PAIR_KEY_COLS, "score"))
        ):
            scores_by_job[job_id].append(scored)
        for job_id, scored in scores_by_job.items():
            scored = (
                shortlists.get(job_id) or json.loads(json_by_job.get(job_id, "[]"))
            ) + scored
            max_scores = dict(sorted(scored, key=lambda pair: pair[1]))
            shortlists[job_id] = sorted(
                max_scores.items(), key=lambda pair: (-pair[1], pair[0])
            )[:limit]
    rows = []
    for job_id, shortlist in shortlists.items():
        if (serialized := json.dumps(shortlist)) != json_by_job.get(job_id):
            json_by_job[job_id] = serialized
            rows += [(job_id, pos, *scored) for pos, scored in enumerate(shortlist, 1)]
    if rows:
        state.update((list(json_by_job), list(json_by_job.values())))
        yield pd.DataFrame(rows, columns=[JOB_ID_COL, "pos", CANDIDATE_ID_COL, "score"])


def _build_exclusion_stream(tables: Tables, jobs: DataFrame, path: str) -> DataFrame:
    """Return the per-job exclusions as a stream that delivers them all in its first batch."""
    exclusions_table = StoredTable(tables.spark, path)
    exclusions_df = exclusions_table.write_once(
        lambda: get_job_exclusions(tables, jobs).select(*PAIR_KEY_COLS)
    )
    stream = tables.spark.readStream.load(
        exclusions_table.last_full(), "parquet", exclusions_df.schema
    )
    return stream.withColumn("barred", F.lit(True))


def start_shortlist_updates(
    scores: DataFrame,
    tables: Tables,
    output: str,
    trigger_interval: str | None = None,
    limit: int = LIMIT,
    nationalities: Sequence[str] = NATIONALITIES,
) -> list[StreamingQuery]:
    """Rank incoming scores against their jobs' shortlists and upsert the changes.

    The worklist and exclusions are snapshotted on the first start. Exclusions are held in state,
    keyed by job-candidate pair, and each score is looked up there. Only each job's top candidates
    in a batch are merged into its shortlist. A pair's score can only increase, so the shortlist
    state need not retain evicted candidates.
    """
    jobs_table = StoredTable(tables.spark, f"{output}/listed_jobs")
    jobs = jobs_table.write_once(partial(listed_jobs, tables))
    eligible_df = exclude_staff(
        bloom_semi_join(
            filter_eligible_scores(scores, nationalities), jobs, JOB_ID_COL
        ),
        tables,
    )
    pair_scores_df = (
        eligible_df.unionByName(
            _build_exclusion_stream(tables, jobs, f"{output}/barred"), True
        )
        .groupBy(*PAIR_KEY_COLS)
        .agg(F.max("score").alias("score"), F.max("barred").alias("barred"))
    )

    def select_top_candidates(batch_df: DataFrame) -> DataFrame:
        return filter_by_jobs(
            select_top_per_job(batch_df.where("barred IS NULL"), limit), jobs
        ).select(*PAIR_KEY_COLS, "score")

    def update_shortlists(staged_df: DataFrame) -> DataFrame:
        bucketed_df = staged_df.withColumn(
            "shelf", F.pmod(F.xxhash64(JOB_ID_COL), F.lit(_SHELVES))
        )
        return bucketed_df.groupBy("shelf").applyInPandasWithState(
            partial(_update_shortlist_state, limit=limit),
            f"{JOB_ID_COL} string, pos int, {CANDIDATE_ID_COL} string, score double",
            "jobs array<string>, shortlists array<string>",
            "update",
            GroupStateTimeout.NoTimeout,
        )

    upsert = open_shortlists_table(tables.spark, output).upsert
    return start_two_stage_pipeline(
        pair_scores_df,
        select_top_candidates,
        update_shortlists,
        upsert,
        output,
        "shortlists",
        trigger_interval,
    )


def stream_top_candidates(
    spark: SparkSession, inputs: Inputs, output: str | None = None, limit: int = LIMIT
) -> DataFrame:
    """Replay all scores and return each listed job's top `limit` contactable candidates."""
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    await_queries(
        *start_shortlist_updates(
            replay_as_stream(tables, "scores", output), tables, output, limit=limit
        )
    )
    return open_shortlists_table(spark, output).read()


def start_outbox_appends(
    responses: DataFrame,
    tables: Tables,
    output: str,
    trigger_interval: str | None = None,
) -> list[StreamingQuery]:
    """Append notifications to `outbox` and unusable responses to `rejected_responses`."""
    routed_df = attach_routing(
        get_valid_candidate_lists(responses), materialize(get_pending_worklist(tables))
    )
    streams = {
        "outbox": notifications(routed_df),
        "rejected_responses": get_rejected_responses(responses),
    }
    return [
        start_append_query(
            stream, f"{output}/progress/{name}", f"{output}/{name}", trigger_interval
        )
        for name, stream in streams.items()
    ]


def stream_responses_to_outbox(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Replay all responses and return the routed notifications for the listed jobs."""
    tables = open_tables(spark, inputs)
    output = resolve_output_folder(spark, output)
    await_queries(
        *start_outbox_appends(
            replay_as_stream(tables, "responses", output), tables, output
        )
    )
    outbox = spark.read.parquet(f"{output}/outbox")
    return outbox.selectExpr(
        JOB_ID_COL, "pos", "candidate_id AS candidate_ids", *ROUTING_COLS
    )

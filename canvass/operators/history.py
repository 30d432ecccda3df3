"""Convert receipts into the history rows that later runs use as exclusions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import CANDIDATE_ID_COL, JOB_ID_COL, SEND_KEY_COLS
from canvass.functions.statuses import HAS_RESPONSE_SQL
from canvass.functions.times import utc_date
from canvass.operators.skew import skew_join

HISTORY_COLUMNS = ["job_id", "recommend_at", CANDIDATE_ID_COL]


def deduplicate_receipts(receipts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per send, with its key and `columns`. Receipts sharing a key are duplicates."""
    return receipts.select(*SEND_KEY_COLS, *columns).distinct()


def get_run_dates(receipts: DataFrame) -> DataFrame:
    """Return each run's `recommend_at`: the UTC date of its first attempt, with or without a response."""
    return receipts.groupBy("run_id").agg(
        F.min(utc_date("sent_at")).alias("recommend_at")
    )


def to_history_rows(recorded: DataFrame, run_dates: date | DataFrame) -> DataFrame:
    """Convert sends to history rows with `run_id` and `pos`, given one date or a table of run dates."""
    if isinstance(run_dates, date):
        dated_df = recorded.withColumn("recommend_at", F.lit(run_dates))
    else:
        dated_df = skew_join(recorded, run_dates, "run_id")
    return dated_df.selectExpr(
        "run_id", f"{JOB_ID_COL} AS job_id", "pos", "recommend_at", CANDIDATE_ID_COL
    )


def build_history_from_receipts(
    receipts: DataFrame, recorded: str = HAS_RESPONSE_SQL
) -> DataFrame:
    """Return one history row per send that matches the SQL condition `recorded`."""
    return to_history_rows(
        deduplicate_receipts(receipts.filter(recorded), CANDIDATE_ID_COL),
        get_run_dates(receipts),
    )


def to_warehouse_format(history: DataFrame) -> DataFrame:
    """Format history rows for the warehouse, with the date as a string and the candidate as a variant."""
    return history.selectExpr(
        "job_id",
        "date_format(recommend_at, 'yyyy-MM-dd') AS recommend_on",
        "CAST(candidate_id AS variant) AS candidate_id",
    )

"""Parse and validate recommender responses, which range from valid lists to error pages."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL, PAIR_KEY_COLS
from canvass.functions.bulky_json import to_text, parse_json, apply_fallback_parser
from canvass.functions.jsontext import with_column_computed_once, with_parsed_json
from canvass.operators.exclusions import screen
from canvass.operators.ordered import top_k
from canvass.operators.skew import repartition_to_cores
from canvass.operators.worklist import filter_by_jobs
from canvass.settings import LIMIT
from canvass.sources.tables import Tables

_USERS_SQL = """IF(envelope.recommended_users IS NULL, array(),
              try_cast(envelope.recommended_users AS array<struct<global_id: variant>>))"""

_STATUS_SQL = """CASE WHEN http_status IS NULL THEN 'no_reply'
                  WHEN http_status >= 400 THEN 'http_error'
                  WHEN NOT is_json THEN 'bad_json'
                  WHEN envelope IS NULL THEN 'not_object'
                  WHEN users IS NULL THEN 'bad_list'
                  WHEN exists(users, entry -> entry IS NULL) THEN 'bad_element'
                  ELSE 'ok' END"""

# The variant type normalizes numbers and sorts fields, so the rare list with a non-string id is
# left to the fallback parser, which alone determines how such ids are serialized.
_STRING_IDS_SQL = """
    IF(forall(users.global_id, id -> id IS NULL OR schema_of_variant(id) IN ('STRING', 'VOID')),
       filter(CAST(users.global_id AS array<string>), id -> id != ''), NULL)"""

_REASON_SQL = """CASE status
               WHEN 'no_reply' THEN concat_ws(': ', 'no reply from the recommender', error)
               WHEN 'http_error' THEN 'the recommender answered ' || http_status
               WHEN 'bad_json' THEN 'the response is not JSON'
               WHEN 'not_object' THEN 'the response is not a JSON object'
               WHEN 'bad_list' THEN 'recommended_users is not an array'
               WHEN 'bad_element' THEN 'recommended_users holds something other than objects'
             END"""

_PARSE_RESULT_TYPE = pa.struct(
    {
        "status": pa.string(),
        "candidate_ids": pa.list_(pa.string()),
        "n_dropped": pa.int64(),
    }
)


def _parse_response_fallback(body: str) -> dict:
    try:
        document = parse_json(body)
    except ValueError:
        return {"status": "bad_json"}
    if not isinstance(document, dict):
        return {"status": "not_object"}
    if not isinstance(users := document.get("recommended_users", []), list):
        return {"status": "bad_list"}
    if not all(isinstance(user, dict) for user in users):
        return {"status": "bad_element"}
    ids = [to_text(user["global_id"]) for user in users if user.get("global_id")]
    return {"status": "ok", "candidate_ids": ids, "n_dropped": len(users) - len(ids)}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Validate each response and extract its candidate ids.

    Adds `status`. When it is 'ok', `candidate_ids` holds the ids in response order, including
    duplicates, and `n_dropped` counts the entries without an id. Otherwise both are null and
    `reason` describes why the response fails its job. A missing list is treated as empty.

    Non-string ids are serialized as compact JSON, preserving the original number formatting.
    """
    parsed = with_parsed_json(repartition_to_cores(responses), "body").selectExpr(
        "* EXCEPT (document)",
        "document IS NOT NULL AS is_json",
        "try_cast(document AS struct<recommended_users: variant>) AS envelope",
    )
    validated = with_column_computed_once(
        parsed, "users", F.expr(_USERS_SQL)
    ).selectExpr("*", f"{_STATUS_SQL} AS status")
    ids = F.expr(f"IF(status = 'ok', {_STRING_IDS_SQL}, NULL)")
    extracted = with_column_computed_once(validated, "candidate_ids", ids).selectExpr(
        *responses.columns,
        "status",
        "candidate_ids",
        "bigint(array_size(users) - array_size(candidate_ids)) AS n_dropped",
        "IF(status IN ('bad_json', 'ok') AND candidate_ids IS NULL, body, NULL) AS refused",
    )
    with_fallback = extracted.withColumn(
        "again",
        apply_fallback_parser(
            F.col("refused"), _parse_response_fallback, _PARSE_RESULT_TYPE
        ),
    )
    return with_fallback.selectExpr(
        *responses.columns,
        *(f"nvl(again.{name}, {name}) AS {name}" for name in _PARSE_RESULT_TYPE.names),
    ).selectExpr(
        *responses.columns,
        "status",
        f"{_REASON_SQL} AS reason",
        "candidate_ids",
        "n_dropped",
    )


def get_valid_candidate_lists(responses: DataFrame) -> DataFrame:
    """Return the job id and `candidate_ids` of each valid response."""
    return (
        parse_responses(responses)
        .filter("status = 'ok'")
        .select(JOB_ID_COL, "candidate_ids")
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses with their original columns, plus `status` and `reason`."""
    return (
        parse_responses(responses)
        .filter("status != 'ok'")
        .drop("candidate_ids", "n_dropped")
    )


def explode_lists(candidate_lists: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode `candidate_ids` into one row per entry, with its 1-based position as `pos`.

    With `keep_empty`, an empty list yields one row with a null position and candidate.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    exploded = candidate_lists.selectExpr(
        "* EXCEPT (candidate_ids)",
        f"{explode_fn}(candidate_ids) AS (pos, candidate_id)",
    )
    return exploded.withColumn("pos", F.expr("pos + 1"))


def enforce_request_constraints(
    candidate_lists: DataFrame, tables: Tables, jobs: DataFrame, limit: int = LIMIT
) -> DataFrame:
    """Drop excluded candidates from the lists of `jobs`, deduplicate, and truncate to `limit`.

    Returns one row per retained candidate, with the original `pos` and a consecutive `new_pos`.
    """
    candidates = explode_lists(
        filter_by_jobs(candidate_lists.select(JOB_ID_COL, "candidate_ids"), jobs)
    )
    allowed = screen(candidates, tables, jobs, pos="min(pos)")
    return top_k(allowed, [JOB_ID_COL], ["pos"], limit, "new_pos").select(
        *PAIR_KEY_COLS, "pos", "new_pos"
    )

"""Request each job's candidates from the recommender service."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.columns import JOB_ID_COL
from canvass.functions.jsontext import encode_payload
from canvass.operators.calls import ServiceResponse, try_call, map_calls
from canvass.settings import RequestOptions
from canvass.sources.schemas import SCHEMAS

# Request fields, in serialization order.
REQUEST_SCHEMA = (
    "global_id string, exclude_global_ids array<string>, limit int, similar boolean, "
    "version string, minimum_topk int, nationality array<string>"
)

# Posts a single JSON-encoded request.
Client = Callable[[str], ServiceResponse]

# Maps a DataFrame of requests to a DataFrame of responses.
Recommender = Callable[[DataFrame], DataFrame]


def build_requests(
    exclusion_sets: DataFrame, options: RequestOptions = RequestOptions()
) -> DataFrame:
    """Build one request per exclusion set."""
    return exclusion_sets.select(
        F.col(JOB_ID_COL).alias("global_id"),
        "exclude_global_ids",
        F.lit(options.limit).alias("limit"),
        F.lit(options.similar).alias("similar"),
        F.lit(options.version).alias("version"),
        F.lit(options.minimum_topk).alias("minimum_topk"),
        F.lit(list(options.nationality)).cast("array<string>").alias("nationality"),
    )


def encode_requests(requests: DataFrame) -> DataFrame:
    """Return each request's job id and its JSON-encoded `body`."""
    body = encode_payload(*requests.columns)
    return requests.select(F.col("global_id").alias(JOB_ID_COL), body.alias("body"))


def ask_each(
    requests: DataFrame, client: Client, callers: int | None = None
) -> DataFrame:
    """Call `client` once per request and return one response row for each.

    `callers` is the number of concurrent calls and defaults to one per cluster core.
    """

    def call_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for job_id, body in rows:
            yield job_id, *try_call(client, body)

    callers = callers or requests.sparkSession.sparkContext.defaultParallelism
    return map_calls(
        encode_requests(requests).repartition(callers, JOB_ID_COL),
        call_partition,
        SCHEMAS["responses"],
    )

"""Shared helpers for calling the recommender and the webhook."""

from collections.abc import Callable, Iterator
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 2_000


class ServiceResponse(NamedTuple):
    """A service response. If `status` is None, none was received and `error` may say why."""

    status: int | None
    text: str | None = None
    error: str | None = None


def try_call[T](call: Callable[[T], ServiceResponse], argument: T) -> ServiceResponse:
    """Make one call without retries, returning any exception as that call's transport error."""
    try:
        return call(argument)
    except Exception as error:
        return ServiceResponse(None, error=str(error) or type(error).__name__)


def map_calls(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, which calls a service and yields result rows.

    Spark repeats the calls every time the result is evaluated, so materialize it before reuse.
    A retried task also repeats its calls.
    """
    if df.sparkSession.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "turn spark.speculation off: a second copy of a task repeats its calls"
        )
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for results in batched(func(rows), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*results)), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)

"""Settings and test doubles that make a local session behave more like a cluster."""

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators.pacing import Clock

MANY_TASKS_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


class CallLog:
    """Records the arguments of calls made in Python workers so that tests can assert on them."""

    def __init__(self, folder: Path):
        self.folder = folder
        folder.mkdir()

    def note(self, *values) -> None:
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(values))

    def calls(self) -> list[tuple]:
        return sorted(
            tuple(json.loads(path.read_text())) for path in self.folder.iterdir()
        )


class FakeClock(Clock):
    """A clock that advances instantly instead of sleeping. Each task gets its own copy."""

    time = 0.0

    def now(self) -> float:
        return self.time

    def sleep_until(self, deadline: float) -> None:
        self.time = max(self.time, deadline)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`. After an action, this is the final plan."""
    full_plan = df._jdf.queryExecution().executedPlan().toString()
    return full_plan.partition("\n+- == Initial Plan ==")[0]


def get_operators_above_scan(df: DataFrame, table_pattern: str) -> list[str]:
    """Return the operators between the plan root and the file scans matching `table_pattern`."""
    ancestors, operators = {}, []
    for indent, name, details in re.findall(
        r"^([ :+-]*)(?:\*\(\d+\) )?(\w+)(.*)", get_physical_plan(df), re.M
    ):
        ancestors = {
            depth: node for depth, node in ancestors.items() if depth < len(indent)
        }
        if name == "FileScan" and re.search(table_pattern, details):
            operators += ancestors.values()
        ancestors[len(indent)] = name
    return operators


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return [count for _, count in df.groupBy(F.spark_partition_id()).count().collect()]


def count_shuffled(spark: SparkSession, folder: Path, unit: str = "Records"):
    """Track shuffle writes per stage, in "Records" or "Bytes". Populated when the block exits."""
    return _track_stage_metric(
        spark, folder, "Shuffle Write Metrics", f"Shuffle {unit} Written"
    )


def track_rows_read(spark: SparkSession, folder: Path):
    """Track the rows read from files per stage. Populated when the block exits."""
    return _track_stage_metric(spark, folder, "Input Metrics", "Records Read")


@contextmanager
def _track_stage_metric(
    spark: SparkSession, folder: Path, group: str, metric: str
) -> Iterator[Counter]:
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = uuid.uuid4().hex
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield (stage_totals := Counter())
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as event_log:
        for event in map(json.loads, event_log):
            if metrics := event.get("Task Metrics"):
                stage_totals[event["Stage ID"]] += metrics[group][metric]

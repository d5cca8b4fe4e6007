"""Execute a query in full, discard its output, and report scan, pruning and spill metrics.

PySpark exposes neither task metrics nor executed plans, so this module reads them from the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    regexp_replace,
    replace,
    url_decode,
    zeroifnull,
)

_POLL_SECONDS = 0.01
_EVENT_TIMEOUT_SECONDS = 120

# Maps class name suffix to accessor for AQE nodes that wrap a plan without listing it as a child.
_WRAPPERS = {
    "AdaptiveSparkPlanExec": "executedPlan",
    "QueryStageExec": "plan",
    "EmptyRelationExec": "logical",
    "EmptyRelation": "logical",
    "LogicalQueryStage": "physicalPlan",
}


@dataclass(frozen=True)
class RunMetrics:
    """Metrics for one run. `bytes_scanned` is the size of the scanned files; `bytes_fetched` is the amount read."""

    seconds: float
    result_rows: int
    rows_scanned: int
    files_read: int
    files_pruned: int
    bytes_scanned: int
    bytes_fetched: int
    memory_spill_bytes: int
    disk_spill_bytes: int


def measure(
    query: DataFrame, is_data_file: Callable[[str], bool] = lambda path: True
) -> RunMetrics:
    """Execute a query in full, discard its output on the executors, and return its metrics.

    A file counts as pruned if no scan returned a row from it, whether due to partition pruning or data skipping.
    Spark does not track this, so the plan's scans are re-executed outside the timed section to list the files they
    read. This overstates the files read for a query that terminates early, such as one with a limit.
    """
    spark = query.sparkSession
    execution = query.select("*")._jdf.queryExecution()
    with _capture_stage_metrics(spark) as stages:
        start_time = time.perf_counter()
        result_rows = execution.toRdd().count()
        seconds = time.perf_counter() - start_time
    paths = [unquote(path) for path in query.inputFiles() if is_data_file(path)]
    files_read, bytes_scanned = _files_with_rows(
        spark, list(_file_scans(execution.executedPlan())), paths
    )
    return RunMetrics(
        seconds=round(seconds, 2),
        result_rows=result_rows,
        rows_scanned=sum(stage.inputMetrics().recordsRead() for stage in stages),
        files_read=files_read,
        files_pruned=len(paths) - files_read,
        bytes_scanned=bytes_scanned,
        bytes_fetched=sum(stage.inputMetrics().bytesRead() for stage in stages),
        memory_spill_bytes=sum(stage.memoryBytesSpilled() for stage in stages),
        disk_spill_bytes=sum(stage.diskBytesSpilled() for stage in stages),
    )


def _file_scans(plan) -> Iterator:
    class_name = plan.getClass().getSimpleName()
    if class_name == "FileSourceScanExec":
        yield plan
    wrapped_plans = [
        getattr(plan, accessor)()
        for suffix, accessor in _WRAPPERS.items()
        if class_name.endswith(suffix)
    ]
    children = [
        nodes.apply(index)
        for nodes in (plan.children(), plan.subqueries())
        for index in range(nodes.size())
    ]
    for node in (*wrapped_plans, *children):
        yield from _file_scans(node)


def _files_with_rows(
    spark: SparkSession, scans: list, paths: list[str]
) -> tuple[int, int]:
    """Return the count and total bytes of the files from which any scan returns a row, before filtering."""

    def normalize_path(path: Column) -> Column:
        return regexp_replace(path, "^([^/]+)/+", "$1/").alias("path")

    def get_scanned_files(scan) -> DataFrame:
        plan = (
            spark._jvm.org.apache.spark.sql.execution.ColumnarToRowExec(scan)
            if scan.supportsColumnar()
            else scan
        )
        df = DataFrame(
            spark._jsparkSession.internalCreateDataFrame(
                plan.execute(), scan.schema(), False
            ),
            spark,
        )
        return df.select(input_file_name().alias("url"))

    if not scans or not paths:
        return 0, 0
    # A new plan node uses the active session of the thread that creates it.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    urls = reduce(DataFrame.union, map(get_scanned_files, scans)).distinct()
    read_paths = urls.select(
        normalize_path(url_decode(replace("url", lit("+"), lit("%2B"))))
    )
    sizes = (
        spark.read.format("binaryFile")
        .load(paths)
        .select(normalize_path(col("path")), "length")
    )
    return tuple(
        sizes.join(read_paths, "path", "left_semi")
        .agg(count("*"), zeroifnull(F.sum("length")))
        .first()
    )


@contextmanager
def _track_stages(spark: SparkSession) -> Iterator[Callable[[], set[int]]]:
    """Tag the jobs this thread runs in the block and yield a function that returns their stage ids known so far."""
    context = spark.sparkContext
    tag = f"measure-{uuid4().hex}"

    def get_stage_ids() -> set[int]:
        jobs = map(
            context.statusTracker().getJobInfo,
            context._jsc.sc().statusTracker().getJobIdsForTag(tag),
        )
        return {stage_id for job in jobs for stage_id in job.stageIds}

    context.addJobTag(tag)
    try:
        yield get_stage_ids
    finally:
        context.removeJobTag(tag)


@contextmanager
def _capture_stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the task metrics of the stages this thread ran in the block.

    A listener built with Java's EventHandler queues completed stages in the JVM, so per-task events never reach
    Python. Events are asynchronous but ordered: once a sentinel job's event arrives, all earlier ones have too.
    """
    jvm = spark._jvm
    scala_context = spark.sparkContext._jsc.sc()
    metrics = []
    completed = jvm.java.util.concurrent.ConcurrentLinkedQueue()
    interface = jvm.java.lang.Class.forName(
        "org.apache.spark.scheduler.SparkListenerInterface"
    )
    listener = jvm.java.beans.EventHandler.create(
        interface, completed, "add", "stageInfo", "onStageCompleted"
    )
    scala_context.addSparkListener(listener)
    try:
        with _track_stages(spark) as get_measured_stage_ids:
            yield metrics
        with _track_stages(spark) as get_sentinel_stage_ids:
            spark.range(1, numPartitions=1).write.format("noop").mode("append").save()
        deadline = time.monotonic() + _EVENT_TIMEOUT_SECONDS
        while get_sentinel_stage_ids().isdisjoint(
            stage.stageId() for stage in completed.toArray()
        ):
            if time.monotonic() > deadline:
                raise TimeoutError("Spark dropped the events of the measured run.")
            time.sleep(_POLL_SECONDS)
    finally:
        scala_context.removeSparkListener(listener)
    measured_stage_ids = get_measured_stage_ids()
    metrics += [
        stage.taskMetrics()
        for stage in completed.toArray()
        if stage.stageId() in measured_stage_ids
    ]

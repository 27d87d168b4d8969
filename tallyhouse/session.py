"""Spark session setup and tuning, and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance, never results.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A run compiles more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid re-rendering the verbose query plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}

# Ids and dates take far more space in a hash table or sort buffer than on disk.
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 1 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_FILE_BYTES_PER_PARTITION = 4 << 20
# Per session: the number of active ``small_tasks`` contexts and the original settings to restore.
_sizing = Lock()
_open_blocks = Counter()
_own_settings = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently so that none waits on another's straggler tasks.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark job per item concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(job, item) for item in items)))
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of each query's shuffle files as soon as the query ends.

    For a chain of materialized tables, peak disk usage is then that of the largest step rather
    than the sum of all steps.
    """
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "true")
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes so the task count scales with the input size of ``rows``.

    Smaller sizes already configured on the session are respected. Contexts may overlap across
    threads; the session's original settings are restored when the last one exits.
    """
    spark = rows.sparkSession
    required_partitions = _input_file_bytes(rows) // _FILE_BYTES_PER_PARTITION
    session_id = spark._jsparkSession.hashCode()
    conf = spark.conf
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _sizing:
        conf_keys = (*_TASK_SIZE_SETTINGS, _INITIAL_PARTITIONS_KEY)
        _own_settings.setdefault(
            session_id, {key: conf.get(key, None) for key in conf_keys}
        )
        _open_blocks[session_id] += 1
        for key, max_bytes in _TASK_SIZE_SETTINGS.items():
            conf.set(key, min(max_bytes, parse_bytes(conf.get(key))))
        if required_partitions > int(
            conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
        ):
            conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)
    try:
        yield
    finally:
        with _sizing:
            _open_blocks[session_id] -= 1
            if not _open_blocks[session_id]:
                del _open_blocks[session_id]
                for key, value in _own_settings.pop(session_id).items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


def _input_file_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the input files. Spark's own estimate would multiply them across joins."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        node.relation() for node in nodes if node.nodeName() == "LogicalRelation"
    )
    file_relations = (
        rel for rel in relations if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return sum(rel.sizeInBytes() for rel in file_relations)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a file scan is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

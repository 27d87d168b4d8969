"""Read incoming files as a stream and publish each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from tallyhouse.model import Table
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.parquet import is_marker, schema_with_sentinels, table_path
from tallyhouse.warehouse.releases import Draft, Warehouse

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files in ``<folder>/<table>.parquet`` using the declared schema.

    A batch fails if a column that the job reads is missing or mistyped in any file. Nothing from
    that batch is published or committed, so the stream reprocesses it once the file is fixed.
    """

    def require_column(field: StructField) -> Column:
        message = concat("_metadata.file_path", lit(f": {field.name} is missing"))
        value = when(is_marker(field), raise_error(message)).otherwise(col(field.name))
        return value.alias(field.name)

    reader = spark.readStream.schema(schema_with_sentinels(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(folder, table)).select(
        *map(require_column, table.fields)
    )


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each batch to a draft with ``process_batch``, then publishes it.

    With an ``interval`` such as "5 minutes" the query keeps running; without one, it processes the
    available files and stops. Restarted with the same ``name``, it resumes from its checkpoint.

    Spark replays the in-flight batch after a restart. The batch id is published together with the
    tables, so a replay of an already published batch is detected and changes nothing.
    """
    spark = warehouse.spark

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = warehouse.begin()
        commit_marker = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        if draft.marks.get(f"stream {name}") == commit_marker:
            # The batch must still be executed for Spark to commit its streaming state.
            batch.write.format("noop").mode("append").save()
            return
        process_batch(draft, batch)
        draft.marks[f"stream {name}"] = commit_marker
        draft.publish()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.folder.location}/streams/{name}")
        .trigger(**trigger)
        .foreachBatch(publish_batch)
        .start()
    )


@contextmanager
def state_store(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Configure off-heap RocksDB state and its partition count for queries started in this block.

    A provider already set on the session takes precedence. A query copies these settings when it
    starts and retains them across restarts, so the session's settings are restored on exit.
    """
    overrides = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        ),
        "spark.sql.shuffle.partitions": partitions or get_shuffle_partitions(spark),
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

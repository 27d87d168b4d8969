"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

Materializing truncates lineage, survives executor loss, enables column pruning for each reader,
and gives Spark accurate size statistics for join planning.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.files import Folder
from tallyhouse.session import small_tasks


def new_scratch_location(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/tallyhouse-{label}-{uuid4().hex}"


def write_table(rows: DataFrame, location: str, *folders_by: str) -> None:
    """Write warehouse rows to a new directory as zstd Parquet, partitioned by ``folders_by``."""
    with small_tasks(rows):
        rows.write.parquet(location, partitionBy=list(folders_by), compression="zstd")


def write_and_read(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Write rows to a new directory as Parquet and read them back."""
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize rows as Parquet. The files are kept because the caller reads them lazily."""
    return write_and_read(
        rows.sparkSession, rows, new_scratch_location(rows.sparkSession, label)
    )


class ScratchDir(Folder):
    """A temporary directory for one job's intermediate results, deleted when the context exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, new_scratch_location(spark, label))
        self._spark = spark

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize rows. The result is valid until the context exits."""
        return write_and_read(self._spark, rows, f"{self.location}/{uuid4().hex}")

    def keep_by(self, dfs: Iterable[DataFrame], partition_column: str) -> DataFrame:
        """Materialize one or more DataFrames sequentially into a single partitioned table."""
        location = f"{self.location}/{uuid4().hex}"
        for rows in dfs:
            rows.write.option("parquet.enable.dictionary", False).parquet(
                location, "append", partition_column
            )
        return self._spark.read.schema(rows.schema).parquet(location)

    def in_turns(self, rows: DataFrame, batch_key: Column) -> Iterator[DataFrame]:
        """Materialize rows and yield one batch per ``batch_key`` value, or a single empty batch.

        Each batch's files are deleted when the next batch is requested.
        """
        folder = Folder(self._spark, f"{self.location}/{uuid4().hex}")
        rows.withColumn("turn", batch_key).write.partitionBy("turn").parquet(
            folder.location
        )
        paths = [
            f"{folder.location}/{name}"
            for name in folder.names()
            if name.startswith("turn=")
        ]
        for path in paths or [folder.location]:
            yield self._spark.read.schema(rows.schema).parquet(path)
            self._system.delete(self._path_class(path), True)

    def __enter__(self) -> ScratchDir:
        self._system.mkdirs(self._path_class(self.location))
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._path_class(self.location), True)


class TableScratchDir(ScratchDir):
    """A ``ScratchDir`` that materializes rows with the same write settings as warehouse tables."""

    def keep(self, rows: DataFrame) -> DataFrame:
        write_table(rows, location := f"{self.location}/{uuid4().hex}")
        return self._spark.read.schema(rows.schema).parquet(location)

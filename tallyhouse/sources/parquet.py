"""Read tables stored in a folder as ``<name>.parquet``, each a file or a folder of files.

Spark infers a table's schema from one file, and reads a column missing from another file as null.
It can read a default value instead, so a sentinel default is used to detect such files.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import groupby
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DecimalType, StructField, StructType

from tallyhouse.model import BIGINT, DATE, INT, TEXT, TIMESTAMP, Table
from tallyhouse.operators.constraints import SchemaMismatchError, check_schema
from tallyhouse.operators.frames import union_by_name
from tallyhouse.session import map_concurrently

# One SQL literal per type, extreme enough for min/max statistics to exclude it without a row scan.
_MISSING_COLUMN_SENTINELS = {
    BIGINT: "-9223372036854770913L",
    INT: "-2147480913",
    TEXT: "'\U0010fffd absent'",
    DATE: "DATE '9913-09-13'",
    TIMESTAMP: "TIMESTAMP_NTZ '9913-09-13 00:00:00'",
}


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's declared columns, failing fast on a missing or mistyped column in any file."""
    path = table_path(folder, table)
    df = spark.read.parquet(path)
    check_schema(df.schema, table, path)
    if len(df._jdf.inputFiles()) > 1:
        for file in _find_suspect_files(spark, path, table):
            check_schema(
                spark.read.option("basePath", path).parquet(file).schema, table, file
            )
    return df if df.columns == table.columns else df.select(table.columns)


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Read and validate several tables from one folder concurrently."""
    return map_concurrently(
        spark, lambda table: read_table(spark, folder, table), tables
    )


def schema_with_sentinels(table: Table) -> StructType:
    """Return the declared schema, with missing columns defaulting to their type's sentinel."""
    field_metadata = (
        (field, {"EXISTS_DEFAULT": _get_sentinel(field)}) for field in table.fields
    )
    return StructType(
        [
            StructField(f.name, f.dataType, True, metadata)
            for f, metadata in field_metadata
        ]
    )


def is_marker(field: StructField) -> Column:
    return col(field.name) == expr(_get_sentinel(field))


def _get_sentinel(field: StructField) -> str:
    if isinstance(data_type := field.dataType, DecimalType):
        return f"-{('9138' * 10)[: data_type.precision]}E-{data_type.scale}BD"
    if data_type not in _MISSING_COLUMN_SENTINELS:
        raise TypeError(
            f"files can't be checked for {field.name}, a {data_type.simpleString()}"
        )
    return _MISSING_COLUMN_SENTINELS[data_type]


def _find_suspect_files(spark: SparkSession, path: str, table: Table) -> list[str]:
    """Return the files that yield a sentinel. Executors run the scan, mostly reading only footers.

    Spark doesn't use statistics for timestamps, so those columns are scanned separately.
    """
    df = spark.read.schema(schema_with_sentinels(table)).parquet(path)
    file_path = col("_metadata.file_path")
    scans = (
        df.where(reduce(or_, map(is_marker, fields))).select(file_path)
        for _, fields in groupby(
            table.fields, lambda field: field.dataType == TIMESTAMP
        )
    )
    try:
        return sorted(
            unquote(row[0]) for row in union_by_name(scans).distinct().collect()
        )
    except Py4JJavaError as error:
        if "COLUMN_DATA_TYPE_MISMATCH" not in (
            message := error.java_exception.getMessage()
        ):
            raise
        raise SchemaMismatchError(message) from error

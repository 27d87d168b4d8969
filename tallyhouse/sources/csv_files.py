"""Read and write CSV extracts.

The dialect is RFC 4180 in UTF-8, with a header, ISO dates and LF line endings. An empty field is
null and a quoted empty field is an empty string. A decimal consists of digits with an optional
sign and decimal point, and must fit its type without rounding. Fields may contain line breaks, so
files are not splittable: a large extract should be delivered as many files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.types import DecimalType, StructField, StructType

from tallyhouse.model import TEXT, Table, column
from tallyhouse.scratch import ScratchDir, write_and_read
from tallyhouse.session import run_concurrently
from tallyhouse.sources.parquet import table_path

DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class IngestResult:
    """The typed rows of an extract, and its malformed records with their file and raw text."""

    accepted: DataFrame
    malformed: DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder in the dialect that ``ingest_csv`` reads losslessly."""
    df.write.options(**DIALECT).csv(path)


def _parse_csv(
    spark: SparkSession, path: str, fields: list[StructField], **dialect: str
) -> DataFrame:
    """Parse CSV records and add their source ``file``; ``raw_record`` is set for malformed ones."""
    options = DIALECT | {
        "multiLine": "true",
        "enforceSchema": "false",
        "enableDateTimeParsingFallback": "false",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "raw_record",
        # Defaults to the NUL character, so a NUL in the data would corrupt an adjacent quote.
        "charToEscapeQuoteEscaping": '"',
        # Spark's default, the empty string, would also turn quoted empty fields into nulls.
        "nullValue": uuid4().hex,
    }
    reader = spark.read.schema(StructType([*fields, column("raw_record", TEXT)]))
    records = reader.options(**options | dialect).csv(path)
    return records.withColumn("file", col("_metadata.file_path"))


def _is_exact_decimal(field: StructField) -> Column:
    """Check that a field's string value is null or casts to its decimal type without loss."""
    scale = field.dataType.scale
    raw_value = col(field.name)
    matches_format = raw_value.rlike(rf"^[+-]?(?=\.?\d)\d*(\.\d{{0,{scale}}}0*)?\z")
    return raw_value.isNull() | (
        matches_format & raw_value.try_cast(field.dataType).isNotNull()
    )


def ingest_csv(
    spark: SparkSession, path: str, table: Table, folder: str, **dialect: str
) -> IngestResult:
    """Convert CSV files to a table's Parquet extract in ``folder``, ready to be loaded.

    Malformed records are written to ``<table>_malformed.parquet`` in the same folder. The job
    fails if a header doesn't match the table's column names and order.

    Spark's parser would read 12,50 as 1250 and round 12.345, so decimals are read as strings and
    validated here. The files are reread only if a decimal is invalid, to get the raw record.
    """
    decimal_fields = [
        field for field in table.fields if isinstance(field.dataType, DecimalType)
    ]
    fields = [column(f.name, TEXT) if f in decimal_fields else f for f in table.fields]
    decimals_valid = reduce(and_, map(_is_exact_decimal, decimal_fields), lit(True))
    casts = {
        field.name: col(field.name).try_cast(field.dataType) for field in decimal_fields
    }
    with ScratchDir(spark, "csv") as scratch:
        parsed = scratch.keep(_parse_csv(spark, path, fields, **dialect))
        valid = parsed.where(decimals_valid & isnull("raw_record"))
        accepted = valid.withColumns(casts).select(table.columns)
        malformed = parsed.where(decimals_valid & isnotnull("raw_record")).select(
            "file", "raw_record"
        )
        if not parsed.where(~decimals_valid).isEmpty():
            # Doubling the field count makes every record malformed, which populates raw_record.
            padding = [column(f"spare_{i}", TEXT) for i in range(len(fields))]
            reparsed = _parse_csv(
                spark, path, fields + padding, **dialect | {"enforceSchema": "true"}
            )
            invalid_decimals = scratch.keep(reparsed.where(~decimals_valid))
            malformed = malformed.union(invalid_decimals.select(malformed.columns))
        malformed_path = f"{folder}/{table.name}_malformed.parquet"
        outputs = run_concurrently(
            spark,
            lambda: write_and_read(spark, accepted, table_path(folder, table)),
            lambda: write_and_read(spark, malformed, malformed_path),
        )
    return IngestResult(*outputs)

"""Validation of declared types, NOT NULL constraints and primary keys, which Parquet doesn't enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, isnull, split, struct
from pyspark.sql.types import StructField, StructType

from tallyhouse.model import Table


class SchemaMismatchError(ValueError):
    """A declared column is missing, duplicated or of the wrong type."""


class ConstraintViolationError(ValueError):
    """Rows violate a table's primary key constraint."""


def check_schema(
    schema: StructType, table: Table, source_name: str | None = None
) -> None:
    """Raise unless each declared column appears once with the right type. Extra columns are allowed."""
    errors = []
    for field in table.fields:
        expected_type = field.dataType.simpleString()
        actual_types = [
            actual.dataType.simpleString()
            for actual in schema
            if actual.name == field.name
        ]
        if not actual_types:
            errors.append(f"{field.name} is missing")
        elif len(actual_types) > 1:
            errors.append(f"{field.name} is there {len(actual_types)} times")
        elif actual_types != [expected_type]:
            errors.append(f"{field.name} is {actual_types[0]}, not {expected_type}")
    if errors:
        raise SchemaMismatchError(f"{source_name or table.name}: {'; '.join(errors)}")


def conform_to_schema(
    df: DataFrame, table: Table, only_where: str = "true"
) -> DataFrame:
    """Prepare rows for writing: put the declared columns first and attach their comments.

    A null in a required column fails the job at execution time. The check applies only to rows
    matching the SQL predicate ``only_where``. Extra columns are preserved.
    """
    check_schema(df.schema, table)
    declared_columns = []
    for field in table.fields:
        column_sql = f"`{field.name}`"
        if not field.nullable:
            error_sql = f"raise_error('{table.name}.{field.name} must not be null')"
            column_sql = f"coalesce({column_sql}, if({only_where}, {error_sql}, NULL))"
        declared_columns.append(
            expr(column_sql).alias(field.name, metadata=field.metadata)
        )
    return df.select(
        *declared_columns, *(name for name in df.columns if name not in table.columns)
    )


def flag_violations(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Cast columns to the given field types and flag invalid rows instead of failing.

    ``violations`` is null for a valid row, and otherwise a comma-separated list such as
    ``customer_address:null,avg_price_order:overflow``. An overflowing value becomes null.
    """
    casts, checks = {}, ["CAST(NULL AS STRING)"]
    for field in fields:
        column_sql = f"`{field.name}`"
        if not field.nullable:
            checks.append(f"if({column_sql} IS NULL, '{field.name}:null', NULL)")
        if df.schema[field.name].dataType != field.dataType:
            cast_sql = f"try_cast({column_sql} AS {field.dataType.simpleString()})"
            casts[field.name] = expr(cast_sql)
            cast_failed = f"{column_sql} IS NOT NULL AND {cast_sql} IS NULL"
            checks.append(f"if({cast_failed}, '{field.name}:overflow', NULL)")
    violations = expr(f"nullif(concat_ws(',', {', '.join(checks)}), '')")
    return df.withColumns(casts | {"violations": violations})


def explode_violations(flagged: DataFrame) -> DataFrame:
    """Return one row per violation from ``flag_violations``, as ``column_name`` and ``violation``."""
    exploded = flagged.withColumn("_entry", explode(split("violations", ",")))
    parts = split("_entry", ":")
    parsed = exploded.withColumns({"column_name": parts[0], "violation": parts[1]})
    return parsed.drop("_entry", "violations")


def check_primary_key(df: DataFrame, table: Table) -> None:
    """Raise if the primary key contains nulls or duplicates."""
    key_counts = df.groupBy(table.id_column).count()
    invalid_keys = key_counts.where((col("count") > 1) | isnull(table.id_column))
    if example := invalid_keys.agg(F.min(struct("*"))).first()[0]:
        key_value, row_count = example
        raise ConstraintViolationError(
            f"{table.name}.{table.id_column} is {key_value} in {row_count} row(s)"
        )

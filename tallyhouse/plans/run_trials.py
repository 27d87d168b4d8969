"""Trial runs of the end-to-end pipeline, including rollback and restart scenarios.

Each function takes a folder containing the extracts and warehouse tables, runs the real job in a
scratch warehouse, and returns the state visible to readers. The input folder is never modified.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, zeroifnull

from tallyhouse.defaults import LAST_LOAD_DATE, RUN_TIME
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.model import (
    BIGINT,
    DATE,
    INT,
    MONEY_TOTAL,
    ORDERS,
    LOAD_TIMESTAMP_COLUMN,
    STAR_TABLES,
    TEXT,
    Table,
)
from tallyhouse.operators.frames import union_by_name
from tallyhouse.plans.load import LoadOptions, RolledBack
from tallyhouse.plans.report_trials import build_warehouse_with_report
from tallyhouse.plans.reporting import reset_report
from tallyhouse.plans.run import LOADED, run
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.reports.load_dates import Refused
from tallyhouse.reports.refresh import rows_with_actions
from tallyhouse.scratch import new_scratch_location, write_and_read
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.systems import EXTERNAL_SOURCE, SOURCES
from tallyhouse.warehouse.catalog import register_catalog_tables, create_trial_warehouse
from tallyhouse.warehouse.releases import Release, Warehouse

_PUBLISHED_TABLES = (*STAR_TABLES, REPORT, CUSTOMER_REPORT.log)


def full_run(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Load all sources and recreate the customer report; return it with its logged load date."""
    delivery = Delivery.read(spark, folder)
    warehouse = create_trial_warehouse(spark, folder)
    release = run(warehouse, delivery, run_time, reset=True)
    return release.read(REPORT).withColumn(
        "load_date", lit(release.load_dates[REPORT.name])
    )


def nightly_load_and_refresh(
    spark: SparkSession,
    folder: str,
    last_load: date = LAST_LOAD_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load all sources and refresh the existing report; return its rows with merge actions."""
    delivery = Delivery.read(spark, folder)
    release = run(
        build_warehouse_with_report(spark, folder, last_load), delivery, run_time
    )
    return rows_with_actions(release, CUSTOMER_REPORT)


def full_run_strict(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Attempt a run in strict mode; return each table's violation count and final row count."""
    delivery = Delivery.read(spark, folder)
    warehouse = create_trial_warehouse(spark, folder)
    reset_report(warehouse)
    try:
        run(warehouse, delivery, run_time, reset=True, options=LoadOptions(strict=True))
        outcome, violations = "committed", {}
    except RolledBack as error:
        outcome, violations = "rolled_back", error.violations
    release = warehouse.latest()
    return union_by_name(
        release.read(table).select(
            lit(table.name).alias("table_name"),
            lit(violations.get(table.name, 0)).cast(BIGINT).alias("violations"),
            lit(outcome).alias("outcome"),
            count("*").alias("published_rows"),
        )
        for table in (*STAR_TABLES, REPORT)
    )


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt in the restart scenario."""


def _fail_after_load(step: str) -> None:
    if step == LOADED:
        raise _SimulatedFailure


def run_restart_after_stop(
    spark: SparkSession,
    folder: str,
    last_load: date = LAST_LOAD_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Abort a nightly run between the load and refresh steps, then restart it.

    Returns metrics for each published table before the run, after the abort and after the restart.
    """
    delivery = Delivery.read(spark, folder)
    warehouse = build_warehouse_with_report(spark, folder, last_load)
    releases = {"before": warehouse.latest()}
    with suppress(_SimulatedFailure):
        run(warehouse, delivery, run_time, on_step=_fail_after_load)
    reopened_warehouse = Warehouse(spark, warehouse.folder.location)
    releases["stopped"] = reopened_warehouse.latest()
    releases["restarted"] = run(reopened_warehouse, delivery, run_time)
    return union_by_name(
        _table_metrics(release, table, run_time).select(lit(phase).alias("moment"), "*")
        for phase, release in releases.items()
        for table in _PUBLISHED_TABLES
    )


def _table_metrics(release: Release, table: Table, run_time: datetime) -> DataFrame:
    loaded_count = (
        count_if(col(LOAD_TIMESTAMP_COLUMN) == timestamp_ntz_literal(run_time))
        if table in STAR_TABLES
        else lit(None)
    )
    total_spend = F.sum("customer_money") if table is REPORT else lit(None)
    return release.read(table).select(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        count_distinct(table.id_column).alias("distinct_ids"),
        loaded_count.cast(BIGINT).alias("stamped_rows"),
        total_spend.cast(MONEY_TOTAL).alias("customer_money"),
    )


def delivery_run_ledger(
    spark: SparkSession,
    folder: str,
    last_load: date = LAST_LOAD_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Exercise the idempotency and ordering checks; return each attempt's outcome and metrics.

    Submits the internal delivery twice at ``run_time``, then the external delivery at the same
    time, one day earlier and one day later. Metrics reflect the published state after each attempt.
    """
    tables = Delivery.read(spark, folder).tables
    internal = Delivery(
        tables, [source for source in SOURCES if source is not EXTERNAL_SOURCE]
    )
    external = Delivery(tables, [EXTERNAL_SOURCE])
    warehouse = build_warehouse_with_report(spark, folder, last_load)
    attempts = (
        (internal, 0),
        (internal, 0),
        (external, 0),
        (external, -1),
        (external, 1),
    )
    results = [
        _submit_run(warehouse, delivery, run_time + timedelta(days))
        for delivery, days in attempts
    ]
    return union_by_name(
        df.select(lit(n).alias("attempt"), "*") for n, df in enumerate(results, 1)
    )


def _submit_run(
    warehouse: Warehouse, delivery: Delivery, run_time: datetime
) -> DataFrame:
    try:
        result = run(warehouse, delivery, run_time)
        outcome, load_date = (
            "repeated" if result.repeated else "loaded"
        ), result.load_dates[REPORT.name]
    except Refused:
        outcome, load_date = "refused", None
    release = warehouse.latest()
    totals_df = release.read(REPORT).agg(
        count("*").alias("report_rows"), _total_money()
    )
    return totals_df.select(
        lit(run_time.date()).alias("run_date"),
        lit(outcome).alias("outcome"),
        lit(load_date).cast(DATE).alias("load_date"),
        release.read(ORDERS).agg(count("*")).scalar().alias("order_rows"),
        "report_rows",
        release.read(CUSTOMER_REPORT.log).agg(count("*")).scalar().alias("log_rows"),
        "customer_money",
    )


def _total_money() -> Column:
    return zeroifnull(F.sum("customer_money")).cast(MONEY_TOTAL).alias("customer_money")


def warehouse_catalog_tables(
    spark: SparkSession,
    folder: str,
    last_load: date = LAST_LOAD_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Register catalog tables; return their metrics from another session before and after a run."""
    warehouse = build_warehouse_with_report(spark, folder, last_load)
    namespace = f"trial_{uuid4().hex}"
    reader_session = spark.newSession()

    def snapshot_metrics(phase: str) -> DataFrame:
        metrics_df = union_by_name(
            _catalog_table_metrics(reader_session, namespace, table)
            for table in _PUBLISHED_TABLES
        )
        labelled_df = metrics_df.select(lit(phase).alias("moment"), "*")
        return write_and_read(spark, labelled_df, new_scratch_location(spark, phase))

    register_catalog_tables(warehouse, namespace, *_PUBLISHED_TABLES)
    try:
        before_df = snapshot_metrics("before")
        run(warehouse, Delivery.read(spark, folder), run_time)
        return before_df.union(snapshot_metrics("after"))
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def _catalog_table_metrics(
    reader_session: SparkSession, namespace: str, table: Table
) -> DataFrame:
    qualified_name = f"{namespace}.{table.name}"
    null_col = lit(None)
    comment_count = sum(
        bool(column.description)
        for column in reader_session.catalog.listColumns(qualified_name)
    )
    is_report = table is REPORT
    return reader_session.table(qualified_name).select(
        lit(table.name).alias("table_name"),
        count("*").alias("row_count"),
        (null_col if is_report else F.max(LOAD_TIMESTAMP_COLUMN))
        .cast(DATE)
        .alias("latest_load_date"),
        (_total_money() if is_report else null_col)
        .cast(MONEY_TOTAL)
        .alias("customer_money"),
        lit(comment_count if is_report else None).cast(INT).alias("commented_columns"),
        lit(reader_session.catalog.getTable(qualified_name).description)
        .cast(TEXT)
        .alias("table_comment"),
    )

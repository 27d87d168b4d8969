"""Trial runs of the report jobs, showing what a build, refresh or export would publish.

Each function takes a folder containing the warehouse tables, runs the real job in a scratch
warehouse, and returns the published result. The input folder is never modified. A refresh needs
an existing report, so it is replayed from a past date, using load timestamps to determine which
orders the report would have included on that date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, max_by, struct

from tallyhouse.defaults import (
    INACTIVE_BEFORE,
    LAST_LOAD_DATE,
    LAST_REFRESH_DATE,
    REFRESH_TIMES,
    RUN_TIME,
)
from tallyhouse.functions.dates import report_period
from tallyhouse.model import CUSTOMERS, MONEY_TOTAL
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.id_sets import IdBitmap
from tallyhouse.operators.merge import INSERTED, UPDATED
from tallyhouse.plans.erasure import erase_inactive_in_draft
from tallyhouse.plans.exports import (
    ORDER_EXPORT,
    control_totals,
    export_orders,
    export_report,
)
from tallyhouse.plans.repair import repair_orphans
from tallyhouse.plans.reporting import (
    build_report,
    refresh_report,
    reset_report,
    rewind_report,
)
from tallyhouse.reports.craftsman import CRAFTSMAN_REPORT
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.reports.definition import MonthlyReport
from tallyhouse.reports.delta import touched_owners
from tallyhouse.reports.load_dates import (
    clear_log,
    get_last_load_date,
    log_load_date,
    compute_load_date_advance,
)
from tallyhouse.reports.refresh import (
    get_changed_rows,
    populate_report,
    refresh,
    rows_with_actions,
)
from tallyhouse.scratch import ScratchDir, materialize
from tallyhouse.warehouse.catalog import (
    import_tables_in_place,
    describe_tables,
    create_trial_warehouse,
)
from tallyhouse.warehouse.releases import Release, Warehouse
from tallyhouse.warehouse.star import Star


def build_warehouse_with_report(
    spark: SparkSession, folder: str, last_load: date
) -> Warehouse:
    """Create a trial warehouse with an up-to-date customer report and ``last_load`` in its log."""
    draft = create_trial_warehouse(spark, folder).begin()
    populate_report(draft, CUSTOMER_REPORT, Star.of(draft))
    log_load_date(draft, CUSTOMER_REPORT, last_load)
    return draft.publish().warehouse


def customer_report_build(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Create the monthly customer report from scratch, and return it as published."""
    return build_report(create_trial_warehouse(spark, folder), run_time).read(REPORT)


def report_tables_reset(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reset a filled customer report and its log, and describe the two empty tables."""
    warehouse = create_trial_warehouse(spark, folder)
    build_report(warehouse, run_time)
    return describe_tables(
        reset_report(warehouse), REPORT.name, CUSTOMER_REPORT.log.name
    )


def _replay_refresh(
    spark: SparkSession,
    folder: str,
    report: MonthlyReport,
    since: date,
    run_time: datetime,
) -> Release:
    warehouse = create_trial_warehouse(spark, folder)
    rewind_report(warehouse, since, report)
    return refresh_report(warehouse, run_time, report)


def customer_report_refresh(
    spark: SparkSession,
    folder: str,
    since: date = LAST_REFRESH_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the customer report as it stood at ``since``; return it with each row's action."""
    release = _replay_refresh(spark, folder, CUSTOMER_REPORT, since, run_time)
    return rows_with_actions(release, CUSTOMER_REPORT)


def craftsman_report_refresh(
    spark: SparkSession,
    folder: str,
    since: date = LAST_REFRESH_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the craftsman report as it stood at ``since``; return it with each row's action."""
    release = _replay_refresh(spark, folder, CRAFTSMAN_REPORT, since, run_time)
    return rows_with_actions(release, CRAFTSMAN_REPORT).drop("id")


def report_changed_rows(
    spark: SparkSession,
    folder: str,
    since: date = LAST_REFRESH_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh the customer report as it stood at ``since``; return the rows that really changed."""
    release = _replay_refresh(spark, folder, CUSTOMER_REPORT, since, run_time)
    return get_changed_rows(release, CUSTOMER_REPORT)


def load_date_advance(
    spark: SparkSession,
    folder: str,
    since: date = LAST_REFRESH_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Advance the logged load date from ``since`` as a refresh would, and summarize the change."""
    warehouse = create_trial_warehouse(spark, folder)
    report = CUSTOMER_REPORT
    draft = warehouse.begin()
    log_load_date(draft, report, since)
    previous_date = get_last_load_date(draft, report)
    affected_owners = touched_owners(Star.of(draft), report.owner, previous_date)
    advance = compute_load_date_advance(affected_owners, previous_date, run_time)
    log_load_date(draft, report, advance.load_date)
    log_df = draft.publish().read(report.log)
    return log_df.select(
        lit(advance.previous_date).alias("previous_date"),
        lit(advance.changed_orders).cast("bigint").alias("changed_orders"),
        max_by("load_dttm", "id").alias("load_date"),
        lit(advance.load_date_with_fact).alias("load_date_with_fact"),
    )


def report_refresh_series(
    spark: SparkSession, folder: str, run_times: Sequence[datetime] = REFRESH_TIMES
) -> DataFrame:
    """Refresh an empty customer report at several past moments in turn, and account for each."""
    warehouse = create_trial_warehouse(spark, folder)
    reset_report(warehouse)
    return union_by_name(
        [_refresh_as_of(warehouse, run_time) for run_time in run_times]
    )


def _refresh_as_of(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    draft = warehouse.begin()
    advance = refresh(
        draft, CUSTOMER_REPORT, Star.of(draft).loaded_by(run_time), run_time
    )
    return rows_with_actions(draft.publish(), CUSTOMER_REPORT).select(
        lit(run_time.date()).alias("run_date"),
        lit(advance.previous_date).alias("since_date"),
        lit(advance.changed_orders).cast("bigint").alias("changed_orders"),
        lit(advance.touched_owners).cast("bigint").alias("touched_customers"),
        count_if(col("action") == INSERTED).alias("inserted_rows"),
        count_if(col("action") == UPDATED).alias("updated_rows"),
        count("*").alias("report_rows"),
        coalesce(F.sum("customer_money"), lit(0).cast(MONEY_TOTAL)).alias(
            "customer_money"
        ),
        lit(advance.load_date).alias("load_date"),
    )


def orphan_order_repair(
    spark: SparkSession,
    folder: str,
    last_load: date = LAST_LOAD_DATE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Insert placeholder dimension rows for orphaned orders; return the orders' report metrics."""
    warehouse = build_warehouse_with_report(spark, folder, last_load)
    orders_df = repair_orphans(warehouse, run_time).select(
        "*", report_period("order_created_date")
    )
    join_key = CUSTOMER_REPORT.key
    metrics = ("count_order", "customer_money", "top_product_category")
    customer_ids = IdBitmap.of(
        orders_df, CUSTOMER_REPORT.owner, lambda df: materialize(df, "buyers")
    )
    joined_df = orders_df.join(
        customer_ids.members(warehouse.latest().read(REPORT)), join_key, "left"
    )
    return joined_df.select("order_id", "missing", *join_key, *metrics)


def inactive_customer_erasure(
    spark: SparkSession,
    folder: str,
    before: date = INACTIVE_BEFORE,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Erase inactive customers' PII; return every customer with a count of matching report rows.

    The initial report contains that PII, so it is built in a scratch directory that is deleted
    after the erasure.
    """
    draft = Warehouse.scratch(spark).begin()
    with ScratchDir(spark, "unerased") as scratch:
        source_warehouse = import_tables_in_place(
            Warehouse(spark, scratch.location), folder
        ).warehouse
        draft.tables = build_report(source_warehouse, run_time).tables
        erased_df = erase_inactive_in_draft(draft, before, run_time).withColumn(
            "erased", lit(True)
        )
        clear_log(draft, CUSTOMER_REPORT)
        release = draft.publish()
    details = struct(*CUSTOMERS.columns[:-1]).alias("details")
    counts_df = (
        release.read(REPORT).groupBy(details).agg(count("*").alias("report_rows"))
    )
    customers_df = (
        release.read(CUSTOMERS)
        .select("*", details)
        .join(erased_df, "customer_id", "left")
    )
    result_df = customers_df.join(counts_df, "details", "left").fillna(
        {"erased": False, "report_rows": 0}
    )
    return result_df.select(*CUSTOMERS.columns, "erased", "report_rows")


def order_star_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export every order with its customer and product, by month; return the written rows."""
    return export_orders(create_trial_warehouse(spark, folder)).read(ORDER_EXPORT)


def customer_report_export(
    spark: SparkSession, folder: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Export the customer report as ordered monthly files; return their control totals."""
    warehouse = create_trial_warehouse(spark, folder)
    build_report(warehouse, run_time)
    return control_totals(export_report(warehouse))

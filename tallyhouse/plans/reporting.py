"""Standalone report jobs. Each publishes a report together with its load date log."""

from __future__ import annotations

from datetime import date, datetime

from tallyhouse.reports.craftsman import CRAFTSMAN_REPORT
from tallyhouse.reports.customer import CUSTOMER_REPORT
from tallyhouse.reports.definition import MonthlyReport
from tallyhouse.reports.load_dates import Logged, log_load_date
from tallyhouse.reports.refresh import build, populate_report, refresh, reset
from tallyhouse.warehouse.releases import Release, Warehouse
from tallyhouse.warehouse.star import Star

REPORTS = {"customer": CUSTOMER_REPORT, "craftsman": CRAFTSMAN_REPORT}


def reset_report(
    warehouse: Warehouse, report: MonthlyReport = CUSTOMER_REPORT
) -> Release:
    """Recreate a report and its log as empty tables with their types, constraints and comments."""
    draft = warehouse.begin()
    reset(draft, report)
    return draft.publish()


def build_report(
    warehouse: Warehouse, run_time: datetime, report: MonthlyReport = CUSTOMER_REPORT
) -> Logged:
    """Build a report from all warehouse data, overwriting any existing rows."""
    draft = warehouse.begin()
    load_date = build(draft, report, Star.of(draft), run_time)
    return Logged.of(draft.publish(), {report.table.name: load_date})


def rewind_report(
    warehouse: Warehouse, day: date, report: MonthlyReport = CUSTOMER_REPORT
) -> Release:
    """Rebuild a report from the orders loaded by midnight on ``day``, as a refresh baseline."""
    draft = warehouse.begin()
    populate_report(draft, report, Star.of(draft).orders_loaded_by(day))
    log_load_date(draft, report, day)
    return draft.publish()


def refresh_report(
    warehouse: Warehouse,
    run_time: datetime,
    report: MonthlyReport = CUSTOMER_REPORT,
    *,
    count_fact_stamps: bool = False,
) -> Logged:
    """Incrementally refresh a report with the data loaded since its last load date."""
    draft = warehouse.begin()
    advance = refresh(
        draft, report, Star.of(draft), run_time, count_fact_stamps=count_fact_stamps
    )
    load_date = advance.load_date_with_fact if count_fact_stamps else advance.load_date
    return Logged.of(draft.publish(), {report.table.name: load_date})

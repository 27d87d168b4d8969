"""End-to-end pipeline: load a delivery and refresh the reports in one atomic run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime
from typing import Any

from tallyhouse.plans.load import LoadOptions, RolledBack, load_into
from tallyhouse.reports.customer import CUSTOMER_REPORT
from tallyhouse.reports.definition import MonthlyReport
from tallyhouse.reports.load_dates import Logged, Refused, check_run_timestamp
from tallyhouse.reports.refresh import build, refresh
from tallyhouse.session import run_concurrently, map_concurrently
from tallyhouse.sources.delivery import Delivery
from tallyhouse.warehouse.names import sync_catalog_views
from tallyhouse.warehouse.releases import Release, Warehouse
from tallyhouse.warehouse.star import Star

logger = logging.getLogger(__name__)

LOADED = "warehouse loaded"
REPORTED = "reports written"


def get_run_history(release: Release) -> list[dict[str, Any]]:
    """Return the time, delivery, settings, release and load dates of each run up to a release."""
    return release.marks.get("ledger", [])


def run(
    warehouse: Warehouse,
    delivery: Delivery,
    run_time: datetime,
    *,
    reset: bool = False,
    options: LoadOptions = LoadOptions(),
    reports: Sequence[MonthlyReport] = (CUSTOMER_REPORT,),
    on_step: Callable[[str], None] = logger.info,
) -> Logged:
    """Merge a delivery, refresh the reports, and publish all tables atomically.

    Returns the release with the load date that each report logged. With ``reset`` the reports and
    their logs are recreated instead of refreshed. ``on_step`` is called after each step, and
    aborts the run if it raises.

    Runs are idempotent. A run that fails before publishing changes nothing and is safe to retry.
    If it did publish, it is in the run history, and a retry returns the original result marked
    ``repeated``. Any other run must be later than all recorded runs and logged load dates, or
    ``Refused`` is raised.
    """
    draft = warehouse.begin()
    settings = {
        "reset": reset,
        "reports": sorted(r.table.name for r in reports),
        **asdict(options),
    }
    previous_runs = {
        datetime.fromisoformat(entry["run_time"]): entry
        for entry in get_run_history(draft)
    }
    if entry := previous_runs.get(run_time):
        if entry["settings"] != settings or entry["delivery"] != delivery.identity():
            raise Refused(
                f"the run of {run_time} had another delivery or other settings"
            )
        logger.warning("the run of %s is already published", run_time)
        sync_catalog_views(warehouse.latest())
        load_dates = {
            name: date.fromisoformat(day) for name, day in entry["load_dates"].items()
        }
        return Logged.of(warehouse.release(entry["release"]), load_dates, repeated=True)
    if previous_runs and run_time < max(previous_runs):
        raise Refused(f"{run_time} precedes the last run, {max(previous_runs)}")
    check_run_timestamp(draft, run_time)

    violations, delivery_id = run_concurrently(
        draft.spark,
        lambda: load_into(draft, delivery, run_time, options),
        delivery.identity,
    )
    on_step(LOADED)

    def update_report(report: MonthlyReport) -> date:
        if reset:
            return build(draft, report, star, run_time)
        return refresh(draft, report, star, run_time).load_date

    star = Star.of(draft)
    load_dates = {
        r.table.name: day
        for r, day in map_concurrently(draft.spark, update_report, reports).items()
    }
    on_step(REPORTED)

    if options.strict:
        violations |= {r.table.name: draft.read(r.rejected).count() for r in reports}
        if any(violations.values()):
            raise RolledBack(violations)
    entry = {
        "run_time": run_time.isoformat(),
        "delivery": delivery_id,
        "settings": settings,
        "release": draft.number,
        "load_dates": {name: day.isoformat() for name, day in load_dates.items()},
    }
    draft.marks["ledger"] = [*get_run_history(draft), entry]
    return Logged.of(draft.publish(), load_dates)

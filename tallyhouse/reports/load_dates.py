"""A report's load-date log, which provides the watermark for the next incremental refresh."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tallyhouse.reports.definition import MonthlyReport
from tallyhouse.warehouse.releases import Draft, Release

# Default watermark when the log is empty.
INITIAL_LOAD_DATE = date(1900, 1, 1)
# Releases record each report's maximum load date so that loads don't depend on the reports.
_MARKER_PREFIX = "load date of "


class Refused(ValueError):
    """Raised before a job starts if its run time is already in use or too old."""


@dataclass
class Logged(Release):
    """A release plus the result of the job that published it: each report's logged load date."""

    load_dates: Mapping[str, date] = field(default_factory=dict)
    repeated: bool = field(default=False, compare=False)

    @classmethod
    def of(
        cls, release: Release, load_dates: Mapping[str, date], repeated: bool = False
    ) -> Logged:
        return cls(**vars(release), load_dates=load_dates, repeated=repeated)


@dataclass(frozen=True)
class LoadDateAdvance:
    """The previous and next load dates of a refresh, with its change counts.

    ``load_date`` is the date of the latest dimension load timestamp among the changed orders. It
    lags when only order statuses change, so the next refresh reprocesses some orders.
    ``load_date_with_fact`` also considers the fact table's load timestamps. If no orders changed,
    both default to the run date.
    """

    previous_date: date
    changed_orders: int
    touched_owners: int
    load_date: date
    load_date_with_fact: date


def get_last_load_date(release: Release, report: MonthlyReport) -> date:
    """Return the maximum logged load date, which is not necessarily the most recent entry."""
    return (
        release.read(report.log).agg(F.max("load_dttm")).first()[0] or INITIAL_LOAD_DATE
    )


def compute_load_date_advance(
    affected_owners: DataFrame, since: date, run_time: datetime
) -> LoadDateAdvance:
    """Compute the next load date from the owners affected by a refresh."""
    order_count, owner_count, dimension_date, latest_date = affected_owners.agg(
        F.sum("changed_orders"),
        count("*"),
        F.max("dimension_stamp").cast("date"),
        F.max("latest_stamp").cast("date"),
    ).first()
    run_date = run_time.date()
    return LoadDateAdvance(
        since,
        order_count or 0,
        owner_count,
        dimension_date or run_date,
        latest_date or run_date,
    )


def log_load_date(draft: Draft, report: MonthlyReport, load_date: date) -> None:
    """Append a load date with the next id. At one row per refresh, the log fits in a single file."""
    draft.ensure(report.log)
    log = draft.read(report.log).coalesce(1)
    next_id = coalesce(F.max("id"), lit(0)) + 1
    entry = log.select(next_id.alias("id"), lit(load_date).alias("load_dttm"))
    draft.write(report.log, log.unionByName(entry).coalesce(1))
    marker = _MARKER_PREFIX + report.table.name
    draft.marks[marker] = max(load_date.isoformat(), draft.marks.get(marker, ""))


def clear_log(draft: Draft, report: MonthlyReport) -> None:
    draft.create(report.log)
    draft.marks.pop(_MARKER_PREFIX + report.table.name, None)


def check_run_timestamp(release: Release, run_time: datetime) -> None:
    """Raise if ``run_time`` is at or before midnight on any report's load date."""
    for marker, load_date in release.marks.items():
        if marker.startswith(_MARKER_PREFIX) and run_time <= datetime.combine(
            date.fromisoformat(load_date), time()
        ):
            raise Refused(
                f"a refresh would miss rows stamped {run_time}: the {marker} is {load_date}"
            )

"""The command line: one command per job, each working on one warehouse."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.model import ORDERS, STAR_TABLES
from tallyhouse.plans.erasure import erase_inactive_customers
from tallyhouse.plans.exports import (
    ORDER_EXPORT,
    REPORT_EXPORT,
    export_location,
    export_orders,
    export_report,
)
from tallyhouse.plans.load import LoadOptions, RolledBack, load
from tallyhouse.plans.repair import (
    remove_unmatchable_rows,
    repair_orphans,
    deduplicate_dimensions,
)
from tallyhouse.plans.reporting import (
    REPORTS,
    build_report,
    refresh_report,
    reset_report,
)
from tallyhouse.plans.run import get_run_history, run
from tallyhouse.quality.integrity import run_integrity_checks
from tallyhouse.quality.validation import read_valid_delivery, validate
from tallyhouse.reports.load_dates import Logged, Refused
from tallyhouse.session import build_session
from tallyhouse.sources.delivery import Delivery
from tallyhouse.sources.systems import EXTERNAL_SOURCE, SOURCES, WIDE_SOURCE
from tallyhouse.streaming.batches import read_stream
from tallyhouse.streaming.loading import start_load
from tallyhouse.streaming.reporting import start_daily_totals, start_report
from tallyhouse.streaming.staging import start_pairing
from tallyhouse.warehouse.catalog import (
    import_tables_in_place,
    describe_tables,
    register_catalog_tables,
    restore,
    find_unused_folders,
)
from tallyhouse.warehouse.releases import Warehouse
from tallyhouse.warehouse.star import Star

Arguments = argparse.Namespace

_STREAMS = {
    "load": (start_load, [WIDE_SOURCE.orders]),
    "external-orders": (start_pairing, EXTERNAL_SOURCE.tables),
    "report": (start_report, [ORDERS]),
    "daily-totals": (start_daily_totals, [ORDERS]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a job refused its data or its run time."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger = logging.getLogger("tallyhouse")
    logger.setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), arguments.warehouse)
    try:
        arguments.job(warehouse, arguments)
    except (RolledBack, Refused) as refusal:
        logger.error("%s", refusal)
        return 1
    logger.info("readers see release %d", warehouse.latest().number)
    return 0


def _run(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load a delivery and update the reports, as one unit; print the logged dates."""
    answer = run(
        warehouse,
        _read_input_batch(warehouse, arguments),
        arguments.run_time,
        reset=arguments.reset,
        options=_options(arguments),
        reports=[REPORTS[name] for name in arguments.reports],
    )
    _print_load_dates(answer)


def _load(warehouse: Warehouse, arguments: Arguments) -> None:
    """Load a delivery into the dimensions and the fact."""
    load(
        warehouse,
        _read_input_batch(warehouse, arguments),
        arguments.run_time,
        _options(arguments),
    )


def _build(warehouse: Warehouse, arguments: Arguments) -> None:
    """Create a report from scratch, and print the logged date."""
    _print_load_dates(
        build_report(warehouse, arguments.run_time, REPORTS[arguments.report])
    )


def _refresh(warehouse: Warehouse, arguments: Arguments) -> None:
    """Update a report with what was loaded since its last load date, and print the new one."""
    report = REPORTS[arguments.report]
    fact_stamps = arguments.count_fact_stamps
    answer = refresh_report(
        warehouse, arguments.run_time, report, count_fact_stamps=fact_stamps
    )
    _print_load_dates(answer)


def _reset(warehouse: Warehouse, arguments: Arguments) -> None:
    """Replace a report and its load-date log by empty tables."""
    reset_report(warehouse, REPORTS[arguments.report])


def _stream(warehouse: Warehouse, arguments: Arguments) -> None:
    """Work off the files that arrive in a landing folder, one release per batch."""
    start, tables = _STREAMS[arguments.what]
    streams = (
        read_stream(
            warehouse.spark, arguments.landing, table, arguments.files_per_batch
        )
        for table in tables
    )
    start(*streams, warehouse, interval=arguments.interval).awaitTermination()


def _adopt(warehouse: Warehouse, arguments: Arguments) -> None:
    """Start from the four warehouse tables in a folder, without copying them."""
    import_tables_in_place(warehouse, arguments.folder)


def _export(warehouse: Warehouse, arguments: Arguments) -> None:
    """Export the orders or the customer report by month, and print the export's folder."""
    if arguments.what == "orders":
        print(export_location(export_orders(warehouse), ORDER_EXPORT))
    else:
        print(export_location(export_report(warehouse), REPORT_EXPORT))


def _repair(warehouse: Warehouse, arguments: Arguments) -> None:
    """Collapse twins in the dimensions, then clear the unused rows with incomplete keys."""
    print(
        f"{deduplicate_dimensions(warehouse, arguments.run_time).count()} orders moved to a surviving twin"
    )
    print(f"{remove_unmatchable_rows(warehouse).count()} unmatchable rows removed")
    if arguments.orphans:
        print(
            f"{repair_orphans(warehouse, arguments.run_time).count()} orders got a placeholder"
        )


def _erase(warehouse: Warehouse, arguments: Arguments) -> None:
    """Erase the details of people whose orders are all closed and older than a date."""
    print(
        f"{erase_inactive_customers(warehouse, arguments.before, arguments.run_time).count()} rows erased"
    )


def _name(warehouse: Warehouse, arguments: Arguments) -> None:
    """Give the star, the reports and their logs catalog names that follow every release."""
    reported = (
        table for report in REPORTS.values() for table in (report.table, report.log)
    )
    register_catalog_tables(warehouse, arguments.namespace, *STAR_TABLES, *reported)


def _ledger(warehouse: Warehouse, _: Arguments) -> None:
    """Print one line of JSON for each published run."""
    for entry in get_run_history(warehouse.latest()):
        print(json.dumps(entry))


def _restore(warehouse: Warehouse, arguments: Arguments) -> None:
    """Publish an earlier release again."""
    restore(warehouse, arguments.release)


def _check(warehouse: Warehouse, _: Arguments) -> None:
    """Print the results of the integrity checks."""
    _show_all_rows(run_integrity_checks(Star.of(warehouse.latest())))


def _describe(warehouse: Warehouse, _: Arguments) -> None:
    """Print the columns, comments and sizes of the published tables."""
    release = warehouse.latest()
    for name, stored in sorted(release.tables.items()):
        print(f"{name}: {stored.comment}")
    _show_all_rows(describe_tables(release))


def _unused(warehouse: Warehouse, arguments: Arguments) -> None:
    """Print the folders that none of the latest releases needs."""
    for folder in find_unused_folders(warehouse, arguments.keep):
        print(folder)


def _print_load_dates(answer: Logged) -> None:
    for name, day in answer.load_dates.items():
        print(f"{name}: load date {day}")


def _show_all_rows(summary: DataFrame) -> None:
    summary.show(summary.count(), truncate=False)


def _read_input_batch(warehouse: Warehouse, arguments: Arguments) -> Delivery:
    sources = [source for source in SOURCES if source.name in arguments.sources]
    delivery = Delivery.read(warehouse.spark, arguments.extracts, sources)
    return (
        read_valid_delivery(validate(warehouse, delivery))
        if arguments.validate
        else delivery
    )


def _options(arguments: Arguments) -> LoadOptions:
    return LoadOptions(
        restamp_unchanged=not arguments.changed_only,
        gap_free_ids=arguments.gap_free_ids,
        strict=arguments.strict,
    )


def _build_parser() -> argparse.ArgumentParser:
    located = argparse.ArgumentParser(add_help=False)
    located.add_argument("warehouse", help="the warehouse's folder")

    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the stamp of every written row (default: now); repeat it when restarting a run",
    )

    names = [source.name for source in SOURCES]
    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument("extracts", help="the folder of the delivery's Parquet tables")
    loading.add_argument("--sources", nargs="+", choices=names, default=names)
    for flag, meaning in {
        "--strict": "publish nothing if a key is contested or a report row is rejected",
        "--validate": "quarantine the rows that break a rule, and load the rest",
        "--changed-only": "restamp a matched row only if one of its values changes",
        "--gap-free-ids": "number new rows consecutively",
    }.items():
        loading.add_argument(flag, action="store_true", help=meaning)

    reporting = argparse.ArgumentParser(add_help=False)
    reporting.add_argument("--report", choices=REPORTS, default="customer")

    parser = argparse.ArgumentParser(prog="tallyhouse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        added = commands.add_parser(name, parents=[located, *shared], help=job.__doc__)
        added.set_defaults(job=job)
        return added

    whole_run = command(_run, loading, timed)
    whole_run.add_argument("--reset", action="store_true", help="recreate the reports")
    whole_run.add_argument(
        "--reports", nargs="+", choices=REPORTS, default=["customer"]
    )
    command(_load, loading, timed)
    command(_build, reporting, timed)
    command(_refresh, reporting, timed).add_argument(
        "--count-fact-stamps",
        action="store_true",
        help="let orders' stamps move the load date",
    )
    command(_reset, reporting)
    stream = command(_stream)
    stream.add_argument("what", choices=_STREAMS)
    stream.add_argument(
        "landing", help="the folder in which <table>.parquet folders fill up"
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes", say'
    )
    stream.add_argument("--files-per-batch", type=int)
    command(_adopt).add_argument("folder")
    command(_export).add_argument("what", choices=["orders", "report"])
    command(_repair, timed).add_argument(
        "--orphans",
        action="store_true",
        help="add placeholders for dimension rows that are gone",
    )
    command(_erase, timed).add_argument("before", type=date.fromisoformat)
    command(_name).add_argument("namespace")
    command(_ledger)
    command(_restore).add_argument("release", type=int)
    command(_check)
    command(_describe)
    command(_unused).add_argument(
        "--keep", type=int, default=7, help="releases to keep readable"
    )
    return parser

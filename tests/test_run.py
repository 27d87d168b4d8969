"""End-to-end tests for atomic pipeline runs through the library API and the CLI."""

import pytest

from tallyhouse.cli import main
from tallyhouse.model import CUSTOMERS, ORDERS
from tallyhouse.plans.load import LoadOptions, RolledBack
from tallyhouse.plans.run import LOADED, REPORTED, get_run_history, run
from tallyhouse.quality.validation import QUARANTINE, VALID_ORDERS
from tallyhouse.reports.craftsman import CRAFTSMAN_REPORT
from tallyhouse.reports.customer import CUSTOMER_REPORT, REPORT
from tallyhouse.reports.load_dates import Refused
from tallyhouse.sources.delivery import stage_sources
from tallyhouse.sources.systems import WIDE_SOURCE
from tests.support import (
    OLD_LOAD_TIME,
    NEXT_RUN_TIME,
    CURRENT_RUN_TIME,
    make_delivery,
    write_landing_file,
    publish_star,
    values,
)

STRICT_OPTIONS = LoadOptions(strict=True)


@pytest.mark.parametrize("last_step", [LOADED, REPORTED])
def test_interrupted_run_publishes_nothing_and_retries_are_idempotent(
    spark, warehouse, last_step
):
    initial_release = publish_star(warehouse)
    delivery = make_delivery(spark, {}, {"customer_email": None})

    def interrupt(step):
        if step == last_step:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run(warehouse, delivery, CURRENT_RUN_TIME, on_step=interrupt)
    assert warehouse.latest() == initial_release

    release = run(warehouse, delivery, CURRENT_RUN_TIME)
    assert run(warehouse, delivery, CURRENT_RUN_TIME) == release
    row_counts = [
        release.read(t).count()
        for t in (CUSTOMERS, ORDERS, REPORT, CUSTOMER_REPORT.log)
    ]
    assert row_counts == [2, 1, 1, 1]


def test_rejects_backdated_run(spark, warehouse):
    run(warehouse, make_delivery(spark), CURRENT_RUN_TIME)
    with pytest.raises(ValueError, match="precedes the last run"):
        run(warehouse, make_delivery(spark, {}), OLD_LOAD_TIME)


def test_reusing_run_time_requires_same_delivery_and_settings(spark, warehouse):
    rows = [{"customer_name": "x", "customer_address": None}, {}]
    first = run(warehouse, make_delivery(spark, *rows), CURRENT_RUN_TIME)
    second = run(warehouse, make_delivery(spark, {}), NEXT_RUN_TIME)

    rerun = run(warehouse, make_delivery(spark, *reversed(rows)), CURRENT_RUN_TIME)

    assert rerun == first and rerun.repeated and not first.repeated
    assert rerun.load_dates == {"report": CURRENT_RUN_TIME.date()}
    swapped_delivery = make_delivery(
        spark, {"customer_name": None, "customer_address": "x"}, {}
    )
    with pytest.raises(Refused, match="another delivery"):
        run(warehouse, swapped_delivery, CURRENT_RUN_TIME)
    for settings in (
        {"reset": True},
        {"options": STRICT_OPTIONS},
        {"reports": [CRAFTSMAN_REPORT]},
    ):
        with pytest.raises(Refused, match="other settings"):
            run(warehouse, make_delivery(spark, {}), NEXT_RUN_TIME, **settings)
    assert (
        warehouse.latest().number == second.number == len(get_run_history(second)) == 2
    )


def test_strict_run_publishes_valid_data(spark, warehouse):
    release = run(
        warehouse,
        make_delivery(spark, {}, {}),
        CURRENT_RUN_TIME,
        reset=True,
        options=STRICT_OPTIONS,
    )
    assert values(release.read(REPORT), "customer_money", "platform_money") == [
        (100, 10)
    ]
    assert values(release.read(CUSTOMER_REPORT.log)) == [(1, CURRENT_RUN_TIME.date())]


def test_strict_run_rolls_back_load_on_rejected_report_row(spark, warehouse):
    with pytest.raises(RolledBack, match="1 in report"):
        run(
            warehouse,
            make_delivery(spark, {"product_type": None}),
            CURRENT_RUN_TIME,
            options=STRICT_OPTIONS,
        )
    assert warehouse.latest().number == 0


def test_stream_command_loads_available_files(warehouse, tmp_path):
    for status in ("done", "created"):
        write_landing_file(tmp_path, WIDE_SOURCE.orders, {"order_status": status})
    main(
        [
            "stream",
            warehouse.folder.location,
            "load",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert warehouse.latest().number == 2
    assert values(warehouse.latest().read(ORDERS), "order_status") == ["done"]


def test_cli_commands_end_to_end(spark, warehouse, odd_folder, capsys):
    def run_command(name, *args):
        return main([name, warehouse.folder.location, *args])

    run_args = [odd_folder, "--run-time", "2025-01-01T03:00"]
    assert run_command("adopt", odd_folder) == 0
    assert run_command("load", *run_args, "--strict") == 1
    assert warehouse.latest().number == 1

    assert (
        run_command(
            "run", *run_args, "--validate", "--reports", "customer", "craftsman"
        )
        == 0
    )
    assert "craftsman_report: load date 2025-01-01" in capsys.readouterr().out
    assert run_command("run", *run_args, "--sources", "ext") == 1
    release = warehouse.latest()
    validated_df = release.read(VALID_ORDERS).union(
        release.read(QUARANTINE).drop("reasons")
    )
    assert values(validated_df) == values(stage_sources(spark, odd_folder))
    assert release.read(CRAFTSMAN_REPORT.table).count() > 0

    run_command("reset")
    assert warehouse.latest().read(REPORT).count() == 0
    run_command("restore", str(release.number))
    capsys.readouterr()
    run_command("export", "report")
    exported_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert exported_df.count() == release.read(REPORT).count() > 0

    for command_line in ("name shop", "repair --orphans", "erase 2024-06-01"):
        assert run_command(*command_line.split()) == 0
    for name in ("refresh", "build", "check", "describe", "ledger"):
        assert run_command(name) == 0
    assert values(spark.table("shop.f_order")) == values(
        warehouse.latest().read(ORDERS)
    )
    assert run_command("unused", "--keep", "1") == 0
    output = capsys.readouterr().out
    assert all(
        text in output
        for text in ("missing_product", "decimal(10,1)", "/tables/report/")
    )
    assert REPORT.comment in output and '"run_time": "2025-01-01T03:00:00"' in output

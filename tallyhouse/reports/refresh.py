"""Reset, build and incrementally refresh a monthly report within a draft.

A refresh recomputes every month for owners with changed orders, using their full order history,
and leaves all other rows unchanged. As long as every warehouse change updates a load timestamp,
the result matches a full rebuild.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.model import ORDERS, TEXT
from tallyhouse.operators.changes import diff_snapshots
from tallyhouse.operators.constraints import check_primary_key
from tallyhouse.operators.id_sets import IdBitmap
from tallyhouse.operators.merge import INSERTED, KEPT, UPDATED
from tallyhouse.operators.numbering import fill_missing_ids
from tallyhouse.reports.definition import MonthlyReport
from tallyhouse.reports.delta import (
    collapse_old_timestamps,
    filter_changed_orders,
    touched_owners,
)
from tallyhouse.reports.load_dates import (
    INITIAL_LOAD_DATE,
    LoadDateAdvance,
    clear_log,
    get_last_load_date,
    log_load_date,
    compute_load_date_advance,
)
from tallyhouse.scratch import TableScratchDir, materialize
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse.releases import Draft, Release
from tallyhouse.warehouse.star import Star


def reset(draft: Draft, report: MonthlyReport) -> None:
    """Drop the report and its log, if they exist, and recreate them as empty tables."""
    for table in (report.table, report.rejected, report.touched):
        draft.create(table)
    clear_log(draft, report)


def populate_report(
    draft: Draft, report: MonthlyReport, star: Star, *, stamped: bool = False
) -> DataFrame:
    """Reset and populate the report without logging a load date, and return all computed rows.

    ``dimension_stamp`` is included only if ``stamped`` is set, as it needs an extra join on orders.
    """
    reset(draft, report)
    skewed_owners = star.busy_owners(report.owner)
    with TableScratchDir(draft.spark, "fill") as scratch:
        if stamped:
            validated_df = report.screened_apart(star, skewed_owners)
        else:
            checked_star = star.checked(report.details or {}, scratch.keep)
            validated_df = report.screened_apart(checked_star, skewed_owners).drop(
                "dimension_stamp"
            )
        new_df = with_new_ids(scratch.keep(validated_df), 0, report)
        return _write_report_and_rejects(
            draft, report, 0, new_df.withColumn("action", lit(INSERTED))
        )


def build(draft: Draft, report: MonthlyReport, star: Star, run_time: datetime) -> date:
    """Build the report from scratch, then log and return its first load date."""
    report_df = populate_report(draft, report, star, stamped=True)
    latest_date = report_df.agg(F.max("dimension_stamp").cast("date")).first()[0]
    log_load_date(draft, report, load_date := latest_date or run_time.date())
    return load_date


def refresh(
    draft: Draft,
    report: MonthlyReport,
    star: Star,
    run_time: datetime,
    *,
    count_fact_stamps: bool = False,
) -> LoadDateAdvance:
    """Recompute the owners affected since the last load date, and log the next load date.

    If ``count_fact_stamps`` is set, the logged date also considers the orders' load timestamps.
    """
    if not draft.has(report.table):
        reset(draft, report)
    since = get_last_load_date(draft, report)
    with TableScratchDir(draft.spark, "joined") as scratch:
        scoped_star = collapse_old_timestamps(report.scope(star), since)
        if report.details and since == INITIAL_LOAD_DATE:
            # Every order is new, so reuse one join to both find the owners and recompute them.
            star = changed_star = scoped_star.attach(report.details, scratch.keep)
        else:
            changed_star = filter_changed_orders(scoped_star, since, scratch.keep)
        affected_owners = draft.write(
            report.touched, touched_owners(changed_star, report.owner, since)
        )
        advance = compute_load_date_advance(affected_owners, since, run_time)
        load_date = (
            advance.load_date_with_fact if count_fact_stamps else advance.load_date
        )
        jobs = [lambda: log_load_date(draft, report, load_date)]
        if advance.touched_owners:
            jobs.append(lambda: recompute_owners(draft, report, star, affected_owners))
        run_concurrently(draft.spark, *jobs)
    return advance


def recompute_owners(
    draft: Draft, report: MonthlyReport, star: Star, owners: DataFrame
) -> None:
    """Replace the given owners' report rows with rows recomputed from their full order history.

    Other owners' orders, dimension attributes and report rows are filtered out before any shuffle.
    """
    with TableScratchDir(draft.spark, "owners") as scratch:
        owner_ids, checked_star, skewed_owners = run_concurrently(
            draft.spark,
            lambda: IdBitmap.of(owners, report.owner, scratch.keep),
            lambda: star.checked(report.details or {}, scratch.keep),
            lambda: star.busy_owners(report.owner),
        )
        replace_rows(
            draft,
            report,
            report.screened_apart(checked_star.owned_by(owner_ids), skewed_owners),
            owner_ids,
        )


def replace_rows(
    draft: Draft,
    report: MonthlyReport,
    validated_df: DataFrame,
    owner_ids: IdBitmap | None = None,
) -> None:
    """Replace the rows of the given owners (all owners by default) with ``validated_df``.

    Months already in the report keep their ids; only new months are assigned one.
    """
    stored_df = draft.read(report.table)
    previous_df = stored_df.unionByName(
        draft.read(report.rejected), allowMissingColumns=True
    )
    joined_df = with_stored_ids(
        validated_df, owner_ids.members(stored_df) if owner_ids else stored_df, report
    )
    with TableScratchDir(draft.spark, "refresh") as scratch:
        upserts_df, last_id = run_concurrently(
            draft.spark,
            lambda: scratch.keep(joined_df.select(previous_df.columns)),
            lambda: draft.highest(report.table, "id")["id"],
        )
        dfs_by_action = {
            UPDATED: upserts_df.where(isnotnull("id")),
            INSERTED: with_new_ids(upserts_df.where(isnull("id")), last_id, report),
        }
        if owner_ids is not None:
            dfs_by_action[KEPT] = owner_ids.others(previous_df)
        labelled_dfs = (
            df.withColumn("action", lit(action)) for action, df in dfs_by_action.items()
        )
        _write_report_and_rejects(draft, report, last_id, *labelled_dfs)


def with_stored_ids(
    validated_df: DataFrame, stored_df: DataFrame, report: MonthlyReport
) -> DataFrame:
    """Add each row's ``id`` from the stored report, or null if its owner and month have no match.

    The ids are collected into one small array per owner, which avoids reshuffling wide rows that
    are already partitioned by owner.
    """
    months = collect_list(struct("report_period", "id")).alias("months")
    joined_df = validated_df.join(
        stored_df.groupBy(report.owner).agg(months), report.owner, "left"
    )
    matches = F.filter(
        "months", lambda month: month["report_period"] == col("report_period")
    )
    return joined_df.withColumn("id", explode_outer(matches["id"])).drop("months")


def with_new_ids(df: DataFrame, last_id: int, report: MonthlyReport) -> DataFrame:
    """Assign each row an ``id`` above ``last_id``. ``df`` is read twice, so materialize it first.

    Id assignment repartitions its input, so it runs on the keys only. Each owner's wide rows stay
    co-located, so their repeated attributes compress well in both shuffles and files.
    """
    owner_column = report.owner
    keys_df = df.select(*report.key, lit(None).cast("bigint").alias("id"))
    ids_df = fill_missing_ids(keys_df, "id", last_id, report.key).repartition(
        owner_column
    )
    ids = sort_array(collect_list(struct("report_period", "id")))["id"].alias("ids")
    row_number = F.row_number().over(
        Window.partitionBy(owner_column).orderBy("report_period")
    )
    joined_df = df.withColumn("place", row_number).join(
        ids_df.groupBy(owner_column).agg(ids), owner_column
    )
    return joined_df.withColumn("id", element_at("ids", col("place"))).drop(
        "ids", "place"
    )


def _write_report_and_rejects(
    draft: Draft, report: MonthlyReport, last_id: int, *dfs: DataFrame
) -> DataFrame:
    """Write valid rows to the report and invalid rows to the rejected table in a single pass.

    Ids up to ``last_id`` were already checked when they were assigned.
    """
    written_df = draft.write_split(
        report.table, report.rejected, *dfs, faults="violations"
    )
    check_primary_key(draft.read(report.table).where(col("id") > last_id), report.table)
    return written_df


def rows_with_actions(release: Release, report: MonthlyReport) -> DataFrame:
    """Return the report with each row's ``action`` in this release: inserted, updated or kept."""
    report_df = release.read_audited(
        report.table, report.table.schema.add("action", TEXT)
    )
    return report_df.fillna({"action": KEPT})


def get_changed_rows(release: Release, report: MonthlyReport) -> DataFrame:
    """Return the rows that differ from the previous release, for consumers replicating the report.

    ``change`` is ``new_month``, ``updated``, ``removed``, or ``new_customer`` (``new_craftsman``)
    for an owner with no previous rows. After a refresh, only affected owners' rows are compared.
    """
    owner_column = report.owner
    previous = release.warehouse.release(release.number - 1)
    after_df = release.read(report.table)
    before_df = (
        previous.read(report.table)
        if previous.has(report.table)
        else after_df.where("false")
    )
    affected_owners = None
    if release.own_parts(report.touched):
        affected_owners = materialize(
            release.read(report.touched).select(owner_column).distinct(), "owners"
        )
    existing_owners = before_df.select(
        owner_column, lit(True).alias("known")
    ).distinct()
    insert_type = when(col("known"), "new_month").otherwise(
        f"new_{owner_column.removesuffix('_id')}"
    )
    change_type = when(col("change") == "added", insert_type).otherwise(col("change"))
    return (
        diff_snapshots(before_df, after_df.drop("id"), report.key, affected_owners)
        .join(existing_owners, owner_column, "left")
        .select(
            *report.table.columns[1:], change_type.alias("change"), "changed_columns"
        )
    )

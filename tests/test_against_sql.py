"""Compare every job that has a reference SQL query against it on sample, edge-case and empty data."""

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.analytics import buyers, fulfilment, popularity, prices, revenue
from tallyhouse.analytics import sql as analytics_sql
from tallyhouse.model import CRAFTSMEN, CUSTOMERS, DIMENSIONS, STAR_TABLES
from tallyhouse.plans import load_trials, provenance, report_trials, run_trials
from tallyhouse.plans import sql as plans_sql
from tallyhouse.quality import (
    coverage,
    deliveries,
    identity,
    integrity,
    merge_keys,
    reconciliation,
    validation,
)
from tallyhouse.quality import sql as quality_sql
from tallyhouse.reports import previews
from tallyhouse.reports import sql as reports_sql
from tallyhouse.session import map_concurrently
from tallyhouse.sources import sql as sources_sql
from tallyhouse.sources.delivery import stage_sources
from tallyhouse.sources.parquet import read_table
from tests.support import (
    assert_ids_preserved_and_incremented,
    assert_matches_sql,
    assert_unique,
    values,
)

EXACT_MATCH_CASES = {
    run_trials.delivery_run_ledger: plans_sql.RUN_HISTORY_RESULTS,
    report_trials.orphan_order_repair: plans_sql.REPAIRED_ORPHANS,
    report_trials.inactive_customer_erasure: plans_sql.ERASED_CUSTOMERS,
    stage_sources: sources_sql.STAGED_ROWS,
    run_trials.full_run_strict: plans_sql.STRICT_OUTCOME,
    run_trials.run_restart_after_stop: plans_sql.RESTART_METRICS,
    load_trials.warehouse_load_replay: plans_sql.REPLAY_SUMMARY,
    load_trials.external_source_onboarding: plans_sql.ONBOARDING_SUMMARY,
    load_trials.load_changed_only: plans_sql.OVERWRITTEN_VALUES,
    load_trials.order_status_transitions: plans_sql.STATUS_TRANSITIONS,
    load_trials.resolve_order_keys: plans_sql.RESOLVED_ORDERS,
    load_trials.assign_product_ids: plans_sql.NEW_PRODUCT_IDS,
    load_trials.dimension_twin_repair: plans_sql.REPOINTED_ORDERS,
    load_trials.unmatchable_row_cleanup: plans_sql.UNMATCHABLE_ROWS,
    provenance.customer_address_history: plans_sql.ADDRESS_HISTORY_ROWS,
    provenance.source_id_crosswalk: plans_sql.ID_CROSSWALK,
    report_trials.craftsman_report_refresh: plans_sql.REFRESHED_CRAFTSMAN_REPORT,
    report_trials.report_changed_rows: plans_sql.CHANGED_REPORT_ROWS,
    report_trials.load_date_advance: plans_sql.NEXT_LOAD_DATE,
    report_trials.report_refresh_series: plans_sql.REFRESH_SERIES,
    report_trials.order_star_export: plans_sql.FLAT_ORDERS,
    report_trials.customer_report_export: plans_sql.EXPORT_TOTALS,
    previews.order_delta: reports_sql.ORDER_DELTA,
    previews.customers_to_refresh: reports_sql.REFRESH_WORKLOAD,
    previews.top_category_by_month: reports_sql.FAVOURITE_CATEGORIES,
    previews.top_craftsman_by_customer: reports_sql.FAVOURITE_CRAFTSMEN,
    previews.customer_report_one_row: reports_sql.STRONGEST_MONTHS,
    previews.report_constraint_violations: reports_sql.CONSTRAINT_VIOLATIONS,
    validation.source_validation: quality_sql.QUARANTINED_ROWS,
    deliveries.source_unmatched_orders: quality_sql.UNMATCHED_ORDERS,
    deliveries.source_overlap: quality_sql.SOURCE_OVERLAP,
    deliveries.source_column_profile: quality_sql.COLUMN_PROFILE,
    merge_keys.dimension_key_conflicts: quality_sql.ATTRIBUTE_CONFLICTS,
    merge_keys.order_key_collisions: quality_sql.ORDER_COLLISIONS,
    integrity.warehouse_integrity_check: quality_sql.INTEGRITY_CHECKS,
    reconciliation.source_warehouse_reconciliation: quality_sql.RECONCILIATION,
    reconciliation.open_orders_missing_from_sources: quality_sql.STALE_OPEN_ORDERS,
    coverage.report_order_coverage: quality_sql.REPORT_COVERAGE,
    identity.customer_identity_groups: quality_sql.IDENTITY_GROUPS,
    identity.customer_report_by_person: quality_sql.REPORT_BY_PERSON,
    identity.customer_near_duplicates: quality_sql.NEAR_DUPLICATES,
    revenue.category_revenue_totals: analytics_sql.REVENUE_TOTALS,
    revenue.top_customers_by_month: analytics_sql.TOP_CUSTOMERS,
    fulfilment.completion_days_by_category: analytics_sql.COMPLETION_QUANTILES,
    fulfilment.open_order_backlog: analytics_sql.BACKLOG,
    fulfilment.overdue_open_orders: analytics_sql.OVERDUE_ORDERS,
    buyers.customer_cohort_retention: analytics_sql.COHORT_RETENTION,
    prices.product_price_versions: analytics_sql.PRICE_VERSIONS,
    popularity.craftsman_network_rank: analytics_sql.NETWORK_RANK,
}

MERGE_CASES = {
    load_trials.warehouse_load: plans_sql.LOADED_ORDERS,
    load_trials.merge_craftsmen: plans_sql.MERGED_CRAFTSMEN,
    load_trials.merge_products: plans_sql.MERGED_PRODUCTS,
    load_trials.merge_customers: plans_sql.MERGED_CUSTOMERS,
    load_trials.merge_orders: plans_sql.MERGED_ORDERS,
}

REPORT_CASES = {
    report_trials.customer_report_build: reports_sql.CURRENT_REPORT,
    report_trials.customer_report_refresh: plans_sql.REFRESHED_REPORT,
    run_trials.full_run: plans_sql.REPORT_AFTER_FULL_RUN,
    run_trials.nightly_load_and_refresh: plans_sql.REPORT_AFTER_NIGHTLY_RUN,
}


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture
def in_every_folder(spark, sample_folder, odd_folder, empty_folder):
    """Run a check on all three folders concurrently; a serial run would leave most cores idle."""

    def run(check):
        def check_with_context(folder):
            try:
                check(folder)
            except Exception as exc:
                exc.add_note(f"on the tables in {folder}")
                raise

        map_concurrently(
            spark, check_with_context, [sample_folder, odd_folder, empty_folder]
        )

    return run


@parametrize_jobs(EXACT_MATCH_CASES)
def test_result_matches_reference_sql(spark, job, in_every_folder):
    in_every_folder(
        lambda folder: assert_matches_sql(
            job(spark, folder), EXACT_MATCH_CASES[job], folder
        )
    )


@parametrize_jobs(MERGE_CASES)
def test_merge_matches_reference_sql_and_increments_ids(spark, job, in_every_folder):
    def check(folder):
        result_df = job(spark, folder)
        id_column = result_df.columns[0]
        assert_matches_sql(result_df, MERGE_CASES[job], folder, [id_column])
        assert_ids_preserved_and_incremented(result_df, id_column)

    in_every_folder(check)


@parametrize_jobs(REPORT_CASES)
def test_report_matches_reference_sql_ignoring_new_ids(spark, job, in_every_folder):
    def check(folder):
        result_df = job(spark, folder)
        assert_unique(result_df, "id")
        for column, dimension in (
            ("customer_id", CUSTOMERS),
            ("top_craftsman_id", CRAFTSMEN),
        ):
            stored_ids = values(
                read_table(spark, folder, dimension), dimension.id_column
            )
            is_stored = col(column) <= max(stored_ids, default=0)
            result_df = result_df.withColumn(column, when(is_stored, col(column)))
        assert_matches_sql(result_df, REPORT_CASES[job], folder, ["id"])

    in_every_folder(check)


def test_initial_load_matches_reference_sql_with_one_id_per_key(spark, in_every_folder):
    def check(folder):
        result_df = load_trials.warehouse_first_load(spark, folder)
        id_columns = [table.id_column for table in STAR_TABLES]
        assert_matches_sql(result_df, plans_sql.FIRST_LOAD, folder, id_columns)
        assert_unique(result_df, "order_id")
        for dimension in DIMENSIONS:
            id_mappings = set(values(result_df, dimension.id_column, *dimension.key))
            assert len({mapping[0] for mapping in id_mappings}) == len(id_mappings)
            assert len({mapping[1:] for mapping in id_mappings}) == len(id_mappings)

    in_every_folder(check)


def test_catalog_tables_match_reference_sql_from_another_session(
    spark, in_every_folder
):
    def check(folder):
        result_df = run_trials.warehouse_catalog_tables(spark, folder)
        assert_matches_sql(
            result_df, plans_sql.CATALOG_METRICS, folder, ["table_comment"]
        )
        assert all(values(result_df, "table_comment"))

    in_every_folder(check)

"""Tests for atomic multi-table publishing, exports and scratch directories."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.model import BIGINT, TEXT, Table, column
from tallyhouse.operators.constraints import (
    ConstraintViolationError,
    SchemaMismatchError,
    check_primary_key,
)
from tallyhouse.plans.exports import (
    ORDER_EXPORT,
    REPORT_EXPORT,
    export_location,
    export_orders,
    export_report,
)
from tallyhouse.plans.reporting import build_report
from tallyhouse.scratch import ScratchDir, new_scratch_location
from tallyhouse.warehouse import releases
from tallyhouse.warehouse.catalog import (
    register_catalog_tables,
    publish_table,
    register_views,
    restore,
    create_trial_warehouse,
    find_unused_folders,
)
from tallyhouse.warehouse.releases import ConcurrentReleaseError, Warehouse
from tests.support import CURRENT_RUN_TIME, get_final_plan, make_df, values

_FIELDS = (column("id", BIGINT, "The key", required=True), column("note", TEXT))
LEFT, RIGHT = (
    Table(name, _FIELDS, "Notes", "id") for name in ("left_notes", "right_notes")
)


def make_notes_df(spark, *ids):
    return make_df(spark, LEFT, *({"id": note_id} for note_id in ids)).coalesce(1)


def to_local_path(uri):
    return Path(urlparse(uri).path)


def test_publish_is_atomic_and_earlier_releases_stay_readable(spark, warehouse):
    publish_table(warehouse, LEFT, make_notes_df(spark, 1))
    draft = warehouse.begin()
    draft.write(LEFT, make_notes_df(spark, 2))
    draft.write(RIGHT, draft.read(LEFT))
    assert values(warehouse.latest().read(LEFT), "id") == [1]
    with pytest.raises(LookupError):
        warehouse.latest().read(RIGHT)

    register_views(draft.publish())

    assert values(spark.sql("FROM left_notes JOIN right_notes USING (id)"), "id") == [2]
    assert values(warehouse.release(1).read(LEFT), "id") == [1]


def test_concurrent_publish_rejects_stale_draft(spark, warehouse):
    stale_draft = warehouse.begin()
    stale_draft.write(LEFT, make_notes_df(spark, 2))
    publish_table(warehouse, LEFT, make_notes_df(spark, 1))
    with pytest.raises(ConcurrentReleaseError):
        stale_draft.publish()
    assert values(warehouse.latest().read(LEFT), "id") == [1]


def test_latest_release_is_resolved_after_each_publish(warehouse):
    for release_number in range(20):
        assert warehouse.latest().number == release_number
        warehouse.begin().publish()


def test_schema_not_null_and_primary_key_constraints_are_enforced(spark, warehouse):
    with pytest.raises(SchemaMismatchError, match="id is int, not bigint"):
        publish_table(warehouse, LEFT, spark.sql("SELECT 1 AS id, '' AS note"))
    with pytest.raises(Exception, match="left_notes.id must not be null"):
        publish_table(warehouse, LEFT, make_notes_df(spark, 1, None))
    with pytest.raises(ConstraintViolationError, match="is 7 in 2 row"):
        check_primary_key(make_notes_df(spark, 7, 8, 7), LEFT)
    assert warehouse.latest().number == 0


def test_column_comments_are_stored_in_parquet_metadata(spark, warehouse):
    publish_table(warehouse, LEFT, spark.sql("SELECT 1L AS id, '' AS note"))
    (part,) = warehouse.latest().stored(LEFT).parts
    assert spark.read.parquet(part.path).schema["id"].metadata["comment"] == "The key"


def test_appends_are_compacted_at_threshold_and_never_recompacted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_LOOSE_FOLDERS", 3)
    draft = warehouse.begin()
    draft.write(LEFT, make_notes_df(spark, 0))
    compacted_parts = set(draft.stored(LEFT).parts)
    for note_id in range(1, 11):
        assert values(draft.append(LEFT, make_notes_df(spark, note_id)), "id") == [
            note_id
        ]
        parts = set(draft.stored(LEFT).parts)
        assert compacted_parts <= parts and sum(part.loose for part in parts) <= 3
        compacted_parts = {part for part in parts if not part.loose}
    assert len(compacted_parts) == 4
    assert values(draft.publish().read(LEFT), "id") == list(range(11))


def test_part_lookup_by_key_handles_special_characters_in_path(spark, tmp_path):
    draft = Warehouse(spark, str(tmp_path / "50% é #1")).begin()
    for note_id in range(3):
        draft.append(LEFT, make_notes_df(spark, note_id))
    matching_parts = draft.parts_holding(LEFT, make_notes_df(spark, 1, 9).select("id"))
    assert matching_parts == [draft.stored(LEFT).parts[1]]


def test_catalog_tables_and_comments_track_releases_across_sessions(spark, warehouse):
    reader = spark.newSession()
    publish_table(warehouse, LEFT, make_notes_df(spark, 1))
    register_catalog_tables(warehouse, "notebook", LEFT, RIGHT)
    draft = warehouse.begin()
    draft.append(LEFT, make_notes_df(spark, 2))
    draft.create(RIGHT)
    assert values(reader.table("notebook.left_notes"), "id") == [1]

    draft.publish()

    assert values(reader.table("notebook.left_notes"), "id") == [1, 2]
    assert reader.table("notebook.right_notes").dtypes == [
        ("id", "bigint"),
        ("note", "string"),
    ]
    assert reader.catalog.getTable("notebook.left_notes").description == "Notes"
    assert reader.catalog.listColumns("notebook.left_notes")[0].description == "The key"
    restore(warehouse, 1)
    assert values(reader.table("notebook.left_notes"), "id") == [1]


def test_unused_folders_exclude_retained_restored_and_uncommitted_data(
    spark, warehouse
):
    for note_id in (1, 2, 3):
        publish_table(warehouse, LEFT, make_notes_df(spark, note_id))
    restore(warehouse, 1)
    warehouse.begin().write(LEFT, make_notes_df(spark, 5))
    expired_path = warehouse.release(2).stored(LEFT).parts[0].path
    assert find_unused_folders(warehouse, keep_releases=2) == [expired_path]
    assert values(warehouse.latest().read(LEFT), "id") == [1]


def test_export_replaces_previous_export_and_supports_partition_pruning(
    spark, odd_folder
):
    warehouse = create_trial_warehouse(spark, odd_folder)
    first, second = (export_orders(warehouse).read(ORDER_EXPORT) for _ in range(2))
    assert values(first) == values(second)
    plan = get_final_plan(second.where("report_period = '2024-12'"))
    assert "PartitionFilters: [isnotnull(report_period" in plan


def test_exported_report_partitions_are_sorted_by_customer_id(
    spark, sample_folder, configure
):
    warehouse = create_trial_warehouse(spark, sample_folder)
    build_report(warehouse, CURRENT_RUN_TIME)
    configure(
        {
            "spark.sql.shuffle.partitions": "60",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    export_dir = to_local_path(export_location(export_report(warehouse), REPORT_EXPORT))
    partitions = [
        sorted(path.glob("*.parquet")) for path in export_dir.glob("report_period=*")
    ]
    assert any(len(files) > 1 for files in partitions)
    for files in partitions:
        ids = [
            n
            for file in files
            for n in pq.ParquetFile(file).read()["customer_id"].to_pylist()
        ]
        assert ids == sorted(ids)


def test_scratch_dir_is_under_checkpoint_dir_and_cleans_up_only_itself(spark):
    with ScratchDir(spark, "outer") as outer:
        materialized_df = outer.keep(spark.range(3))
        with ScratchDir(spark, "inner") as inner:
            inner.keep(materialized_df)
        assert not to_local_path(inner.location).exists()
        assert to_local_path(outer.location).parent == to_local_path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_location(SimpleNamespace(conf={}, sparkContext=context), "anything")

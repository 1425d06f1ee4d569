"""Tests for idempotency, crash safety and history preservation in jobs that write the star schema."""

from datetime import datetime, timedelta
from functools import partial
from itertools import permutations
from pathlib import Path

import pytest

from cartwheel.functions.times import utc_now
from cartwheel.plans import (
    landing,
    maintenance,
    repairs,
    retention,
    star_load,
    summaries,
)
from cartwheel.plans.drops import apply_drops
from cartwheel.quality import star_checks
from cartwheel.schemas import (
    EVENT,
    EVENT_SCHEMA,
    FACT_TABLE,
    LANDED_SCHEMA,
    STAR_TABLES,
    USER,
)
from cartwheel.sources.files import FileSystem
from cartwheel.sources.tables import (
    landed_events,
    read_stored_star,
    create_working_copy,
)
from cartwheel.star import LOOK_BACK, Star
from tests.support.fixtures import collect_multiset, ids

SUNDAY = datetime(2024, 1, 7, 10)
VIEW_EVENT = (SUNDAY, "view", 1, 1487580009286598681, "acme", 2.5, 7, "token")


def sizes(warehouse):
    return [warehouse.table(table).count() for table in STAR_TABLES]


def load(warehouse, load_fn, *events):
    with warehouse.change("load") as change:
        load_fn(change, warehouse.spark.createDataFrame(events, EVENT_SCHEMA))


def test_bootstrap_overwrites_star_and_populates_calendar_columns(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir)
    load(
        warehouse,
        star_load.bootstrap,
        VIEW_EVENT,
        (SUNDAY + timedelta(days=6), *VIEW_EVENT[1:]),
        (None,) * 8,
    )
    assert sizes(warehouse) == [3, 2, 2, 2, 2, 2]
    calendar_df = warehouse.table("dim_event").select(
        "year", "month", "day", "day_of_week"
    )
    assert set(collect_multiset(calendar_df)) == {
        (2024, 1, 7, 0),
        (2024, 1, 13, 6),
        (None,) * 4,
    }
    assert ids(warehouse.table("dim_brand"), "brand") == ["acme", "other"]


def test_refresh_deduplicates_across_loads_but_not_within_a_load(warehouse):
    null_session_event = (*VIEW_EVENT[:7], None)
    for _ in range(2):
        load(warehouse, star_load.refresh, VIEW_EVENT, VIEW_EVENT, null_session_event)
    assert sizes(warehouse) == [1, 1, 1, 1, 3, 2]


def test_null_safe_refresh_is_idempotent_and_cleans_up_staging(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir)
    row_counts_per_run = []
    for _ in range(2):
        with warehouse.change("refresh") as change:
            star_load.refresh(change, landed_events(spark, odd_dir), null_safe=True)
        row_counts_per_run.append(sizes(warehouse))
    assert row_counts_per_run[0] == row_counts_per_run[1]
    referenced_file_count = sum(
        warehouse.root in uri
        for table in STAR_TABLES
        for uri in warehouse.table(table).inputFiles()
    )
    assert (
        len(list(Path(warehouse.files.absolute(warehouse.root)).rglob("*.parquet")))
        == referenced_file_count
    )


def test_restore_drops_clones_and_does_not_reuse_surrogate_keys(warehouse):
    load(warehouse, star_load.refresh, VIEW_EVENT)
    restore_point = warehouse.latest().committed_at
    load(warehouse, star_load.refresh, (*VIEW_EVENT[:7], "undone"))
    retained_sk, rolled_back_sk = ids(warehouse.table("dim_user"), "user_sk")

    maintenance.restore(warehouse, restore_point)
    assert sorted(
        name.partition("_backup_")[0] for name in warehouse.latest().schemas
    ) == sorted(STAR_TABLES * 2)
    assert sizes(warehouse) == [1] * 6
    load(warehouse, star_load.refresh, (*VIEW_EVENT[:7], "later"))
    first_sk, second_sk = ids(warehouse.table("dim_user"), "user_sk")
    assert first_sk == retained_sk
    assert second_sk > rolled_back_sk


def test_time_travel_uses_commit_time_not_load_start_time(warehouse):
    load(warehouse, star_load.refresh, VIEW_EVENT)
    with warehouse.change("slow load") as change:
        star_load.refresh(
            change,
            warehouse.spark.createDataFrame([(*VIEW_EVENT[:7], "slow")], EVENT_SCHEMA),
        )
        before_commit = utc_now()
    star = Star.of(warehouse)
    assert [
        star.as_of(timestamp).facts.count() for timestamp in (before_commit, utc_now())
    ] == [1, 2]
    maintenance.restore(warehouse, before_commit)
    assert sizes(warehouse) == [1] * 6


def test_restore_can_be_undone_until_next_load(spark, warehouse):
    landed_df = spark.createDataFrame(
        [(*VIEW_EVENT[:5], None, *VIEW_EVENT[6:], 1)], LANDED_SCHEMA
    )
    apply_drops(warehouse, landed_df, "refresh", star_load.refresh)
    with pytest.raises(maintenance.WouldEmpty):
        maintenance.restore(warehouse, SUNDAY, allow_empty=False)
    maintenance.restore(warehouse, SUNDAY)
    assert sizes(warehouse) == [0] * 6
    maintenance.undo_restore(warehouse)
    apply_drops(warehouse, landed_df, "refresh", star_load.refresh)
    assert sizes(warehouse) == [1] * 6

    maintenance.restore(warehouse, SUNDAY)
    load(warehouse, star_load.refresh, VIEW_EVENT)
    with pytest.raises(maintenance.NothingToUndo):
        maintenance.undo_restore(warehouse)


def test_rolled_back_drops_can_be_reloaded(spark, warehouse):
    landed_df = spark.createDataFrame(
        [(*VIEW_EVENT[:7], f"token {drop_no}", drop_no) for drop_no in (1, 2)],
        LANDED_SCHEMA,
    )
    apply_drops(warehouse, landed_df, "refresh", star_load.refresh)
    maintenance.restore(warehouse, ids(warehouse.history(), "committed_at")[0])
    apply_drops(warehouse, landed_df, "refresh", star_load.refresh)
    assert warehouse.table(FACT_TABLE).count() == 2
    assert ids(warehouse.history().filter("job = 'refresh'"), "drop_no") == [1, 2, 2]


def test_repair_keys_deduplicates_and_is_idempotent(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir)
    assert not repairs.repair_keys(warehouse).filter("repointed").isEmpty()
    assert set(ids(star_checks.duplicate_keys(Star.of(warehouse)), "dimension")) == {
        "product",
        "category",
    }
    repaired_row_counts = sizes(warehouse)
    assert repairs.repair_keys(warehouse).filter("repointed").isEmpty()
    assert sizes(warehouse) == repaired_row_counts


def test_adopt_orphans_restores_referential_integrity(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir)
    assert not repairs.adopt_orphans(warehouse).isEmpty()
    star = Star.of(warehouse)
    assert star.events().count() == star.facts.count()
    assert repairs.adopt_orphans(warehouse).isEmpty()


REPAIRS = [repairs.adopt_orphans, repairs.repair_keys, repairs.remove_reinserted]


@pytest.mark.parametrize("order", list(permutations(REPAIRS)))
def test_orphan_ids_stay_distinct_regardless_of_repair_order(spark, odd_dir, order):
    warehouse = create_working_copy(spark, odd_dir)
    orphans = star_checks.orphan_keys(Star.of(warehouse)).collect()
    for repair in order:
        repair(warehouse)
    for dimension in (EVENT, USER):
        orphan_ids = {
            row.missing_id for row in orphans if row.column_name == dimension.id_column
        }
        assert orphan_ids
        for table in (FACT_TABLE, dimension.table):
            assert orphan_ids <= set(ids(warehouse.table(table), dimension.id_column))


def test_null_safe_refresh_does_not_match_placeholder_rows(spark, warehouse):
    load(warehouse, star_load.refresh, VIEW_EVENT)
    with warehouse.change("lose the user") as change:
        change.clear(USER.table)
    repairs.adopt_orphans(warehouse)
    load(
        warehouse,
        partial(star_load.refresh, null_safe=True),
        (*VIEW_EVENT[:6], None, None),
    )
    assert len(set(ids(warehouse.table(FACT_TABLE), "user_sk"))) == 2


def test_archiving_preserves_referential_integrity_and_does_not_reuse_surrogate_keys(
    spark, odd_dir
):
    warehouse = create_working_copy(spark, odd_dir)
    stored_star = read_stored_star(spark, odd_dir)
    cutoff = datetime(2024, 3, 10)
    for offset in (timedelta(days=60), timedelta(0)):
        retention.archive_facts(warehouse, cutoff - offset)
    archived_snapshot = warehouse.latest()
    retention.archive_facts(warehouse, cutoff)
    assert warehouse.latest() == archived_snapshot

    archive = Star(
        lambda name: warehouse.table(
            name if name == "dim_brand" else retention.archive_name(name)
        )
    )
    assert collect_multiset(archive.events()) + collect_multiset(
        Star.of(warehouse).events()
    ) == collect_multiset(stored_star.events())
    assert max(ids(archive.events(), "event_time")) < cutoff
    load(warehouse, star_load.refresh, VIEW_EVENT)
    assert max(ids(warehouse.table(EVENT.table), "event_id")) > max(
        ids(stored_star.facts, "event_id")
    )


def test_erase_inactive_removes_users_from_all_tables_and_versions_but_keeps_facts(
    spark, warehouse
):
    def make_visit(user_id, days_ago):
        return (
            SUNDAY - timedelta(days=days_ago),
            *VIEW_EVENT[1:6],
            user_id,
            f"token {user_id} {days_ago}",
        )

    visits = [
        make_visit(1, 0),
        make_visit(1, 300),
        make_visit(2, 90),
        make_visit(3, 91),
        make_visit(4, 95),
        make_visit(5, 300),
    ]
    load(warehouse, star_load.refresh, *visits)
    first_commit_time = warehouse.latest().committed_at
    maintenance.restore(warehouse, first_commit_time)
    retention.archive_facts(warehouse, SUNDAY - timedelta(days=200))
    expected_facts = collect_multiset(warehouse.table(FACT_TABLE))

    stale_folders = retention.erase_inactive(
        warehouse, spark.createDataFrame([], EVENT_SCHEMA)
    )
    repairs.repair_keys(warehouse)
    snapshot = warehouse.latest()
    user_dfs = [
        warehouse.table(name)
        for name in snapshot.schemas
        if name.startswith(USER.table)
    ]
    historical_users_df = Star.of(warehouse).as_of(first_commit_time).members(USER)
    remaining_user_ids = {
        row.user_id for df in (*user_dfs, historical_users_df) for row in df.collect()
    }
    assert (len(user_dfs), remaining_user_ids) == (3, {1, 2, None})
    assert collect_multiset(warehouse.table(FACT_TABLE)) == expected_facts
    assert (
        set()
        < set(stale_folders)
        <= set(maintenance.list_unreferenced_folders(warehouse))
    )


def test_remove_reinserted_leaves_only_within_load_duplicates(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir)
    repairs.remove_reinserted(warehouse)
    assert set(ids(star_checks.repeated_facts(Star.of(warehouse)), "cause")) == {
        "within_load"
    }
    repaired_snapshot = warehouse.latest()
    repairs.remove_reinserted(warehouse)
    assert warehouse.latest() == repaired_snapshot


def test_full_compaction_leaves_one_folder_per_table(warehouse):
    for session_id in ("first", "second"):
        load(warehouse, star_load.refresh, (*VIEW_EVENT[:7], session_id))
    events = collect_multiset(Star.of(warehouse).events())
    maintenance.compact(warehouse, STAR_TABLES, keep=timedelta(0))
    assert [len(warehouse.latest().folders_of(table)) for table in STAR_TABLES] == [
        1
    ] * 6
    assert collect_multiset(Star.of(warehouse).events()) == events


def test_restore_into_compacted_history_raises(spark, odd_dir):
    warehouse = create_working_copy(spark, odd_dir)
    cutoff = Star.of(warehouse).last_loaded_at() - maintenance.HISTORY_RETENTION
    maintenance.compact(warehouse)
    compacted_snapshot = warehouse.latest()
    with pytest.raises(maintenance.HistoryFolded):
        maintenance.restore(warehouse, cutoff - timedelta(seconds=1))
    assert warehouse.latest() == compacted_snapshot

    maintenance.restore(warehouse, cutoff)
    assert (
        warehouse.table(FACT_TABLE).count()
        == read_stored_star(spark, odd_dir).as_of(cutoff).facts.count()
    )


def test_compaction_keeps_recent_versions_and_their_files(spark, warehouse, odd_dir):
    stored_star = read_stored_star(spark, odd_dir)
    cutoff = stored_star.last_loaded_at([FACT_TABLE]) - maintenance.HISTORY_RETENTION
    with warehouse.change("import") as change:
        maintenance.write_by_load(change, FACT_TABLE, stored_star.facts)
    folders_before = warehouse.latest().folders_of(FACT_TABLE)
    maintenance.compact(warehouse)

    folders_after = warehouse.latest().folders_of(FACT_TABLE)
    assert (len(folders_before), folders_after[:-1]) == (7, folders_before[3:])
    for timestamp in (cutoff, cutoff + timedelta(minutes=1), datetime.max):
        expected_df, actual_df = (
            star.as_of(timestamp).facts.drop("loaded_at")
            for star in (stored_star, Star.of(warehouse))
        )
        assert collect_multiset(expected_df) == collect_multiset(actual_df)


@pytest.mark.parametrize(
    "job",
    [maintenance.compact, landing.backfill_brands, star_load.refresh_from_landing],
)
def test_crash_before_commit_loses_no_data(spark, odd_dir, monkeypatch, job):
    warehouse = create_working_copy(spark, odd_dir)
    with warehouse.change("land") as change:
        change.append(landing.LANDING, landed_events(spark, odd_dir))
    rows_before = [
        collect_multiset(warehouse.table(name))
        for name in (landing.LANDING, FACT_TABLE)
    ]

    def simulate_crash(*_):
        raise SystemExit

    monkeypatch.setattr(FileSystem, "publish_text", simulate_crash)
    with pytest.raises(SystemExit):
        job(warehouse)
    assert [
        collect_multiset(warehouse.table(name))
        for name in (landing.LANDING, FACT_TABLE)
    ] == rows_before


def test_export_flat_overwrites_previous_export(spark, warehouse, odd_dir):
    star = read_stored_star(spark, odd_dir)
    for _ in range(2):
        maintenance.export_flat(warehouse, star)
    exported_df = warehouse.table(maintenance.FLAT_STAR)
    assert exported_df.count() == star.facts.count()
    assert any("/year=2024/month=3/" in uri for uri in exported_df.inputFiles())


def test_current_products_are_unchanged_by_out_of_order_replay(
    spark, warehouse, odd_dir
):
    landed_df = landed_events(spark, odd_dir)
    summaries.update_current_products(warehouse, landed_df)
    expected_products = collect_multiset(warehouse.table(summaries.PRODUCT_CURRENT))
    with warehouse.change("first drop again") as change:
        summaries.update_products(change, landed_df.filter("drop_no = 2"))
    assert (
        collect_multiset(warehouse.table(summaries.PRODUCT_CURRENT))
        == expected_products
    )


def test_brand_totals_skip_already_applied_loads(spark, warehouse, odd_dir):
    star = read_stored_star(spark, odd_dir)
    batch_counts = []
    for _ in range(2):
        summaries.update_brand_totals(
            warehouse, star, star.last_loaded_at() - LOOK_BACK
        )
        summaries.catch_up_brand_totals(warehouse, star)
        batch_counts.append(len(warehouse.latest().batches))
    assert batch_counts == [3, 3]

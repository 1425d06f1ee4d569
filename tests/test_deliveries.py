"""Test exactly-once loading of raw files into the star schema, including after failures. All files are synthetic."""

from datetime import datetime
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException

from cartwheel.plans import cleaning, delivery, landing, star_load
from cartwheel.plans.load_report import inserted_facts_by_run
from cartwheel.schemas import EVENT_COLUMNS, FACT_TABLE
from cartwheel.sources.csv_files import read_events
from cartwheel.sources.warehouse import Warehouse
from cartwheel.streaming.batches import run_available_now
from cartwheel.streaming.loading import (
    UPLOAD_PARTITION_COLUMNS,
    auto_ingest,
    clean_raw_files,
    load_raw_files,
)
from tests.support.files import put, write_cleaned_file, write_raw_file
from tests.support.fixtures import (
    collect_multiset,
    remove_last_checkpoint_commit,
    ids,
    settings,
)

NOON = datetime(2024, 5, 1, 12)
NO_WAIT_POLICY = delivery.Patience(timeout_seconds=0)


def listing(folder):
    return sorted(path.name for path in Path(folder).rglob("[!.]*") if path.is_file())


def inject_failures(monkeypatch, module, name, times):
    """Patch a pipeline step to raise OSError on its first `times` calls."""
    original_step, calls = getattr(module, name), []

    def flaky_step(*args, **kwargs):
        calls.append(name)
        if len(calls) <= times:
            raise OSError("made-up outage")
        return original_step(*args, **kwargs)

    monkeypatch.setattr(module, name, flaky_step)


def test_cleaning_writes_timestamped_run_and_archives_only_processed_files(
    spark, warehouse, folders, capsys
):
    write_raw_file(folders, "a.csv", 1)
    write_raw_file(folders, "b.csv.tmp", 2)
    uploads = cleaning.list_pending_uploads(spark, folders)
    write_raw_file(folders, "late.csv", 3)
    run = cleaning.write_run(uploads, folders, NOON)
    cleaning.archive_sources(warehouse.files, folders)

    assert run == "run_2024-05-01_12-00-00"
    (output_file,) = Path(folders.cleaned, run).glob("*.csv")
    header, line = output_file.read_text().splitlines()
    assert (header, line) == (
        ",".join(EVENT_COLUMNS),
        "2024-05-01 10:00:00.000000,view,1,3,other,,7,s",
    )
    assert (listing(folders.raw), listing(folders.archive)) == (
        ["b.csv.tmp", "late.csv"],
        ["_sources.json", "a.csv"],
    )
    assert "event_time: timestamp_ntz" in capsys.readouterr().out


def test_raw_files_are_retained_when_write_fails(spark, folders, monkeypatch):
    write_raw_file(folders, "a.csv", 1)
    inject_failures(monkeypatch, cleaning, "write_events", times=1)
    with pytest.raises(OSError, match="outage"):
        cleaning.clean_delivery(spark, folders, NOON)
    assert listing(folders.raw) == ["a.csv"]


def test_run_overwrites_existing_run_with_same_name(spark, folders):
    for product_id in (1, 2):
        write_raw_file(folders, "a.csv", product_id)
        run = cleaning.clean_delivery(spark, folders, NOON)
    assert ids(read_events(spark, f"{folders.cleaned}/{run}"), "product_id") == [2]
    assert listing(folders.raw) == []


def test_bulk_load_quarantines_malformed_lines_and_skips_loaded_runs(
    warehouse, folders
):
    write_cleaned_file(folders, "run_1/a.csv", 1, "oops", 1)
    landing.bulk_load(warehouse, folders.cleaned)
    write_cleaned_file(folders, "run_2/a.csv", 2)
    landing.bulk_load(warehouse, folders.cleaned)
    assert ids(warehouse.table(landing.LANDING), "product_id") == [1, 1, 2]
    (rejected_row,) = warehouse.table(landing.REJECTED_LINES).collect()
    assert rejected_row[:4] == ("run_1/a.csv", 3, "unreadable", "product_id")


def test_auto_ingest_is_idempotent_on_batch_replay(warehouse, folders):
    write_cleaned_file(folders, "run_1/a.csv", 1, "oops")
    run_available_now(auto_ingest(folders.cleaned, warehouse))
    remove_last_checkpoint_commit(warehouse, landing.LANDING)
    write_cleaned_file(folders, "run_1/b.csv", 2)
    for _ in range(2):
        run_available_now(auto_ingest(folders.cleaned, warehouse))
    assert ids(warehouse.table(landing.LANDING), "product_id") == [1, 2]
    assert warehouse.table(landing.REJECTED_LINES).count() == 1


def test_delivery_polls_every_minute_and_times_out_after_six_minutes(
    warehouse, folders
):
    write_raw_file(folders, "a.csv.tmp", 1)
    sleep_durations = []
    with pytest.raises(delivery.NoDelivery):
        delivery.run_delivery(
            warehouse, folders, patience=delivery.Patience(sleep=sleep_durations.append)
        )
    assert sleep_durations == [60] * 6
    assert (
        warehouse.latest().batches,
        listing(folders.raw),
        listing(folders.cleaned),
    ) == ({}, ["a.csv.tmp"], [])


def test_file_arriving_during_polling_is_loaded(warehouse, folders):
    delivery.run_delivery(
        warehouse,
        folders,
        patience=delivery.Patience(sleep=lambda _: write_raw_file(folders, "a.csv", 1)),
    )
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1]
    assert warehouse.table(landing.LANDING).isEmpty()


PIPELINE_STEPS = [
    (cleaning, "write_events"),
    (cleaning, "archive_sources"),
    (landing, "land_files"),
    (star_load, "merge_facts"),
]


def test_each_step_is_retried_once(warehouse, folders, monkeypatch):
    write_raw_file(folders, "a.csv", 1, 2)
    for module, name in PIPELINE_STEPS:
        inject_failures(monkeypatch, module, name, times=1)
    delivery.run_delivery(warehouse, folders, patience=NO_WAIT_POLICY)
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1, 2]


@pytest.mark.parametrize(("module", "name"), PIPELINE_STEPS)
def test_next_run_resumes_failed_delivery(
    warehouse, folders, monkeypatch, module, name
):
    write_raw_file(folders, "a.csv", 1)
    inject_failures(monkeypatch, module, name, times=2)
    with pytest.raises(OSError, match="outage"):
        delivery.run_delivery(warehouse, folders, patience=NO_WAIT_POLICY)
    write_raw_file(folders, "b.csv", 2)
    delivery.run_delivery(warehouse, folders, patience=NO_WAIT_POLICY)
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1, 2]
    assert listing(folders.raw) == []


def test_file_is_loaded_once_across_bulk_load_and_auto_ingest(warehouse, folders):
    write_cleaned_file(folders, "run_1/a.csv", 1)
    landing.bulk_load(warehouse, folders.cleaned)
    write_cleaned_file(folders, "run_2/a.csv", 2)
    run_available_now(auto_ingest(folders.cleaned, warehouse))
    landing.bulk_load(warehouse, folders.cleaned)
    assert ids(warehouse.table(landing.LANDING), "product_id") == [1, 2]


def test_raw_file_stream_loads_each_upload_once_regardless_of_name(warehouse, folders):
    write_raw_file(folders, "e.csv", 1)
    put(folders.raw, "long brand.csv", "product_id,brand", f"9,{'x' * 21}")
    run_available_now(load_raw_files(folders, warehouse))
    for name, product_id in {
        "e.csv": 2,
        "_x.csv": 3,
        ".y.csv": 4,
        "z.csv.tmp": 5,
    }.items():
        write_raw_file(folders, name, product_id)
    for _ in range(2):
        run_available_now(load_raw_files(folders, warehouse))
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1, 2, 3, 4]
    assert ids(warehouse.table(landing.REJECTED_EVENTS), "product_id") == [9]
    assert listing(folders.raw) == ["z.csv.tmp"]


def test_restart_after_archive_failure_loads_original_and_replacement_uploads_once(
    warehouse, folders, monkeypatch
):
    write_raw_file(folders, "a.csv", 1)
    write_raw_file(folders, "b.csv", 2)
    inject_failures(monkeypatch, cleaning, "archive_uploads", times=1)
    with pytest.raises(StreamingQueryException, match="outage"):
        run_available_now(load_raw_files(folders, warehouse))
    write_raw_file(folders, "b.csv", 3)
    run_available_now(load_raw_files(folders, warehouse))
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1, 2, 3]


def test_upload_replaced_during_read_is_not_loaded_or_archived(
    spark, warehouse, folders
):
    write_raw_file(folders, "a.csv", 1)
    uploads = cleaning.list_pending_uploads(spark, folders)
    write_raw_file(folders, "a.csv", 2, 3)
    with pytest.raises(cleaning.UploadChangedError):
        cleaning.write_run(uploads, folders, NOON)
    cleaning.archive_sources(warehouse.files, folders)
    assert (
        listing(folders.raw),
        landing.list_unloaded_runs(warehouse, folders.cleaned),
    ) == (["a.csv"], [])


def test_running_stream_cleans_every_upload_with_same_name(spark, warehouse, folders):
    query = clean_raw_files(spark, folders).trigger(processingTime="1 second").start()
    try:
        for _ in range(2):
            write_raw_file(folders, "events.tmp", 1)
            upload_path = Path(folders.raw, "events.tmp").rename(
                Path(folders.raw, "events.csv")
            )
            for _ in range(600):
                if not upload_path.exists() or query.awaitTermination(0.1):
                    break
    finally:
        query.stop()
    runs = cleaning.list_completed_runs(warehouse.files, folders.cleaned)
    cleaned_dfs = [
        read_events(spark, f"{folders.cleaned}/{run}", UPLOAD_PARTITION_COLUMNS)
        for run in runs
    ]
    assert [
        collect_multiset(df.select("file_path", "product_id")) for df in cleaned_dfs
    ] == [{("events.csv", 1): 1}] * 2


def test_loaders_skip_incomplete_runs(warehouse, folders):
    put(folders.cleaned, f"run_1{cleaning.STARTED}", "{}")
    write_cleaned_file(folders, "run_1/a.csv", 1)
    landing.bulk_load(warehouse, folders.cleaned)
    run_available_now(auto_ingest(folders.cleaned, warehouse))
    assert warehouse.table(landing.LANDING).isEmpty()
    put(folders.cleaned, f"run_1{cleaning.DONE}", "done")
    run_available_now(auto_ingest(folders.cleaned, warehouse))
    assert ids(warehouse.table(landing.LANDING), "product_id") == [1]


def test_run_loaded_during_refresh_is_merged_by_next_refresh(
    warehouse, folders, monkeypatch
):
    for run_no in (1, 2):
        write_cleaned_file(folders, f"run_{run_no}/a.csv", run_no, 9)
    refresh_started = Event()
    second_run_loaded = Event()
    load_runs = landing.load_runs
    merge_facts = star_load.merge_facts

    def load_with_second_run_delayed(target_warehouse, cleaned_dir, runs):
        assert runs == ["run_1"] or refresh_started.wait(120)
        load_runs(
            Warehouse(target_warehouse.spark, target_warehouse.root), cleaned_dir, runs
        )
        if runs == ["run_2"]:
            second_run_loaded.set()

    def merge_after_second_run(*args):
        refresh_started.set()
        assert second_run_loaded.wait(120)
        merge_facts(*args)

    monkeypatch.setattr(landing, "load_runs", load_with_second_run_delayed)
    monkeypatch.setattr(star_load, "merge_facts", merge_after_second_run)
    delivery.process_pending_runs(warehouse, folders.cleaned, null_safe=True)
    facts_df = inserted_facts_by_run(Warehouse(warehouse.spark, warehouse.root)).select(
        "run_folder", "product_id"
    )
    assert sorted(facts_df.collect()) == [("run_1", 1), ("run_1", 9), ("run_2", 2)]
    assert warehouse.table(landing.LANDING).isEmpty()


def test_rejected_line_numbers_are_correct_across_input_splits(
    spark, warehouse, folders
):
    write_cleaned_file(
        folders,
        "run_1/a.csv",
        *(
            f"line {line_no}" if line_no % 97 == 2 else line_no
            for line_no in range(2, 300)
        ),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        landing.bulk_load(warehouse, folders.cleaned)
    assert ids(warehouse.table(landing.REJECTED_LINES), "line_no") == [2, 99, 196, 293]
    assert warehouse.table(landing.LANDING).count() == 294


def test_recovery_loads_swapped_column_lines_once_and_keeps_malformed_lines_quarantined(
    warehouse, folders
):
    swapped_header = (
        "EVENT_TIME,event_type,product_id,category_id,price,brand,user_id,user_session"
    )
    put(
        folders.cleaned,
        "run_1/swapped.csv",
        swapped_header,
        ",view,1,3,1.5,acme,7,s",
        ",view,2,3,1.5,acme,nobody,s",
    )
    write_cleaned_file(folders, "run_1/plain.csv", 3, "oops")
    landing.bulk_load(warehouse, folders.cleaned)

    assert collect_multiset(
        landing.recover_quarantined_lines(warehouse).select("line_no", "brand", "price")
    ) == {(2, "acme", 1.5): 1}
    assert landing.recover_quarantined_lines(warehouse).isEmpty()
    assert ids(warehouse.table(landing.LANDING), "product_id") == [1, 3]
    assert ids(warehouse.table(landing.REJECTED_LINES), "bad_column") == [
        "product_id",
        "user_id",
    ]

"""Test CLI commands against real directories, including the exit codes that schedulers rely on."""

from pathlib import Path

import pytest

from cartwheel.catalog import all_queries
from cartwheel.cli import main
from cartwheel.schemas import FACT_TABLE
from cartwheel.sources.tables import landed_events, create_working_copy
from cartwheel.streaming.loading import ENRICHED_PURCHASES
from tests.support.files import write_cleaned_file, write_raw_file
from tests.support.fixtures import ids, get_sample_dir


@pytest.fixture
def files(tmp_path):
    return ["--files", str(tmp_path)]


@pytest.fixture
def stored(spark):
    return create_working_copy(spark, get_sample_dir("sf0.001"))


def at(warehouse):
    return ["--warehouse", warehouse.root]


def test_setup_load_and_rollback_commands_end_to_end(warehouse, folders, files, capsys):
    write_raw_file(folders, "a.csv", 1)
    assert main(["clean", *files]) == main(["setup", *files, *at(warehouse)]) == 0
    assert main(["setup", *files, *at(warehouse)]) == 1
    restore_point = warehouse.latest().committed_at.isoformat()

    write_raw_file(folders, "b.csv", 2)
    assert main(["deliver", *files, *at(warehouse)]) == 0
    assert main(["deliver", *files, *at(warehouse), "--timeout-seconds", "0"]) == 1
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1, 2]

    assert main(["restore", *at(warehouse)]) == 1
    assert (
        main(["restore", *at(warehouse), "--allow-empty"])
        == main(["undo", *at(warehouse)])
        == 0
    )
    assert main(["restore", *at(warehouse), "--to", restore_point]) == 0
    assert main(["audit", *at(warehouse), "--strict"]) == 0
    assert (
        ids(warehouse.table(FACT_TABLE), "product_id")
        == ids(warehouse.table("dim_product"), "product_id")
        == [1]
    )
    assert "Duplicate keys" in capsys.readouterr().out

    assert main(["compact", *at(warehouse), "--keep-days", "0"]) == 0
    assert main(["history", *at(warehouse)]) == main(["unused", *at(warehouse)]) == 0
    stdout = capsys.readouterr().out
    assert "restore" in stdout
    assert f"{warehouse.root}/data/{FACT_TABLE}-" in stdout


def test_named_run_is_loaded_out_of_order_exactly_once(warehouse, folders, files):
    for run_no in (1, 2):
        write_cleaned_file(folders, f"run_{run_no}/a.csv", run_no)
    assert main(["load", *files, *at(warehouse), "--run", "run_3"]) == 1
    assert main(["load", *files, *at(warehouse), "--run", "run_2"]) == 0
    assert ids(warehouse.table("landing"), "product_id") == [2]
    assert main(["catchup", *files, *at(warehouse), "--null-safe"]) == 0
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1, 2]


def test_archives_old_facts_and_erases_inactive_users(stored, capsys):
    initial_fact_count = stored.table(FACT_TABLE).count()
    assert (
        main(["erase", *at(stored), "--idle-days", "30"])
        == main(["archive", *at(stored)])
        == 0
    )
    assert "stored_dim_user" in capsys.readouterr().out
    assert (
        stored.table(f"{FACT_TABLE}_archive").count()
        == initial_fact_count - stored.table(FACT_TABLE).count()
        > 0
    )


def test_intake_reports_duplicate_uploads_and_unparseable_values(
    spark, folders, files, capsys
):
    for name in ("a.csv", "again.csv"):
        write_raw_file(folders, name, 1, "oops")
    assert main(["intake", *files]) == 0
    duplicates_section, unparseable_section = capsys.readouterr().out.split(
        "Unreadable values"
    )
    assert "raw_data/again.csv" in duplicates_section
    assert "oops" in unparseable_section


def test_profile_reports_rows_requiring_null_safe_refresh(
    warehouse, folders, files, capsys
):
    write_cleaned_file(folders, "run_1/a.csv", 1)
    assert (
        main(["ingest", *files, *at(warehouse)])
        == main(["profile", *at(warehouse)])
        == 0
    )
    assert "brand" in capsys.readouterr().out.split("Rows that give no fact")[1]
    assert main(["refresh", *at(warehouse), "--null-safe"]) == 0
    assert ids(warehouse.table(FACT_TABLE), "product_id") == [1]


def test_strict_audit_fails_until_star_schema_is_repaired(spark, odd_dir):
    warehouse_args = at(create_working_copy(spark, odd_dir))
    assert main(["audit", *warehouse_args, "--strict"]) == 1
    for repair_type in ("keys", "ids", "orphans"):
        assert main(["repair", repair_type, *warehouse_args]) == 0
    assert main(["audit", *warehouse_args, "--strict"]) == 0


def test_missing_table_is_reported_on_stderr(warehouse, capsys):
    assert main(["report", "revenue", *at(warehouse)]) == 1
    assert f"no table {FACT_TABLE}" in capsys.readouterr().err


def test_sql_queries_warehouse_and_writes_result(spark, stored, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "sql",
                f"SELECT count(*) AS facts FROM {FACT_TABLE}",
                *at(stored),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert ids(spark.read.parquet(output_path), "facts") == [
        stored.table(FACT_TABLE).count()
    ]


@pytest.mark.parametrize("name", ["sessions", "bought-together", "lapse-risk"])
def test_reports_run_on_star_schema(spark, stored, tmp_path, name):
    output_path = str(tmp_path / "result")
    assert main(["report", name, *at(stored), "--output", output_path]) == 0
    assert not spark.read.parquet(output_path).isEmpty()


def test_forecast_report_covers_14_days_after_last_purchase(spark, stored, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["report", "forecast", *at(stored), "--output", output_path]) == 0
    facts_df = stored.table(FACT_TABLE).join(stored.table("dim_event"), "event_id")
    last_purchase = ids(
        facts_df.filter("event_type = 'purchase' AND event_time IS NOT NULL"),
        "event_time",
    )[-1]
    days_ahead = {
        (day - last_purchase.date()).days
        for day in ids(spark.read.parquet(output_path), "forecast_date")
    }
    assert days_ahead == set(range(1, 15))


def test_stream_populates_enriched_purchases_table(spark, stored, tmp_path):
    landed_df = landed_events(spark, get_sample_dir("sf0.001"))
    inbox_dir = str(tmp_path / "inbox")
    landed_df.write.parquet(f"{inbox_dir}/drop")
    assert (
        main(["stream", "enriched-purchases", "--inbox", inbox_dir, *at(stored)]) == 0
    )
    assert (
        stored.table(ENRICHED_PURCHASES).count()
        == landed_df.filter("event_type = 'purchase'").count()
    )


def test_every_query_is_listed_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys()


def test_every_query_is_documented():
    query_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []

"""The command line. Each command is one job that a scheduler can start, and start again after a failure."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import DataStreamWriter

from cartwheel.catalog import REPORTS, STREAM_JOBS, all_queries
from cartwheel.functions.times import utc_now
from cartwheel.operators.combine import create_empty_df
from cartwheel.plans import (
    delivery,
    landing,
    maintenance,
    repairs,
    retention,
    star_load,
)
from cartwheel.plans.cleaning import (
    Folders,
    clean_delivery,
    is_hidden,
    list_completed_runs,
)
from cartwheel.quality import file_checks, landing_checks, star_checks
from cartwheel.schemas import STAR_TABLES
from cartwheel.session import build_session, local_session
from cartwheel.sketches.estimates import find_frequent_keys
from cartwheel.sources.csv_files import CsvFiles
from cartwheel.sources.scratch import materialize
from cartwheel.sources.warehouse import NoSuchTable, Warehouse
from cartwheel.star import LOOK_BACK, Star
from cartwheel.streaming.batches import run_available_now, read_landed_stream
from cartwheel.streaming.loading import auto_ingest, clean_raw_files, load_raw_files

Options = argparse.Namespace

_MAX_DISPLAY_ROWS = 20
_REPAIRS = {
    "keys": repairs.repair_keys,
    "ids": repairs.collapse_ids,
    "orphans": repairs.adopt_orphans,
    "reinserted": repairs.remove_reinserted,
}
_PATH_OPTIONS = {
    "--files": "folder that holds raw_data/, cleaned/ and archive/",
    "--warehouse": "root folder of the warehouse",
    "--tables": "folder of input tables",
    "--inbox": "folder in which drops of landed events arrive as Parquet",
}


class FaultyStar(RuntimeError):
    """A strict audit found faults."""


class NoSuchRun(LookupError):
    """A run folder that was named does not exist or is not whole yet."""


# These end a command with one line and status 1 instead of a traceback.
_EXPECTED_ERRORS = (
    FaultyStar,
    NoSuchRun,
    NoSuchTable,
    delivery.AlreadySetUp,
    delivery.NoDelivery,
    maintenance.HistoryFolded,
    maintenance.NothingToUndo,
    maintenance.WouldEmpty,
)


def intake(options: Options) -> None:
    """Check the waiting raw files for drifted headers, second uploads and unreadable values. Changes nothing."""
    uploads = CsvFiles.below(_get_spark_session(), options.files, ["raw_data"])
    if hidden := set(filter(is_hidden, uploads.paths)):
        print(
            "Will be cleaned, but cannot be checked under these names:", *sorted(hidden)
        )
    uploads = uploads.only(set(uploads.paths) - hidden)
    lines = uploads.renumber(uploads.lines())
    files = file_checks.intake_report(lines.withColumn("drop_no", lit(1)))
    _show(
        "Drifted or repeated files",
        files.filter("header_status <> 'ok' OR copy_of IS NOT NULL"),
    )
    _show(
        "Unreadable values",
        file_checks.lost_values(lines).orderBy("lost_values", ascending=False),
    )


def clean(options: Options) -> None:
    """Clean the waiting raw files into a new run folder."""
    print(clean_delivery(_get_spark_session(), Folders.below(options.files), utc_now()))


def load(options: Options) -> None:
    """Load every new run folder into the landing table, or only the named ones."""
    warehouse = _warehouse(options)
    cleaned = Folders.below(options.files).cleaned
    if not options.runs:
        landing.bulk_load(warehouse, cleaned)
    elif unknown := set(options.runs).difference(
        list_completed_runs(warehouse.files, cleaned)
    ):
        raise NoSuchRun(f"{cleaned} has no whole run {min(unknown)}")
    else:
        landing.load_runs(warehouse, cleaned, options.runs)
    _show(
        "Latest files",
        landing.file_history(warehouse).orderBy(desc("load_no"), "file_path"),
    )


def catchup(options: Options) -> None:
    """Work off a backlog of run folders, landing the next while the star is refreshed from the last."""
    delivery.process_pending_runs(
        _warehouse(options), Folders.below(options.files).cleaned, options.null_safe
    )


def watch(options: Options) -> None:
    """Clean raw files as they arrive, also under names that were used before."""
    _run_stream(
        clean_raw_files(_get_spark_session(), Folders.below(options.files)), options
    )


def setup(options: Options) -> None:
    """Load all cleaned runs, backfill brands and build a new star."""
    delivery.initialise_warehouse(
        _warehouse(options), Folders.below(options.files).cleaned
    )


def deliver(options: Options) -> None:
    """Wait for raw files, clean and land them, and refresh the star."""
    patience = delivery.Patience(options.poll_seconds, options.timeout_seconds)
    folders = Folders.below(options.files)
    print(
        delivery.run_delivery(
            _warehouse(options), folders, patience=patience, null_safe=options.null_safe
        )
    )


def ingest(options: Options) -> None:
    """Land cleaned files as they arrive."""
    _run_stream(
        auto_ingest(Folders.below(options.files).cleaned, _warehouse(options)), options
    )


def follow(options: Options) -> None:
    """Take raw files straight into the star as they arrive."""
    _run_stream(
        load_raw_files(
            Folders.below(options.files), _warehouse(options), options.null_safe
        ),
        options,
    )


def stream(options: Options) -> None:
    """Keep the star or a live table current from arriving drops."""
    _run_stream(
        STREAM_JOBS[options.name](
            read_landed_stream(_get_spark_session(), options.inbox), _warehouse(options)
        ),
        options,
    )


def profile(options: Options) -> None:
    """Describe the landed rows, their hot keys and what a plain refresh would lose of them. Changes nothing."""
    landed = _warehouse(options).table(landing.LANDING)
    _show(
        "Columns",
        landing_checks.column_profile(landed.withColumn("drop_no", lit(1))).drop(
            "drop_no"
        ),
    )
    _show(
        "Hot keys",
        find_frequent_keys(landed).orderBy("estimated_rows", ascending=False),
    )
    _show(
        "Rows that give no fact",
        landing_checks.rows_without_fact(landed).groupBy("missing_keys").count(),
    )


def recover(options: Options) -> None:
    """Land the quarantined lines of files that only had their columns in another order."""
    print(
        f"{landing.recover_quarantined_lines(_warehouse(options)).count()} lines recovered"
    )


def refresh(options: Options) -> None:
    """Merge the landed rows into the star and clear them."""
    star_load.refresh_from_landing(_warehouse(options), options.null_safe)


def audit(options: Options) -> None:
    """Show the table sizes after the latest loads, and the star's duplicate keys and orphaned facts."""
    star = Star.of(_warehouse(options))
    _show(
        "Latest loads",
        star_checks.growth_history(star).orderBy(
            "commit_no", "table_name", ascending=[False, True]
        ),
    )
    duplicates = materialize(star_checks.duplicate_keys(star))
    orphans = materialize(star_checks.orphan_keys(star))
    _show("Duplicate keys", duplicates.orderBy("has_null", desc("copies")))
    _show("Ids that their dimension lacks", orphans.orderBy("facts", ascending=False))
    # Every plain refresh stores keys with a null again. They never join, so they do no harm.
    if options.strict and not (
        duplicates.filter("NOT has_null").isEmpty() and orphans.isEmpty()
    ):
        raise FaultyStar("the star has duplicate keys or orphaned facts")


def history(options: Options) -> None:
    """Show when the latest batches finished and the job behind each, to choose an instant to restore."""
    _show(
        "Batches",
        _warehouse(options).history().orderBy("committed_at", ascending=False),
    )


def restore(options: Options) -> None:
    """Take star tables back to an earlier instant, keeping a backup of each."""
    maintenance.restore(
        _warehouse(options),
        options.to or utc_now() - LOOK_BACK,
        options.only,
        options.allow_empty,
    )


def undo(options: Options) -> None:
    """Undo the last restore from its backups."""
    maintenance.undo_restore(_warehouse(options))


def archive(options: Options) -> None:
    """Move old facts, and the event and user rows that only they use, to archive tables."""
    retention.archive_facts(
        _warehouse(options), utc_now() - timedelta(days=options.keep_days)
    )


def erase(options: Options) -> None:
    """Erase the ids and tokens of inactive users, and list the outdated folders that still hold them."""
    warehouse = _warehouse(options)
    has_landed = warehouse.latest().parts_of(landing.LANDING)
    waiting = (
        warehouse.table(landing.LANDING)
        if has_landed
        else create_empty_df(_get_spark_session(), landing.LANDING_SCHEMA)
    )
    for folder in retention.erase_inactive(
        warehouse, waiting, timedelta(days=options.idle_days)
    ):
        print(folder)


def repair(options: Options) -> None:
    """Collapse duplicate keys or ids, add placeholders for orphaned ids, or remove reinserted facts."""
    _REPAIRS[options.fault](_warehouse(options))


def compact(options: Options) -> None:
    """Fold the old loads of star tables into one, so that their folders stay few."""
    maintenance.compact(
        _warehouse(options), options.only, keep=timedelta(days=options.keep_days)
    )


def export(options: Options) -> None:
    """Publish the star as one wide table and print its folder."""
    warehouse = _warehouse(options)
    maintenance.export_flat(warehouse, Star.of(warehouse))
    print(*warehouse.latest().folders_of(maintenance.FLAT_STAR))


def unused(options: Options) -> None:
    """List the data folders that no table uses any more. Nothing is deleted."""
    for folder in maintenance.list_unreferenced_folders(_warehouse(options)):
        print(folder)


def sql(options: Options) -> None:
    """Run a Spark SQL query on the warehouse's tables."""
    _warehouse(options).create_views()
    _write_or_show(
        "Result", _get_spark_session().sql(options.statement), options.output
    )


def report(options: Options) -> None:
    """Run a report on the warehouse's star."""
    _write_or_show(
        options.name,
        REPORTS[options.name](Star.of(_warehouse(options))),
        options.output,
    )


def queries(options: Options) -> None:
    """List the queries."""
    for name, function in all_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def query(options: Options) -> None:
    """Run a query on a folder of input tables."""
    _write_or_show(
        options.name,
        all_queries()[options.name](_get_spark_session(), options.tables),
        options.output,
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(_get_spark_session(), options.warehouse)


def _run_stream(writer: DataStreamWriter, options: Options) -> None:
    if options.every_seconds:
        writer.trigger(
            processingTime=f"{options.every_seconds} seconds"
        ).start().awaitTermination()
    else:
        run_available_now(writer)


def _show(title: str, rows: DataFrame) -> None:
    print(title)
    rows.show(_MAX_DISPLAY_ROWS, truncate=40)


def _write_or_show(title: str, result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _show(title, result)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartwheel", description=__doc__)
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[Options], None], *places: str, has_result: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for place in places:
            command.add_argument(place, required=True, help=_PATH_OPTIONS[place])
        if has_result:
            command.add_argument(
                "--output",
                help="new folder for the result as Parquet; default: show the first rows",
            )
        return command

    add(intake, "--files")
    add(clean, "--files")
    loading = add(load, "--files", "--warehouse")
    loading.add_argument(
        "--run",
        action="append",
        dest="runs",
        metavar="NAME",
        help="default: every new run folder",
    )
    add(setup, "--files", "--warehouse")
    delivering = add(deliver, "--files", "--warehouse")
    delivering.add_argument(
        "--poll-seconds", type=float, default=delivery.Patience.poll_seconds
    )
    delivering.add_argument(
        "--timeout-seconds", type=float, default=delivery.Patience.timeout_seconds
    )
    following = add(follow, "--files", "--warehouse")
    streaming = add(stream, "--inbox", "--warehouse")
    streaming.add_argument("name", choices=STREAM_JOBS)
    for watching in (
        following,
        streaming,
        add(ingest, "--files", "--warehouse"),
        add(watch, "--files"),
    ):
        watching.add_argument(
            "--every-seconds", type=int, help="keep running; default: stop when done"
        )
    for merging in (
        delivering,
        following,
        add(refresh, "--warehouse"),
        add(catchup, "--files", "--warehouse"),
    ):
        merging.add_argument(
            "--null-safe", action="store_true", help="keep rows with missing keys"
        )

    add(profile, "--warehouse")
    add(recover, "--warehouse")
    add(audit, "--warehouse").add_argument(
        "--strict", action="store_true", help="fail if there are faults"
    )
    add(history, "--warehouse")
    restoring = add(restore, "--warehouse")
    restoring.add_argument(
        "--to",
        type=_utc_time,
        help="ISO time, UTC unless it has an offset; default: two hours ago",
    )
    restoring.add_argument(
        "--allow-empty",
        action="store_true",
        help="go on even if a table would lose all its rows",
    )
    add(undo, "--warehouse")
    add(archive, "--warehouse").add_argument(
        "--keep-days", type=int, default=retention.FACT_RETENTION.days
    )
    add(erase, "--warehouse").add_argument(
        "--idle-days", type=int, default=retention.IDENTITY_RETENTION.days
    )
    compacting = add(compact, "--warehouse")
    compacting.add_argument(
        "--keep-days", type=int, default=maintenance.HISTORY_RETENTION.days
    )
    for rewriting in (restoring, compacting):
        rewriting.add_argument(
            "--only",
            nargs="+",
            choices=STAR_TABLES,
            default=STAR_TABLES,
            help="default: all six",
        )
    add(repair, "--warehouse").add_argument("fault", choices=_REPAIRS)
    add(export, "--warehouse")
    add(unused, "--warehouse")

    add(sql, "--warehouse", has_result=True).add_argument("statement")
    add(report, "--warehouse", has_result=True).add_argument("name", choices=REPORTS)
    add(queries)
    add(query, "--tables", has_result=True).add_argument(
        "name", choices=all_queries(), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if it ended for an expected reason without doing its work."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartwheel").setLevel(logging.INFO)
    if options.local:
        local_session()
    try:
        options.run(options)
    except _EXPECTED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0

"""The command line: one command per job. Paths may be on any file system that Spark can reach."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.catalog import discover_dataset_queries
from spokehouse.ingest import (
    archives,
    feeds,
    ledger,
    raw_layer,
    trip_csv,
    trips,
    weather,
)
from spokehouse.plans.build import BuildReport, build_warehouse
from spokehouse.plans.landing import load_and_build, run_scheduled_load
from spokehouse.plans.layers import count_layer_rows, publish_layers
from spokehouse.plans.models import DEFAULT_MODELS, DEPENDENCIES, select_models
from spokehouse.plans.updates import update_warehouse
from spokehouse.plans.views import define_views
from spokehouse.plans.withdrawal import withdraw_trip_files
from spokehouse.session import build_session
from spokehouse.sources.datasets import TRIPS, dataset, override_sources
from spokehouse.sources.landing import FEEDS_FOLDER, TRIPS_FOLDER, Landing
from spokehouse.sources.lines import number_lines
from spokehouse.sources.warehouse import Warehouse
from spokehouse.staging.models import get_latest_snapshots
from spokehouse.streaming.inbox import STREAMING_JOBS, Inbox
from spokehouse.streaming.loads import stream_feed_files, stream_trip_files

EXIT_TESTS_FAILED = 1
EXIT_SOURCES_STALE = 3

_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, Namespace], int | None]


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    return (
        options.command(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )


def unpack(spark: SparkSession, options: Namespace) -> None:
    """Unpack downloaded ZIP archives into the landing folder."""
    _show(
        archives.unpack_archives(
            options.downloads, _create_landing(spark, options)
        ).orderBy("status", "archive_name")
    )


def audit(spark: SparkSession, options: Namespace) -> None:
    """Show what the trip files' headers supply, and store their doubtful lines in the quarantine table."""
    landing = _create_landing(spark, options)
    if files := landing.trip_files():
        lines = number_lines(landing.scan_lines(file.name for file in files))
        _show(trip_csv.audit_headers(lines, landing.trips_folder).orderBy("file_path"))
        quarantine = Warehouse(spark, options.warehouse).publish(
            trip_csv.QUARANTINE_TABLE, trip_csv.find_invalid_lines(lines)
        )
        _show(quarantine.groupBy("reason").count())


def load(spark: SparkSession, options: Namespace) -> None:
    """Upsert all landed trip files and append the newest feed snapshot."""
    report = raw_layer.load_raw_layer(
        Warehouse(spark, options.warehouse), _create_landing(spark, options), _utc_now()
    )
    _show(report.trip_files.orderBy("file_path"))
    _show(report.table_sizes.orderBy("table_name"))


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Load only the trip files and feed snapshots that are not stored yet, however old they are."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = _create_landing(spark, options)
    raw_layer.create_raw_tables(warehouse)
    _show(
        ledger.load_new_trip_files(warehouse, landing)
        .groupBy("run_no")
        .sum("n_inserted", "n_updated")
    )
    _show(
        feeds.backfill_snapshots(warehouse, landing).groupBy("feed", "outcome").count()
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Load trip files and feed snapshots continuously as they land."""
    warehouse = Warehouse(spark, options.warehouse)
    landing = _create_landing(spark, options)
    jobs = [
        start(warehouse, landing, options.once)
        for start in (stream_trip_files, stream_feed_files)
    ]
    if not options.once:
        spark.streams.awaitAnyTermination()
    for job in jobs:
        job.awaitTermination()


def follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a vault or live table current from raw rows that arrive as Parquet files."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    inbox = Inbox(spark, options.inbox, options.cutoff)
    start, inputs = STREAMING_JOBS[options.job]
    start(
        warehouse, *(read(inbox) for read in inputs), once=options.once
    ).awaitTermination()


def migrate(spark: SparkSession, options: Namespace) -> None:
    """Start a warehouse from Parquet exports of raw tables."""
    raw_layer.import_raw_tables(
        Warehouse(spark, options.warehouse), dataset(spark, options.dataset)
    )


def build(spark: SparkSession, options: Namespace) -> int:
    """Test the raw rows that are new since the last build, append to the vault and replace the dimensions."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    gate = not options.no_gate
    choices = {
        "gate": gate,
        "models": _resolve_models(options),
        "cutoff": options.cutoff,
    }
    if not (options.full or options.since or options.newest_only):
        return _finish_with_report(
            update_warehouse(warehouse, _utc_now(), **choices), gate
        )
    sources = override_sources(
        warehouse.read, {TRIPS: trips.read_raw_trips(warehouse, options.since)}
    )
    if options.newest_only:
        sources = get_latest_snapshots(sources)
    return _finish_with_report(
        build_warehouse(warehouse, sources, _utc_now(), **choices), gate
    )


def run(spark: SparkSession, options: Namespace) -> int:
    """Go from the landing folder to the marts. Failing tests are reported and don't block."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    landing = _create_landing(spark, options)
    return _finish_with_report(
        load_and_build(
            warehouse, landing, _utc_now(), options.cutoff, _resolve_models(options)
        ),
        gate=False,
    )


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Load all that is new, and update every model whose sources are fresh. This is the job to schedule."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    landing = _create_landing(spark, options)
    report = run_scheduled_load(
        warehouse, landing, options.checked_at or _utc_now(), options.cutoff
    )
    _show(report.summary())
    return 0 if report.passed else EXIT_SOURCES_STALE


def publish(spark: SparkSession, options: Namespace) -> None:
    """Name the tables and views in the catalog, as the databases raw, staging, vault and marts."""
    relations = publish_layers(
        Warehouse(spark, options.warehouse), options.prefix, options.cutoff
    )
    _show(count_layer_rows(spark, relations).orderBy("layer", "relation"))


def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Take the trips of faulty files back out of the raw table, the vault and the fact."""
    _show(
        withdraw_trip_files(
            Warehouse(spark, options.warehouse), col("source_file").isin(options.files)
        )
    )


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement on the warehouse's tables and views."""
    define_views(Warehouse(spark, options.warehouse), options.cutoff)
    _write_or_show(spark.sql(options.statement), options.output)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a warehouse or a folder of Parquet exports."""
    function = discover_dataset_queries()[options.name]
    stages_trips = "cutoff" in inspect.signature(function).parameters
    _write_or_show(
        function(
            spark,
            options.dataset,
            **({"cutoff": options.cutoff} if stages_trips else {}),
        ),
        options.output,
    )


def export_weather(spark: SparkSession, options: Namespace) -> None:
    """Write the city's daily weather for a range of dates to a CSV file."""
    days = weather.get_city_weather(dataset(spark, options.dataset))
    weather.export_weather(days, options.output, options.first_day, options.last_day)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge a table's small batches, and list the folders that it no longer uses."""
    table = Warehouse(spark, options.warehouse).table(options.table)
    table.compact()
    print(*table.unused_folders(), sep="\n")


def _build_parser() -> ArgumentParser:
    warehouse, landing, folder, cutoff, buckets, models, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    landing.add_argument("--landing", required=True, help="folder in which files land")
    landing.add_argument(
        "--trips-folder",
        default=TRIPS_FOLDER,
        help="its subfolder with further trip files",
    )
    landing.add_argument(
        "--feeds-folder",
        default=FEEDS_FOLDER,
        help="its subfolder with one folder per poll",
    )
    folder.add_argument(
        "--dataset",
        required=True,
        help="a warehouse, or a folder with one NAME.parquet per source",
    )
    cutoff.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="first start date not staged (default: none)",
    )
    buckets.add_argument(
        "--buckets", type=int, help="number of buckets of newly created trip tables"
    )
    models.add_argument(
        "--models",
        nargs="+",
        metavar="SELECTOR",
        help="NAME or tag:T; +X adds what X reads, and X+ what reads X",
    )
    models.add_argument(
        "--with-status",
        action="store_true",
        help="build the large status satellite as well",
    )
    output.add_argument(
        "--output",
        help="new Parquet folder for the whole result; without it, the top is shown",
    )

    parser = ArgumentParser(prog="spokehouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *shared: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = inspect.getdoc(command)
        added = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    add(unpack, landing).add_argument(
        "--downloads", required=True, help="folder of the archives"
    )
    for command in (audit, load, catch_up):
        add(command, landing, warehouse)
    add(stream, landing, warehouse).add_argument(
        "--once", action="store_true", help="stop after what has landed"
    )
    following = add(follow, warehouse, cutoff, buckets)
    following.add_argument("job", choices=STREAMING_JOBS)
    following.add_argument(
        "--inbox", required=True, help="folder with one subfolder per raw source"
    )
    following.add_argument(
        "--once", action="store_true", help="stop after what has arrived"
    )
    add(migrate, folder, warehouse)
    building = add(build, warehouse, cutoff, buckets, models)
    building.add_argument(
        "--full",
        action="store_true",
        help="test and offer all raw rows, not only the new ones",
    )
    building.add_argument(
        "--since",
        type=date.fromisoformat,
        help="stage only the trips started from this date on",
    )
    building.add_argument(
        "--newest-only",
        action="store_true",
        help="stage only the newest snapshot of each feed",
    )
    building.add_argument(
        "--no-gate",
        action="store_true",
        help="report failing tests, but let them block nothing",
    )
    add(run, landing, warehouse, cutoff, buckets, models)
    add(refresh, landing, warehouse, cutoff, buckets).add_argument(
        "--checked-at",
        type=_instant,
        help="the time by which freshness is judged (default: now)",
    )
    add(publish, warehouse, cutoff).add_argument(
        "--prefix", default="", help="put before each layer's name"
    )
    add(withdraw, warehouse).add_argument(
        "files", nargs="+", metavar="FILE", help="a trip file's base name"
    )
    add(sql, warehouse, cutoff, output).add_argument("statement")
    querying = add(query, folder, cutoff, output)
    querying.add_argument(
        "name", choices=discover_dataset_queries(), metavar="NAME", help="%(choices)s"
    )
    exporting = add(export_weather, folder)
    exporting.add_argument(
        "--output", required=True, help="the CSV file, replaced if it exists"
    )
    exporting.add_argument("--first-day", type=date.fromisoformat, required=True)
    exporting.add_argument("--last-day", type=date.fromisoformat, required=True)
    add(compact, warehouse).add_argument("table")
    return parser


def _create_landing(spark: SparkSession, options: Namespace) -> Landing:
    return Landing(spark, options.landing, options.trips_folder, options.feeds_folder)


def _resolve_models(options: Namespace) -> Sequence[str]:
    among = tuple(DEPENDENCIES) if options.with_status else DEFAULT_MODELS
    return select_models(options.models, among) if options.models else among


def _instant(text: str) -> datetime:
    """An ISO time, in UTC unless it names a zone."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)


def _finish_with_report(report: BuildReport, gate: bool) -> int:
    _show(report.statuses())
    return EXIT_TESTS_FAILED if gate and not report.passed else 0


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=False)

"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from meterflow.defaults import (
    TARGET_FILE_BYTES,
    INITIAL_DATE,
    LOOKBACK_DAYS,
    NUM_SHARDS,
)
from meterflow.plans import append, load, publish, rebuild, repair, upkeep
from meterflow.queries.catalog import all_queries
from meterflow.session import build_session
from meterflow.sources.database import URL_SETTING
from meterflow.sources.delimited import write_delimited
from meterflow.sources.inputs import read_parquet
from meterflow.sources.landing import read_landing, stream_landing
from meterflow.sources.store import Store
from meterflow.streaming.ingest import ingest_stream
from meterflow.streaming.replay import run_available_now

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


def wall_clock(text: str) -> datetime:
    """Parse an ISO date or timestamp without a time zone, as the meters report it."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo is not None:
        raise ValueError(text)
    return timestamp


def _log_run(run: load.Run) -> None:
    totals = run.totals().asDict()
    log.info(
        "Run %s: %s", run.run_id, ", ".join(f"{name}={n}" for name, n in totals.items())
    )


def _open_database(store: Store, *, create: bool = False) -> publish.Published:
    return publish.Published.at(
        store.spark, store.spark.conf.get(URL_SETTING), create=create
    )


def _load(store: Store, args: Arguments) -> None:
    """Incrementally load each meter's landed responses and rebuild the affected days."""
    meters = read_parquet(store.spark, args.meters, "meters")
    options = {"initial_date": args.initial_date, "lookback": args.lookback}
    load_args = store, meters, args.landing, args.today
    if args.publish:
        _log_run(publish.load_and_publish(*load_args, _open_database(store), **options))
    else:
        _log_run(load.incremental_load(*load_args, **options))


def _backfill(store: Store, args: Arguments) -> None:
    """Drop the store's readings and slots, and load every meter from the initial date."""
    meters = read_parquet(store.spark, args.meters, "meters")
    _log_run(
        load.initial_backfill(
            store, meters, args.landing, args.today, args.initial_date
        )
    )


def _ingest(store: Store, args: Arguments) -> None:
    """Append the new readings of every landed response, without rebuilding."""
    append.ingest_landing(store, args.landing)


def _stream(store: Store, args: Arguments) -> None:
    """Stream landed responses into the raw and 30-minute tables."""
    responses = stream_landing(store.spark, args.landing, args.max_files)
    writer = ingest_stream(responses, store, resample=True)
    if args.every is None:
        run_available_now(writer, args.checkpoint)
    else:
        triggered_writer = writer.trigger(processingTime=args.every)
        triggered_writer.start(checkpointLocation=args.checkpoint).awaitTermination()


def _repair(store: Store, args: Arguments) -> None:
    """Reload the listed (meter_id, fetch_date) pairs."""
    requests = read_parquet(store.spark, args.requests, "repair_requests")
    responses = read_landing(store.spark, args.landing)
    outcomes = repair.repair_days(store, requests, responses, rebuild=args.rebuild)
    log.info("Repair: %s", outcomes.groupBy().sum().first().asDict())


def _quarantine(store: Store, args: Arguments) -> None:
    """Quarantine the landed responses that have no items."""
    repair.quarantine_responses(store, read_landing(store.spark, args.landing))


def _append(store: Store, args: Arguments) -> None:
    """Append typed readings, skipping existing ones and recording invalid ones."""
    readings = read_parquet(store.spark, args.readings, "staged_readings")
    outcomes = append.append_tolerant(store, readings, ["arrival_id"])
    log.info("Append: %s", dict(outcomes.groupBy("outcome").count().collect()))


def _correct(store: Store, args: Arguments) -> None:
    """Upsert corrected readings and rebuild the affected days."""
    readings = read_parquet(store.spark, args.readings, "staged_readings")
    append.upsert_corrections(store, readings, "arrival_id", rebuild=True)


def _migrate(store: Store, args: Arguments) -> None:
    """Append the legacy history table, reversing its multiplier."""
    history = read_parquet(store.spark, args.readings, "legacy_readings")
    log.info("Migrated %d readings", append.migrate_history(store, history).n_rows)


def _rebuild_all(store: Store, args: Arguments) -> None:
    """Rebuild the whole 30-minute table, day by day."""
    rebuild.rebuild_all(store.grid, store.raw.snapshot())


def _rebuild_range(store: Store, args: Arguments) -> None:
    """Rebuild a time range of the 30-minute table."""
    raw_df = store.raw.snapshot()
    populated_days = store.populated_days()
    rebuild.rebuild_range(store.grid, raw_df, args.start, args.end, populated_days)


def _rebuild_yesterday(store: Store, args: Arguments) -> None:
    """Rebuild yesterday's 30-minute rows."""
    rebuild.rebuild_yesterday(
        store.grid, store.raw.snapshot(), args.today, store.populated_days()
    )


def _process_rebuild_requests(store: Store, args: Arguments) -> None:
    """Process a queue of (request_id, meter_id, from_ts, to_ts) rebuild requests."""
    requests = read_parquet(store.spark, args.requests, "rebuild_requests")
    rebuild.rebuild_requested(
        store.grid, store.raw.snapshot(), requests, store.populated_days()
    )


def _delete_range(store: Store, args: Arguments) -> None:
    """Delete a time range from the 30-minute table."""
    rebuild.delete_range(store.grid, args.start, args.end)


def _compact(store: Store, args: Arguments) -> None:
    """Compact the small files that repeated loads leave in the raw table."""
    log.info("Compacted %d cells", len(upkeep.compact_store(store, args.file_bytes)))


def _archive(store: Store, args: Arguments) -> None:
    """Move old readings to another store, keeping each meter's latest one."""
    count = upkeep.archive_history(
        store, Store(store.spark, args.archive, shards=1), args.before
    )
    log.info("Archived %d readings", count)


def _export(store: Store, args: Arguments) -> None:
    """Write a time range of raw readings as tab-separated text."""
    write_delimited(store.raw.read_range(args.start, args.end), args.output)


def _publish(store: Store, args: Arguments) -> None:
    """Copy a time range of both tables to the database at spark.meterflow.jdbc.url."""
    database = _open_database(store, create=args.create)
    counts = publish.publish_range(store, database, args.start, args.end)
    log.info("Published %d new readings and %d slots", *counts)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of input tables."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


_OPTIONS = {
    "store": {"required": True, "help": "name of the store's database in the catalog"},
    "location": {"help": "folder of the database, if it has to be created"},
    "shards": {
        "type": int,
        "default": NUM_SHARDS,
        "help": "parts of a day in tables that are new",
    },
    "archive": {
        "required": True,
        "help": "name of the store that takes the old readings",
    },
    "before": {
        "required": True,
        "type": wall_clock,
        "help": "first instant that stays",
    },
    "file-bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "file size to merge towards",
    },
    "publish": {
        "action": "store_true",
        "help": "also send the changes to the database",
    },
    "meters": {"required": True, "help": "Parquet list of the meters to load"},
    "landing": {"required": True, "help": "folder of landed responses"},
    "requests": {"required": True, "help": "Parquet list of requests"},
    "readings": {"required": True, "help": "Parquet table of readings"},
    "today": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "default: %(default)s",
    },
    "initial-date": {
        "type": date.fromisoformat,
        "default": INITIAL_DATE,
        "help": "for new meters",
    },
    "lookback": {
        "type": int,
        "default": LOOKBACK_DAYS,
        "help": "days before the newest reading",
    },
    "start": {
        "required": True,
        "type": wall_clock,
        "help": "first instant of the range",
    },
    "end": {
        "required": True,
        "type": wall_clock,
        "help": "first instant after the range",
    },
    "output": {"required": True, "help": "new folder for the result"},
    "rebuild": {
        "action": "store_true",
        "help": "also rebuild the days that this changes",
    },
    "create": {"action": "store_true", "help": "create the database's tables first"},
    "checkpoint": {"required": True, "help": "shared folder for the stream's progress"},
    "every": {
        "help": "such as '5 minutes'; without it the stream stops when it has caught up"
    },
    "max-files": {"type": int, "help": "most landed files in one batch"},
}

_JOBS: dict[str, tuple[Callable[[Store, Arguments], None], Sequence[str]]] = {
    "load": (
        _load,
        ["meters", "landing", "today", "initial-date", "lookback", "publish"],
    ),
    "backfill": (_backfill, ["meters", "landing", "today", "initial-date"]),
    "ingest": (_ingest, ["landing"]),
    "stream": (_stream, ["landing", "checkpoint", "every", "max-files"]),
    "repair": (_repair, ["requests", "landing", "rebuild"]),
    "quarantine": (_quarantine, ["landing"]),
    "append": (_append, ["readings"]),
    "correct": (_correct, ["readings"]),
    "migrate": (_migrate, ["readings"]),
    "rebuild-all": (_rebuild_all, []),
    "rebuild-range": (_rebuild_range, ["start", "end"]),
    "rebuild-yesterday": (_rebuild_yesterday, ["today"]),
    "rebuild-requested": (_process_rebuild_requests, ["requests"]),
    "delete-range": (_delete_range, ["start", "end"]),
    "compact": (_compact, ["file-bytes"]),
    "archive": (_archive, ["archive", "before"]),
    "export": (_export, ["start", "end", "output"]),
    "publish": (_publish, ["start", "end", "create"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, options) in _JOBS.items():
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for option in ("store", "location", "shards", *options):
            command.add_argument(f"--{option}", **_OPTIONS[option])
    query = commands.add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--tables", required=True, help="folder of the input tables")
    query.add_argument(
        "--output", help="new folder for the result; by default it is previewed"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active session or a new one, with a persistent catalog for jobs."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterflow").setLevel(logging.INFO)
    catalog_conf = (
        {} if args.command == "query" else {"spark.sql.catalogImplementation": "hive"}
    )
    spark = SparkSession.getActiveSession() or build_session(settings=catalog_conf)
    if args.command == "query":
        _run_query(spark, args)
    else:
        job, _ = _JOBS[args.command]
        job(Store(spark, args.store, args.location), args)

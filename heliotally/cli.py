"""Energy accounting for fleets of grid-tied solar inverters."""

import argparse
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from typing import get_type_hints
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from heliotally.jobs import app_store, incremental, ingest, publish, repair, run_log
from heliotally.jobs.seamless import SeamlessJob
from heliotally.jobs.totals import STORED_TOTALS_SCHEMA, totals_table
from heliotally.operators.merge import RECORD_KEY
from heliotally.operators.report import daily_energy_report
from heliotally.plans.catalog import discover_queries
from heliotally.session import build_session
from heliotally.settings import DEFAULT_RULES, FIVE_MINUTE_RULES, Rules
from heliotally.sources import schemas
from heliotally.sources.keyed import KeyedConnectorTable, KeyedTable
from heliotally.sources.paged_log import open_log_table
from heliotally.sources.tables import Table
from heliotally.streaming.daily_energy import DailyEnergyStream
from heliotally.streaming.ingest import IngestDocumentsStream, MergeBatchesStream
from heliotally.streaming.job import StreamJob
from heliotally.streaming.late_corrections import LateCorrectionsStream
from heliotally.streaming.live_views import DistrictPowerStream, LatestStateStream
from heliotally.streaming.monitoring import CounterAlertsStream, OnlineSessionsStream

_FILE_FORMATS = ("parquet", "orc", "json")
_STREAMS = {
    "daily-energy": DailyEnergyStream,
    "late-corrections": LateCorrectionsStream,
    "counter-alerts": CounterAlertsStream,
    "ingest-documents": IngestDocumentsStream,
    "merge-batches": MergeBatchesStream,
    "latest-state": LatestStateStream,
    "district-power": DistrictPowerStream,
    "online-sessions": OnlineSessionsStream,
}


def _build_rules(args: Namespace, defaults: Rules = DEFAULT_RULES) -> Rules:
    given = {rule.name: getattr(args, rule.name) for rule in fields(Rules)}
    return replace(
        defaults, **{name: value for name, value in given.items() if value is not None}
    )


def _read_source(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    declared = schemas.SCHEMAS_BY_TABLE[table]
    return Table(
        spark, args.source, declared, args.source_format, dict(args.option)
    ).read()


def _read_telemetry(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.source_kind == "collection":
        source = args.source, args.source_format, dict(args.option)
        return ingest.read_collection(spark, *source, args.spelling)
    return _read_source(spark, args, "telemetry")


def _resolve_table(spark: SparkSession, args: Namespace, role: str) -> Table:
    """Where the totals or the log lie: in files, or behind a connector and its options."""
    path, connector, options = (
        getattr(args, role + end) for end in ("", "_connector", "_option")
    )
    if not (path or connector):
        raise SystemExit(f"give --{role} or --{role}-connector")
    if args.app_documents and not connector:
        return app_store.file_backed_collection(spark, path, args.format)
    return Table(
        spark, path, app_store.DOCUMENT_SCHEMA, connector or args.format, dict(options)
    )


def _open_totals_table(spark: SparkSession, args: Namespace) -> KeyedTable:
    place = _resolve_table(spark, args, "totals")
    if not (args.app_documents or args.totals_connector):
        return totals_table(spark, place.path, format=place.format)
    if not args.state:
        raise SystemExit("totals in a connector or as the app's documents need --state")
    if args.app_documents:
        return app_store.app_totals(place, args.state)
    address = place.path, STORED_TOTALS_SCHEMA, place.format, place.options
    return KeyedConnectorTable(
        spark, *address, key=RECORD_KEY, lease_path=f"{args.state}/_writers"
    )


def _open_log_table(spark: SparkSession, args: Namespace) -> Table:
    place = _resolve_table(spark, args, "log")
    if args.app_documents:
        return app_store.app_log(place)
    if args.log_connector:
        return place.with_schema(schemas.RUN_LOG)
    return open_log_table(spark, place.path, format=place.format)


def _finish_run(run: run_log.RunRecord) -> None:
    print(
        f"run {run.log_id}: {run.status}, {run.keys_written} keys, readings until {run.endtime}"
    )
    run.check()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the daily energy report of all telemetry to a new folder."""
    report = daily_energy_report(_read_telemetry(spark, args), _build_rules(args))
    publish.report_table(spark, args.output, args.format).create(report)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Do one scheduled run: read past the checkpoint, add to the totals and log it."""
    rules = _build_rules(args)
    totals = _open_totals_table(spark, args)
    log = _open_log_table(spark, args)
    run_date = args.run_date or args.clock.astimezone(ZoneInfo(rules.zone)).date()
    telemetry = _read_telemetry(spark, args)
    _finish_run(
        incremental.incremental_run(telemetry, totals, log, run_date, args.clock, rules)
    )


def _seamless_run(spark: SparkSession, args: Namespace) -> None:
    """Do one run that carries each device's last readings on to the next."""
    job = SeamlessJob(spark, args.folder, _build_rules(args, FIVE_MINUTE_RULES))
    run = job.run(_read_telemetry(spark, args), args.until, args.clock)
    if run is None:
        print(f"readings before {args.until} have been added already")
    else:
        _finish_run(run)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute a range of days and replace their stored totals."""
    telemetry = _read_telemetry(spark, args)
    totals = _open_totals_table(spark, args)
    incremental.backfill(
        telemetry, totals, args.first, args.last, args.clock, _build_rules(args)
    )


def _import_totals(spark: SparkSession, args: Namespace) -> None:
    """Create the totals table from existing daily metrics."""
    stored = _read_source(spark, args, "daily_metrics")
    totals_table(spark, args.totals, format=args.format).create(stored)


def _repair_totals(spark: SparkSession, args: Namespace) -> None:
    """Write mended daily metrics as a new totals table, and keep the rows that were changed."""
    stored = _read_source(spark, args, "daily_metrics")
    repaired = totals_table(spark, args.output, format=args.format)
    originals = Table(spark, args.originals, schemas.DAILY_METRICS, args.format)
    repair.repair_stored_totals(
        stored, repaired, originals, _build_rules(args).key_suffix
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Replace stored totals with the newest prepared row for their key."""
    keys = publish.upsert_batches(
        _read_source(spark, args, "metric_batches"), _open_totals_table(spark, args)
    )
    print(f"{keys.count()} keys written")


def _append_log(spark: SparkSession, args: Namespace) -> None:
    """Append another host's log entries, setting aside those with unreadable times."""
    log = open_log_table(spark, args.log, run_log.SHARED_LOG_SCHEMA, args.format)
    rejected = Table(spark, args.rejected, run_log.REJECTED_ENTRIES_SCHEMA, args.format)
    run_log.append_run_log(_read_source(spark, args, "pending_logs"), log, rejected)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write daily totals to a new folder as JSON documents for the app's store."""
    stored = _read_source(spark, args, "daily_metrics")
    publish.export_metric_documents(stored, args.output, _build_rules(args).key_suffix)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Lay telemetry out by local day, replacing days that the archive already has."""
    archive = ingest.archive_table(spark, args.archive, args.format)
    ingest.archive_telemetry(_read_telemetry(spark, args), archive)


def _load_documents(spark: SparkSession, args: Namespace) -> None:
    """Append the raw messages whose readings the archive lacks."""
    archive = ingest.archive_table(spark, args.archive, args.format)
    count = ingest.append_new_readings(
        _read_source(spark, args, "telemetry_docs"), archive
    )
    print(f"{count} readings appended")


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV exports of readings into a new table, going by a list of time spellings."""
    typed = Table(spark, args.output, ingest.IMPORTED_READINGS_SCHEMA, args.format)
    print(
        f"{ingest.import_csv_readings(args.source, typed, args.spelling)} times were unreadable"
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Split telemetry into a new table of sound readings and a quarantine."""
    clean = Table(spark, args.output, schemas.TELEMETRY, args.format)
    quarantine = Table(
        spark, args.quarantine, schemas.QUARANTINED_READINGS, args.format
    )
    ingest.validate_readings(_read_telemetry(spark, args), clean, quarantine)


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job = _STREAMS[args.name]
    if job is DistrictPowerStream:
        if not args.devices:
            raise SystemExit("district-power needs --devices")
        return job(
            spark, args.folder, Table(spark, args.devices, schemas.DEVICES).read()
        )
    if job in (DailyEnergyStream, LateCorrectionsStream, CounterAlertsStream):
        return job(spark, args.folder, _build_rules(args, FIVE_MINUTE_RULES))
    return job(spark, args.folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files that appear in the source folder."""
    job = _build_stream_job(spark, args)
    if args.opening_totals and isinstance(job, MergeBatchesStream):
        job.open_with(Table(spark, args.opening_totals, schemas.DAILY_METRICS).read())
    inbox = Table(
        spark, args.source, job.source_schema, args.source_format, dict(args.option)
    )
    job.start(
        inbox.read_stream(), None if args.until_done else args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables, and write its result or show the first rows."""
    query = discover_queries()[args.name]
    result = query(spark, args.data, **_parse_query_arguments(query, dict(args.set)))
    if args.output:
        Table(spark, args.output, result.schema, args.format).create(result)
    else:
        result.show(truncate=40)


def _parse_query_arguments(query: Callable, given: dict[str, str]) -> dict[str, object]:
    """A query's own parameters. Its dates and clocks must be given, as they depend on the data."""
    readers = {
        float: float,
        date: date.fromisoformat,
        datetime: _instant,
        Sequence[datetime]: lambda text: [_instant(part) for part in text.split(",")],
    }
    kinds = {
        name: kind for name, kind in get_type_hints(query).items() if kind in readers
    }
    required = {name for name, kind in kinds.items() if kind is not float}
    if not required <= given.keys() <= kinds.keys():
        usage = " ".join(
            f"--set {name}=<{kind.__name__.lower()}>" for name, kind in kinds.items()
        )
        raise SystemExit(f"{query.__name__} takes {usage or 'no --set'}")
    return {name: readers[kinds[name]](text) for name, text in given.items()}


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    if instant.tzinfo is None:
        raise argparse.ArgumentTypeError(f"{text} needs a zone, such as Z or +05:30")
    return instant


def _option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parent_parsers() -> dict[str, ArgumentParser]:
    groups = ("source", "kind", "spelling", "format", "totals", "log", "rules", "clock")
    shared = {name: ArgumentParser(add_help=False) for name in groups}
    add = shared["source"].add_argument
    add(
        "--source",
        required=True,
        help="path of the input; empty for a connector without paths",
    )
    add(
        "--source-format",
        default="parquet",
        help="any Spark data source (default: parquet)",
    )
    add(
        "--option",
        type=_option,
        action="append",
        default=[],
        help="NAME=VALUE for the source",
    )
    shared["kind"].add_argument(
        "--source-kind",
        choices=("table", "collection"),
        default="table",
        help="a collection has the devices' own field names: Topic, createdAt and so on",
    )
    shared["spelling"].add_argument(
        "--spelling",
        action="append",
        default=[],
        help="of times in text, such as MM/dd/yyyy HH:mm",
    )
    for role in ("totals", "log"):
        add = shared[role].add_argument
        add(f"--{role}", default="", metavar="PATH")
        add(
            f"--{role}-connector",
            metavar="FORMAT",
            help="a Spark data source in place of files",
        )
        add(
            f"--{role}-option",
            type=_option,
            action="append",
            default=[],
            metavar="NAME=VALUE",
        )
    add = shared["totals"].add_argument
    add(
        "--app-documents",
        action="store_true",
        help="use the app's field names: Topic, key, ...",
    )
    add(
        "--state",
        metavar="PATH",
        help="a shared folder for what such a store cannot hold",
    )
    shared["format"].add_argument(
        "--format", choices=_FILE_FORMATS, default="parquet", help="of written tables"
    )
    shared["clock"].add_argument(
        "--clock",
        type=_instant,
        default=datetime.now(UTC),
        help="time of the run (default: now)",
    )
    rules = shared["rules"].add_argument_group("rules of the energy calculation")
    for rule in fields(Rules):
        kind = float if rule.default is None else type(rule.default)
        flag = "--" + rule.name.replace("_", "-")
        rules.add_argument(
            flag, type=kind, help=f"default: {rule.default or 'detected, or 300'}"
        )
    return shared


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="heliotally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    commands = parser.add_subparsers(required=True)
    shared = _build_parent_parsers()

    def command(action: Callable, groups: str, *locations: str) -> Callable:
        name = action.__name__.strip("_").replace("_", "-")
        parents = [shared[group] for group in groups.split()]
        about = {"help": action.__doc__, "description": action.__doc__}
        subparser = commands.add_parser(name, parents=parents, **about)
        subparser.set_defaults(action=action)
        for location in locations:
            subparser.add_argument(location, required=True, metavar="PATH")
        return subparser.add_argument

    command(_report, "source kind spelling format rules", "--output")
    add = command(_run, "source kind spelling format totals log rules clock")
    add("--run-date", type=date.fromisoformat, help="default: the clock's local date")
    add = command(_seamless_run, "source kind spelling rules clock", "--folder")
    add(
        "--until",
        type=_instant,
        required=True,
        help="take the readings before this time",
    )
    add = command(_backfill, "source kind spelling format totals rules clock")
    add("--first", type=date.fromisoformat, required=True, help="first local date")
    add("--last", type=date.fromisoformat, required=True, help="last local date")
    command(_import_totals, "source format", "--totals")
    command(_repair_totals, "source format rules", "--output", "--originals")
    command(_upsert, "source format totals")
    command(_append_log, "source format", "--log", "--rejected")
    command(_export, "source rules", "--output")
    command(_archive, "source kind spelling format", "--archive")
    command(_load_documents, "source format", "--archive")
    command(_import_csv, "spelling format", "--source", "--output")
    command(_validate, "source kind spelling format", "--output", "--quarantine")
    add = command(_stream, "source rules", "--folder")
    add("name", choices=_STREAMS)
    add(
        "--every",
        default="10 minutes",
        help="time between deliveries (default: 10 minutes)",
    )
    add("--until-done", action="store_true", help="stop once the input is used up")
    add("--devices", metavar="PATH", help="the device register, for district-power")
    add(
        "--opening-totals",
        metavar="PATH",
        help="daily metrics, for merge-batches' first start",
    )
    add = command(_query, "format", "--data")
    add(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of those listed by 'queries'",
    )
    add(
        "--set",
        type=_option,
        action="append",
        default=[],
        help="NAME=VALUE for a date or clock",
    )
    add("--output", metavar="PATH", help="a new folder for the result")
    commands.add_parser("queries", help="List the named queries.").set_defaults(
        action=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failed job raises, so the process ends with an error status."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, query in discover_queries().items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("heliotally").setLevel(logging.INFO)
    args.action(build_session(args.master), args)

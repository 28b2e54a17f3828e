"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tallymart.functions.times import day_range
from tallymart.plans import (
    csv_load,
    derived_tables,
    imports,
    incremental,
    maintenance,
    mart,
    raw_load,
    routes,
)
from tallymart.plans.erasure import erase_accounts
from tallymart.plans.operation_state import OPERATION_STATE, merge_status_reports
from tallymart.plans.reports import replace_and_report
from tallymart.queries.catalog import all_queries
from tallymart.schemas import RATES, REPORTING_CURRENCY, TRANSACTIONS
from tallymart.session import build_session
from tallymart.sources.database_layers import DatabaseLayers
from tallymart.sources.dataset import Dataset
from tallymart.sources.jdbc import DEFAULT_BATCH_SIZE, Database
from tallymart.sources.topic import ArchivedTopic, KafkaTopic, MessageSource
from tallymart.sources.warehouse import (
    LAYERS,
    MART,
    RAW,
    STAGING,
    Warehouse,
    create_layers,
)
from tallymart.streaming import ingest, monitors, rates, sessions, turnover
from tallymart.streaming.runner import StreamSettings

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "raw": ingest.stream_to_raw,
    "staging": ingest.stream_to_staging,
    "dead-letters": ingest.stream_dead_letters,
    "distinct-transactions": ingest.stream_distinct_transactions,
    "global-metrics": turnover.stream_global_metrics,
    "hourly-turnover": turnover.stream_hourly_turnover,
    "latest-rates": rates.stream_latest_rates,
    "rate-enrichment": rates.stream_rate_enrichment,
    "message-counts": monitors.stream_message_counts,
    "operation-progress": monitors.stream_operation_progress,
    "velocity-alerts": monitors.stream_velocity_alerts,
    "account-sessions": sessions.stream_account_sessions,
}
DERIVED_TABLES = {
    derived_tables.RATE_CALENDAR.name: (derived_tables.write_rate_calendar, RATES),
    derived_tables.STATUS_HISTORY.name: (
        derived_tables.write_status_history,
        TRANSACTIONS,
    ),
    derived_tables.SENDER_SKETCHES.name: (
        derived_tables.write_sender_sketches,
        TRANSACTIONS,
    ),
    OPERATION_STATE.table.name: (merge_status_reports, TRANSACTIONS),
}
DAILY_TABLES = {spec.name: spec for spec in (*LAYERS, rates.RECEIVED_QUOTES)}
UPSERT_TABLES = {
    spec.table.name: spec
    for spec in (
        OPERATION_STATE,
        turnover.RUNNING_TOTALS,
        turnover.HOURLY_TURNOVER,
        rates.LATEST_RATES,
        rates.ENRICHED_PAYMENTS,
        monitors.MESSAGE_COUNTS,
        monitors.OPERATION_PROGRESS,
        monitors.VELOCITY_ALERTS,
        sessions.ACCOUNT_SESSIONS,
    )
}

Arguments = argparse.Namespace


def init(spark: SparkSession, args: Arguments) -> None:
    """Create the raw, staging and mart tables."""
    create_layers(spark, args.warehouse, args.reset, args.database)


def import_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Fill the raw and staging tables from Parquet snapshots."""
    imports.import_snapshots(
        _create_warehouse(spark, args),
        Dataset(spark, args.data_dir),
        clustered=args.clustered,
    )


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the message topic."""
    STREAM_JOBS[args.job](
        _create_warehouse(spark, args),
        _create_message_source(args),
        _build_stream_settings(args),
    ).awaitTermination()


def stream_to_database(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the raw or the staging tables of an SQL database."""
    database = Database(
        args.jdbc_url, _read_credentials(args.database_login_file), args.batch_size
    )
    STREAM_JOBS[args.layer](
        DatabaseLayers(spark, database),
        _create_message_source(args),
        _build_stream_settings(args),
    ).awaitTermination()


def watch_csv(spark: SparkSession, args: Arguments) -> None:
    """Load transaction files as they land in a folder."""
    ingest.stream_csv_arrivals(
        _create_warehouse(spark, args), args.folder, _build_stream_settings(args)
    ).awaitTermination()


def load_raw(spark: SparkSession, args: Arguments) -> None:
    """Replace run dates in staging from the raw layer, which may also be kept in an SQL database."""
    raw = None
    if args.jdbc_url:
        raw = {
            kind: _database(args).read_raw(spark, spec.name)
            for kind, spec in RAW.items()
        }
    raw_load.raw_to_staging(_create_warehouse(spark, args), args.first, args.last, raw)


def load_csv(spark: SparkSession, args: Arguments) -> None:
    """Add new rates and replace run dates in staging from the CSV export."""
    csv_load.csv_to_staging(
        _create_warehouse(spark, args), args.folder, args.first, args.last
    )


def refresh_mart(spark: SparkSession, args: Arguments) -> None:
    """Replace run dates in the mart from staging."""
    mart.refresh_global_metrics(
        _create_warehouse(spark, args), args.first, args.last, args.target
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Take run dates through staging to the mart, from the raw layer or from a CSV folder."""
    if args.folder:
        routes.backfill_from_csv(
            _create_warehouse(spark, args),
            args.folder,
            args.first,
            args.last,
            args.target,
        )
    else:
        routes.backfill_from_raw(
            _create_warehouse(spark, args), args.first, args.last, args.target
        )


def load_new(spark: SparkSession, args: Arguments) -> None:
    """Take the raw rows stored since the last such run to the mart."""
    incremental.load_new_raw_rows(
        _create_warehouse(spark, args), args.stored_before, args.target
    )


def derive(spark: SparkSession, args: Arguments) -> None:
    """Bring a table that is derived from staging up to date."""
    warehouse = _create_warehouse(spark, args)
    write, kind = DERIVED_TABLES[args.table]
    write(warehouse, warehouse.read_staging(kind))


def quarantine(spark: SparkSession, args: Arguments) -> None:
    """Sweep the raw layer for unloadable rows, and optionally store mended copies of them."""
    warehouse = _create_warehouse(spark, args)
    raw_load.quarantine_raw(warehouse)
    if args.replay:
        raw_load.replay_quarantine(warehouse)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge a table's small files, and drop the superseded rows of an upsert table."""
    if args.table in UPSERT_TABLES:
        _create_warehouse(spark, args).upsert_table(UPSERT_TABLES[args.table]).compact()
    else:
        maintenance.compact(
            _create_warehouse(spark, args).table(DAILY_TABLES[args.table]), args.before
        )


def dedupe(spark: SparkSession, args: Arguments) -> None:
    """Keep one copy of each repeated staging transaction on the run dates."""
    maintenance.dedupe_staging(_create_warehouse(spark, args), args.first, args.last)


def erase(spark: SparkSession, args: Arguments) -> None:
    """Remove the transactions of accounts from the warehouse, and restate the mart days that they touched."""
    requests = spark.read.parquet(args.requests) if args.requests else args.account
    erase_accounts(_create_warehouse(spark, args), requests, args.target)


def export(spark: SparkSession, args: Arguments) -> None:
    """Copy days of a layer (raw by load day) to an SQL database. Repeating it leaves one copy of each day."""
    warehouse = _create_warehouse(spark, args)
    database = _database(args)
    days = day_range(args.first, args.last)
    if args.layer == "raw":
        for spec in RAW.values():
            database.append_raw(warehouse.table(spec).read(days), spec.name)
        return
    copies = DatabaseLayers(spark, database)
    for spec in STAGING.values() if args.layer == "staging" else [MART]:
        replace_and_report(copies.table(spec), warehouse.table(spec).read(days), days)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a report, or rehearse a job, on a folder of snapshots or on a warehouse's location."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"tallymart {args.command}"),
            args,
        )
    except Exception as error:
        log.error("ALERT: %s failed with %s", args.command, type(error).__name__)
        raise


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    warehouse, days, target, streaming, topic = _build_option_groups()

    def add(
        run: Callable[[SparkSession, Arguments], None], *groups: argparse.ArgumentParser
    ):
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=groups, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        return command.add_argument

    add(init, warehouse)(
        "--reset",
        action="store_true",
        help="drop all five tables with their rows first",
    )
    option = add(import_snapshots, warehouse)
    option("--data-dir", required=True, help="folder of the snapshots")
    option(
        "--clustered",
        action="store_true",
        help="spread rows over files by the tables' keys",
    )
    add(stream, warehouse, streaming, topic)("job", choices=STREAM_JOBS)
    second_login = _database_options(
        required=True, login_option="--database-login-file"
    )
    add(stream_to_database, streaming, topic, second_login)(
        "layer", choices=["raw", "staging"]
    )
    add(watch_csv, warehouse, streaming)(
        "--folder", required=True, help="folder that the files land in"
    )
    add(load_raw, warehouse, days, _database_options(required=False))
    add(load_csv, warehouse, days)(
        "--folder", required=True, help="folder of the CSV export"
    )
    add(refresh_mart, warehouse, days, target)
    add(backfill, warehouse, days, target)(
        "--folder", help="folder of the CSV export; default: use the raw layer"
    )
    add(load_new, warehouse, target)(
        "--stored-before", type=datetime.fromisoformat, required=True, metavar="TIME"
    )
    add(derive, warehouse)("table", choices=DERIVED_TABLES)
    add(quarantine, warehouse)(
        "--replay",
        action="store_true",
        help="store what can be mended in the raw layer",
    )
    option = add(compact, warehouse)
    option("table", choices=[*DAILY_TABLES, *UPSERT_TABLES])
    option(
        "--before",
        type=date.fromisoformat,
        help="spare this day and later ones, which a stream may be writing",
    )
    add(dedupe, warehouse, days)
    whose = argparse.ArgumentParser(add_help=False)
    either = whose.add_mutually_exclusive_group(required=True)
    either.add_argument("--account", type=int, help="number of the account")
    either.add_argument(
        "--requests", help="Parquet table of requests, with the column account_number"
    )
    add(erase, warehouse, target, whose)
    add(export, warehouse, days, _database_options(required=True))(
        "layer", choices=["raw", "staging", "mart"]
    )
    option = add(query)
    option("name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s")
    option(
        "--data-dir",
        required=True,
        help="folder of the snapshots, or a warehouse's location",
    )
    option(
        "--output",
        help="new folder to write the result to as Parquet; default: show its first rows",
    )
    return parser


def _build_option_groups() -> list[argparse.ArgumentParser]:
    groups = warehouse, days, target, streaming, topic = [
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    ]
    warehouse.add_argument("--warehouse", required=True, help="location of the tables")
    warehouse.add_argument(
        "--database", help="name to register the tables under in Spark's catalog"
    )
    days.add_argument(
        "--first",
        type=date.fromisoformat,
        required=True,
        help="run date, or the first of a range",
    )
    days.add_argument(
        "--last", type=date.fromisoformat, help="last run date of a range"
    )
    target.add_argument(
        "--target",
        type=int,
        default=REPORTING_CURRENCY,
        help="reporting currency (%(default)s)",
    )
    streaming.add_argument(
        "--checkpoint", required=True, help="shared folder of this job's own"
    )
    streaming.add_argument(
        "--interval",
        default=StreamSettings.interval,
        help="between batches (%(default)s)",
    )
    streaming.add_argument(
        "--drain", action="store_true", help="stop after catching up"
    )
    where = topic.add_mutually_exclusive_group(required=True)
    where.add_argument("--kafka", nargs=2, metavar=("BROKERS", "TOPIC"))
    where.add_argument(
        "--archive", help="Parquet file or folder of messages to read instead of Kafka"
    )
    topic.add_argument(
        "--login-file",
        type=Path,
        help="JSON object with user, password and ca_file for Kafka",
    )
    return groups


def _database_options(
    required: bool, login_option: str = "--login-file"
) -> argparse.ArgumentParser:
    group = argparse.ArgumentParser(add_help=False)
    group.add_argument(
        "--jdbc-url", required=required, help="address of the SQL database"
    )
    group.add_argument(
        login_option,
        type=Path,
        help="JSON object of connection properties, such as the user",
    )
    group.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="rows per insert or fetch",
    )
    return group


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.database)


def _build_stream_settings(args: Arguments) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.drain)


def _create_message_source(args: Arguments) -> MessageSource:
    return (
        ArchivedTopic(args.archive)
        if args.archive
        else KafkaTopic(*args.kafka, **_read_credentials(args.login_file))
    )


def _database(args: Arguments) -> Database:
    return Database(args.jdbc_url, _read_credentials(args.login_file), args.batch_size)


def _read_credentials(file: Path | None) -> dict[str, str]:
    """Logins come from a file, so that they show up neither in the process list nor in a scheduler's log."""
    return json.loads(file.read_text()) if file else {}

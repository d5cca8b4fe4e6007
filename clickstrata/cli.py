"""The command line: one command per job that a scheduler or an operator starts."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from clickstrata.backup.backup_set import BackupSet
from clickstrata.bronze.ingest import ingest_landing_folder
from clickstrata.bronze.schema import BRONZE_TABLE
from clickstrata.catalog.scans import scan_report
from clickstrata.jobs import all_jobs
from clickstrata.medallion.chain import Medallion
from clickstrata.medallion.recovery import (
    replay_quarantine_to_gold,
    restore_and_catch_up,
)
from clickstrata.medallion.reload import reload_users
from clickstrata.privacy.publish import register_reader_views
from clickstrata.session import build_session
from clickstrata.silver.compaction import MIN_RUNS, compact_days
from clickstrata.silver.quality import quarantine_table
from clickstrata.silver.table import SILVER_TABLE
from clickstrata.sources.tables import Table
from clickstrata.sources.warehouse import Warehouse

LAYERS = ("bronze", "silver", "gold")
MAX_DISPLAY_ROWS = 50
STATUS_INTERVAL_SECONDS = 60


def _instant(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=timezone.utc)


# How a job's parameter is read from text, by the type of its default.
_PARAMETER_PARSERS = {int: int, str: str, date: date.fromisoformat, datetime: _instant}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_layer_schemas(options: Namespace) -> dict[str, str]:
    return {layer: getattr(options, f"{layer}_schema") for layer in LAYERS}


def _build_medallion(spark: SparkSession, options: Namespace) -> Medallion:
    return Medallion(
        Warehouse(spark, options.warehouse),
        **_get_layer_schemas(options),
        publishes=True,
    )


def _read_users(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        Warehouse(spark, options.warehouse)
        .table(options.bronze_schema, "dim_users")
        .read()
    )


def _table(spark: SparkSession, options: Namespace) -> Table:
    schema, _, name = options.table.partition(".")
    table = Warehouse(spark, options.warehouse).table(schema, name)
    if not table.exists():
        raise SystemExit(f"There is no table {options.table} in {options.warehouse}.")
    return table


def run(spark: SparkSession, options: Namespace) -> object:
    """Run one of the jobs that `jobs` lists, on a data folder or on a warehouse."""
    job = all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    given = {"warehouse": options.warehouse} if "warehouse" in parameters else {}
    for name, _, text in (assignment.partition("=") for assignment in options.set):
        read = (
            _PARAMETER_PARSERS.get(type(parameters[name].default))
            if name in parameters
            else None
        )
        if read is None:
            raise SystemExit(f"{options.job} has no parameter {name} to set.")
        given[name] = read(text)
    rows = job(spark, options.data_dir, **given)
    return rows.write.parquet(options.output) if options.output else rows


def users(spark: SparkSession, options: Namespace) -> object:
    """Load a full Parquet extract of the users, publish it masked, and refresh the attributes in silver."""
    extract = spark.read.parquet(options.extract)
    warehouse = Warehouse(spark, options.warehouse)
    return reload_users(
        extract, warehouse, options.bronze_schema, options.silver_schema
    )


def ingest(spark: SparkSession, options: Namespace) -> object:
    """Take the new files of a landing folder into bronze, and no further."""
    bronze = Warehouse(spark, options.warehouse).table(
        options.bronze_schema, BRONZE_TABLE
    )
    query = ingest_landing_folder(options.landing, bronze, options.continuous)
    return query.awaitTermination() if query else {"bronze_version": bronze.version()}


def chain(spark: SparkSession, options: Namespace) -> object:
    """Carry the new files of a landing folder through bronze and silver to gold."""
    medallion = _build_medallion(spark, options)
    medallion.run(options.landing, _read_users(spark, options))
    return medallion.silver.commit().figures


def replay(spark: SparkSession, options: Namespace) -> object:
    """Repair the quarantined rows, and carry those that now pass into silver and gold."""
    quarantine = quarantine_table(
        Warehouse(spark, options.warehouse), options.silver_schema
    )
    return (
        replay_quarantine_to_gold(
            _build_medallion(spark, options), quarantine, _read_users(spark, options)
        )
        .groupBy("outcome")
        .count()
    )


def recover(spark: SparkSession, options: Namespace) -> object:
    """Restore silver and gold from their backups, and redo the bronze rows that came since."""
    backups = BackupSet(
        Warehouse(spark, options.warehouse), schemas=_get_layer_schemas(options)
    )
    metrics = restore_and_catch_up(
        _build_medallion(spark, options), backups, _read_users(spark, options)
    )
    return (
        metrics.groupBy("event_date")
        .sum("restored_events", "redone_events")
        .orderBy("event_date", ascending=False)
    )


def backup(spark: SparkSession, options: Namespace) -> object:
    """Create, verify, list, sync, restore or stream the backups of silver and gold; `run` does the first four."""
    backups = BackupSet(
        Warehouse(spark, options.warehouse), schemas=_get_layer_schemas(options)
    )

    def stream_until_interrupted() -> None:
        try:
            print(backups.start_streams())
            while backups.streams() and not spark.streams.awaitAnyTermination(
                STATUS_INTERVAL_SECONDS
            ):
                print(backups.stream_status())
        finally:
            backups.stop_streams()

    steps = {
        "run": backups.run,
        "create": backups.create,
        "verify": backups.verify,
        "list": backups.listing,
        "sync": backups.sync,
        "restore": lambda: backups.restore(options.only),
        "stream": stream_until_interrupted,
    }
    return steps[options.step]()


def history(spark: SparkSession, options: Namespace) -> object:
    """Show the versions of a table, newest first."""
    return _table(spark, options).history().orderBy("version", ascending=False)


def rollback(spark: SparkSession, options: Namespace) -> object:
    """Show what going back to a version or a time would do to a table, and do it only with --approve."""
    table = _table(spark, options)
    version = (
        options.version if options.time is None else table.version_at(options.time)
    )
    plan = {
        "target_version": version,
        "rows_now": table.read().count(),
        "rows_then": table.read(version).count(),
    }
    return (
        {**plan, "new_version": table.roll_back(version).version}
        if options.approve
        else plan
    )


def compact(spark: SparkSession, options: Namespace) -> object:
    """Rewrite the days of a table that several runs have added files to."""
    if options.table == f"{options.silver_schema}.{SILVER_TABLE}":
        return (
            compact_days(_table(spark, options), options.min_runs)
            .filter("is_compacted")
            .orderBy("event_date")
        )
    return {"rewritten_days": _table(spark, options).compact()}


def sql(spark: SparkSession, options: Namespace) -> object:
    """Run a query over a warehouse, whose user attributes it sees masked; --measure reports its cost instead."""
    register_reader_views(Warehouse(spark, options.warehouse), options.bronze_schema)
    _build_medallion(spark, options).publish()
    return (
        scan_report(spark, {options.measure: options.query})
        if options.measure
        else spark.sql(options.query)
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each leaves its function in `command`."""
    parser = ArgumentParser(
        prog="clickstrata", description="A clickstream lakehouse on plain PySpark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not on a cluster",
    )
    for layer in LAYERS:
        parser.add_argument(
            f"--{layer}-schema", default=layer, metavar="NAME", help=f"default: {layer}"
        )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser(
        "jobs", help="List the jobs that `run` can start."
    ).set_defaults(command=None)

    def add(command: Callable, *positionals: str) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__,
            help=_get_doc_summary(command),
            description=_get_doc_summary(command),
        )
        subparser.set_defaults(command=command)
        for name in positionals:
            subparser.add_argument(
                name, help="SCHEMA.NAME" if name == "table" else None
            )
        return subparser

    running = add(run)
    running.add_argument("job", choices=all_jobs(), metavar="job")
    running.add_argument("data_dir")
    running.add_argument(
        "--warehouse",
        help="where the job keeps its tables; default: a fresh scratch folder",
    )
    running.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    running.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    add(users, "warehouse", "extract")
    add(ingest, "warehouse", "landing").add_argument(
        "--continuous", action="store_true", help="run until stopped"
    )
    add(chain, "warehouse", "landing")
    add(replay, "warehouse")
    add(recover, "warehouse")

    backing_up = add(backup, "warehouse")
    backing_up.add_argument(
        "step", choices=("run", "create", "verify", "list", "sync", "restore", "stream")
    )
    backing_up.add_argument("--only", metavar="TABLE", help="restore just this table")

    add(history, "warehouse", "table")
    rolling_back = add(rollback, "warehouse", "table")
    target = rolling_back.add_mutually_exclusive_group(required=True)
    target.add_argument("--version", type=int)
    target.add_argument("--time", type=_instant, help="ISO 8601, by default in UTC")
    rolling_back.add_argument("--approve", action="store_true")

    add(compact, "warehouse", "table").add_argument(
        "--min-runs", type=int, default=MIN_RUNS, help="for silver's days"
    )
    add(sql, "warehouse", "query").add_argument(
        "--measure", nargs="?", const="query", metavar="TEST_NAME"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print its outcome."""
    options = build_parser().parse_args(arguments)
    if options.command is None:
        print(
            "\n".join(
                f"{name:32} {_get_doc_summary(job)}" for name, job in all_jobs().items()
            )
        )
        return
    outcome = options.command(build_session(options.local), options)
    if isinstance(outcome, DataFrame):
        outcome.show(MAX_DISPLAY_ROWS, truncate=False)
    elif outcome is not None:
        print(outcome)

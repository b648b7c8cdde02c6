"""Command-line interface. See ``python -m pegflow --help``."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from pegflow.catalog import QUERIES
from pegflow.config import SEGMENTS, Load, Lookback, Scope
from pegflow.jobs import (
    backfills,
    briefs,
    daily_run,
    dashboard,
    exports,
    incremental,
    warehouse,
)
from pegflow.session import build_session
from pegflow.sources.csv_files import write_csv_folder
from pegflow.sources.raw import read_source
from pegflow.sources.schemas import REGISTRY_TABLE
from pegflow.sources.scratch import LOCAL_SCRATCH_ENV_VAR
from pegflow.streaming.runner import Pace


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OPTIONS = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of the names that 'list' prints",
    },
    "file": {
        "type": Path,
        "help": "SQL that names marts in braces, such as {stablecoin_daily_flows}",
    },
    "table": {"help": "name of a table in the target"},
    "--source": {"help": "folder of the raw Parquet tables, or catalog:<namespace>"},
    "--target": {"help": "folder of the stored tables"},
    "--namespace": {"help": "catalog namespace of the views"},
    "--registry-csv": {"help": "CSV file of the monitored assets"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the date the lookback counts back from; default today, UTC",
    },
    "--lookback-days": {"type": int, "default": 30},
    "--load-no": {"type": int, "help": "number of the load"},
    "--since": {
        "type": _instant,
        "help": "ingestion time at which the load begins; leave out for the first",
    },
    "--before": {
        "type": _instant,
        "help": "ingestion time at which the next load will begin",
    },
    "--input": {"help": "folder of the four exported CSV files"},
    "--queries": {
        "help": "folder of export_*.sql files to run in place of the four standard exports"
    },
    "--output": {"help": "folder to write to"},
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--start": {"type": date.fromisoformat, "help": "first date"},
    "--end": {"type": date.fromisoformat, "help": "last date"},
    "--symbols": {
        "nargs": "+",
        "type": str.upper,
        "default": (),
        "help": "asset symbols; default all",
    },
    "--symbol": {"help": "the asset whose holders are listed"},
    "--segment": {"choices": SEGMENTS, "default": "All"},
    "-k": {"type": int, "help": "length of a top list, or least degree in the core"},
    "--interval": {
        "help": "keep a stream running, with a batch this often, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "default": Pace.files_per_batch,
        "help": "most files in a stream's batch",
    },
}
_WINDOW_OPTIONS = "--as-of --lookback-days"
_SCOPE_OPTIONS = "--start --end --symbols --segment"


def _lookback_from_args(args: Namespace) -> Lookback:
    return (
        Lookback(args.as_of, args.lookback_days)
        if args.as_of
        else Lookback.ending_today(args.lookback_days)
    )


def _scope_from_args(args: Namespace) -> Scope:
    return Scope(args.start, args.end, tuple(args.symbols), args.segment)


def _write_or_preview(df: DataFrame, args: Namespace) -> None:
    """Write all rows to a new ``--output`` directory, or print a preview if none is given."""
    if not args.output:
        df.show(50, truncate=False)
    elif args.format == "csv":
        write_csv_folder(df, args.output)
    else:
        df.write.parquet(args.output)


def run(spark: SparkSession, args: Namespace) -> None:
    """Build and export the marts and write the brief, resuming any incomplete run."""
    job = daily_run.DailyRun(spark, args.source, args.target, args.registry_csv)
    job.attempt(args.as_of, args.lookback_days)
    job.artifacts().show(truncate=False)


def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four marts and run the checks, using the stored registry unless another is given."""
    warehouse.warehouse_build(
        spark, args.source, args.target, _lookback_from_args(args), args.registry_csv
    ).show(truncate=False)


def update(spark: SparkSession, args: Namespace) -> None:
    """Apply a numbered incremental load of transfers to the flows and wallet marts, unless already applied."""
    load = Load(args.load_no, _lookback_from_args(args), args.since, args.before)
    incremental.update_marts(spark, args.source, args.target, load)


def load_registry(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored registry with a CSV file (--registry-csv) or with a source's own (--source)."""
    if bool(args.registry_csv) == bool(args.source):
        raise SystemExit("give either --registry-csv or --source")
    if args.source:
        warehouse.replace_registry(
            read_source(spark, args.source, REGISTRY_TABLE), args.target
        ).show(truncate=False)
    else:
        warehouse.load_registry(spark, args.registry_csv, args.target).show(
            truncate=False
        )


def edit_registry(spark: SparkSession, args: Namespace) -> None:
    """Apply a source's requested edits to the stored registry."""
    backfills.edit_registry(spark, args.source, args.target).show(truncate=False)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the stored marts as catalog views that stay in sync with later builds and updates."""
    warehouse.Warehouse(spark, args.target).publish(args.namespace)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored marts as four CSV files, or one file per saved query."""
    if args.queries:
        exports.export_saved_queries(spark, args.queries, args.target, args.output)
    else:
        exports.export_marts(spark, args.target, args.output)


def brief(spark: SparkSession, args: Namespace) -> None:
    """Write the Markdown brief and the JSON context pack from the CSV files."""
    briefs.write_brief(spark, args.input, args.output)


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard panels and brief for a scope, from stored marts (--target) or CSV files (--input)."""
    if bool(args.target) == bool(args.input):
        raise SystemExit("give either --target or --input")
    if args.input:
        marts = exports.read_edited_exports(spark, args.input)
    else:
        marts = warehouse.Warehouse(spark, args.target).marts()
    if briefs.write_scoped_brief(marts, _scope_from_args(args), args.output).isEmpty():
        raise SystemExit("nothing to report")
    dashboard.write_dashboard(marts, _scope_from_args(args), args.output, args.k or 25)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the network mart for the incomplete dates in a range."""
    days = backfills.NetworkHistory(spark, args.target).backfill(
        args.source, args.start, args.end
    )
    print(f"stored {len(days)} dates")


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a saved SQL query on the stored marts."""
    _write_or_preview(
        warehouse.Warehouse(spark, args.target).sql(
            args.file.read_text(encoding="utf-8")
        ),
        args,
    )


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a stored table no longer needs."""
    for folder in warehouse.Warehouse(spark, args.target).obsolete_folders(args.table):
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any query, job or stream by name."""
    query_fn = QUERIES[args.name]
    available_kwargs = {
        "target": args.target,
        "window": _lookback_from_args(args),
        "scope": _scope_from_args(args),
        "pace": Pace(args.files_per_batch, args.interval),
        "trained_through": args.end,
        "symbol": args.symbol,
        "k": args.k,
    }
    kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(query_fn).parameters
        if available_kwargs.get(name) is not None
    }
    _write_or_preview(query_fn(spark, args.source, **kwargs), args)


# Command handler -> (required arguments, optional arguments).
COMMANDS = {
    run: ("--source --target", f"{_WINDOW_OPTIONS} --registry-csv"),
    build: ("--source --target", f"{_WINDOW_OPTIONS} --registry-csv"),
    update: ("--source --target --load-no --before", f"--since {_WINDOW_OPTIONS}"),
    load_registry: ("--target", "--registry-csv --source"),
    edit_registry: ("--source --target", ""),
    publish: ("--target --namespace", ""),
    export: ("--target --output", "--queries"),
    brief: ("--input --output", ""),
    report: ("--output", f"--target --input {_SCOPE_OPTIONS} -k"),
    backfill: ("--source --target", "--start --end"),
    sql: ("file --target", "--output --format"),
    obsolete: ("table --target", ""),
    query: (
        "name --source",
        f"--target {_WINDOW_OPTIONS} {_SCOPE_OPTIONS} --symbol -k --interval --files-per-batch --output --format",
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="pegflow", description="Stablecoin flow analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.").set_defaults(handler=None)
    for handler, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in required.split():
            subparser.add_argument(
                option,
                **OPTIONS[option],
                **({"required": True} if option[0] == "-" else {}),
            )
        for option in optional.split():
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.handler is None:
        for name, query_fn in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pegflow").setLevel(logging.INFO)
    # Used only by local sessions with no checkpoint directory. Deleted when the command exits.
    with TemporaryDirectory(prefix="pegflow-") as scratch_dir:
        os.environ.setdefault(LOCAL_SCRATCH_ENV_VAR, scratch_dir)
        args.handler(SparkSession.getActiveSession() or build_session(), args)

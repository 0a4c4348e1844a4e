"""Command-line interface with one subcommand per job, for use by a scheduler. Failed jobs exit with a non-zero status."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from inkledger.catalog import discover_queries
from inkledger.plans import documents, repair, users
from inkledger.plans.nightly import run_nightly
from inkledger.plans.relational import load_database, run_nightly_into, seed_database
from inkledger.plans.takeover import create_tables, describe_tables
from inkledger.runs import NIGHTLY_LOOKBACK_DAYS, Run, parse_load_date
from inkledger.session import build_session
from inkledger.sources.archive import check_files
from inkledger.sources.batches import BatchLayout
from inkledger.sources.database import Database
from inkledger.sources.inputs import Inputs
from inkledger.sources.saved import with_saved_files
from inkledger.streaming import downloads, feed, loads
from inkledger.warehouse import Warehouse

STREAMS = (
    "documents",
    "users",
    "signed-extract",
    "hourly-signings",
    "document-state",
    "download-match",
)


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        build_session(),
        args.warehouse,
        batch_layout=args.batch_layout,
        keep_snapshots=args.keep_snapshots,
        trust_receipts=args.trust_receipts,
    )


def _build_inputs(args: Namespace) -> Inputs:
    if not args.inputs:
        raise SystemExit("this job needs --inputs")
    inputs = Inputs(build_session(), args.inputs)
    return with_saved_files(inputs, args.saved_files) if args.saved_files else inputs


def _build_run(args: Namespace) -> Run:
    if not args.date:
        raise SystemExit("this job needs --date")
    return Run.on(
        args.date,
        time=args.time,
        window_end=args.window_end,
        lookback_days=args.lookback_days,
    )


def _build_database(args: Namespace) -> Database:
    if not args.url:
        raise SystemExit("this job needs --url")
    properties = (
        json.loads(args.properties.read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    return Database(build_session(), args.url, properties, args.connections)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _print_count(rows: DataFrame, label: str) -> None:
    print(f"{rows.count()} {label}")


def _list(args: Namespace) -> None:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:30}{_get_docstring_summary(query)}"
            for name, query in discover_queries().items()
        )
    )


def _query(args: Namespace) -> None:
    """Run a named query. With --warehouse, use that warehouse as a read-only source."""
    query = discover_queries()[args.name]
    for option, parameter in {
        "date": "run",
        "publish_to": "into",
        "saved_model": "saved_model",
    }.items():
        if (
            getattr(args, option)
            and parameter not in inspect.signature(query).parameters
        ):
            raise SystemExit(f"{args.name} takes no --{option.replace('_', '-')}")
    inputs = (
        _build_warehouse(args).overlay(_build_inputs(args))
        if args.warehouse
        else _build_inputs(args)
    )
    options = {
        "run": args.date and _build_run(args),
        "into": args.publish_to and Warehouse(inputs.spark, args.publish_to),
        "saved_model": args.saved_model,
    }
    result = query(
        inputs.spark,
        inputs,
        **{name: value for name, value in options.items() if value},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _init(args: Namespace) -> None:
    """Create missing tables from the staged and stored input rows. With --url, create them in that database."""
    inputs = _build_inputs(args)
    warehouse = _build_warehouse(args)
    if args.url:
        seed_database(
            _build_database(args),
            warehouse,
            inputs["stored_users"],
            inputs["stored_documents"],
        )
        return
    if args.buckets:
        warehouse.documents.bucket_by_id(args.buckets)
    create_tables(
        warehouse,
        inputs["staged_users"],
        inputs["stored_users"],
        inputs["stored_documents"],
    )
    describe_tables(warehouse).show()


def _nightly(args: Namespace) -> None:
    """Load users, then documents, into the warehouse or the --url database. Rerun to resume an interrupted load."""
    job = partial(run_nightly_into, _build_database(args)) if args.url else run_nightly
    job(_build_warehouse(args), _build_inputs(args), _build_run(args)).orderBy(
        "entity", "outcome"
    ).show()


def _sync_users(args: Namespace) -> None:
    """Load the member pages into the CSV snapshot, the staging table and the user table."""
    inputs = _build_inputs(args)
    table = users.sync_users(
        _build_warehouse(args),
        inputs["member_pages"],
        inputs["export_emails"],
        _build_run(args).date,
    )
    _print_count(table, "users stored")


def _sync_documents(args: Namespace) -> None:
    """Archive, land and append the documents of users flagged for export in the current snapshot."""
    inputs = _build_inputs(args)
    warehouse = _build_warehouse(args)
    emails = documents.exportable_emails(warehouse.snapshots.read())
    added = documents.sync_documents(
        warehouse,
        inputs["search_pages"],
        emails,
        inputs["document_files"],
        _build_run(args),
    )
    _print_count(added, "documents added")


def _load_batch(args: Namespace) -> None:
    """Append new documents from one landed batch."""
    _print_count(
        documents.load_batch(_build_warehouse(args), _build_run(args)).written,
        "documents added",
    )


def _replay_batches(args: Namespace) -> None:
    """Append new documents from all landed batches, as if they were loaded in date order."""
    warehouse = _build_warehouse(args)
    run = _build_run(args)
    _print_count(
        documents.replay_batches(warehouse, warehouse.batches.read(), run),
        "documents added",
    )


def _replay_snapshots(args: Namespace) -> None:
    """Merge all landed snapshots into the user table, as if they were merged in date order."""
    warehouse = _build_warehouse(args)
    run = _build_run(args)
    table = users.replay_snapshots(
        warehouse, warehouse.snapshots.read_all(), f"replay-{run.date}"
    )
    _print_count(table, "users stored")


def _backfill(args: Namespace) -> None:
    """Backfill the landed batches from --since to --date using the change feed."""
    inputs = _build_inputs(args)
    run = _build_run(args)
    changes = inputs["document_feed"]
    emails = inputs["export_emails"]
    landed = repair.backfill_batches(
        _build_warehouse(args), changes, emails, args.since, run.date, run.lookback_days
    )
    _print_count(landed, "records landed")


def _refresh_resigned(args: Namespace) -> None:
    """Update stored documents that were re-signed to reference their latest file."""
    _print_count(
        repair.refresh_resigned(
            _build_warehouse(args), _build_inputs(args)["document_feed"]
        ),
        "documents refreshed",
    )


def _load_database(args: Namespace) -> None:
    """Load the current snapshot and one landed batch into a relational database."""
    warehouse = _build_warehouse(args)
    run = _build_run(args)
    load_database(
        _build_database(args),
        warehouse,
        warehouse.snapshots.read(),
        warehouse.batches.read(run.date),
        run,
    )


def _refresh_catalog(args: Namespace) -> None:
    """Register the warehouse's current users, documents and landed batches in the catalog under stable names."""
    print("\n".join(_build_warehouse(args).refresh_catalog(args.database)))


def _announce(args: Namespace) -> None:
    """Notify the streaming loads that an external tool has landed all files for a date."""
    warehouse = _build_warehouse(args)
    folder = warehouse.batches if args.name == "documents" else warehouse.snapshots
    folder.arrivals.announce([_build_run(args).date])


def _stream(args: Namespace) -> None:
    """Start or resume a streaming job. Without --every, process the available data and exit."""
    warehouse = _build_warehouse(args)
    match args.name:
        case "documents":
            query = loads.load_documents(warehouse, args.every)
        case "users":
            query = loads.upsert_users(warehouse, args.every)
        case "signed-extract":
            inputs = _build_inputs(args)
            query = feed.extract_signed(
                warehouse,
                inputs.stream("document_feed"),
                inputs["export_emails"],
                args.every,
            )
        case "hourly-signings":
            query = feed.count_hourly(
                warehouse, _build_inputs(args).stream("document_feed"), args.every
            )
        case "document-state":
            query = feed.track_documents(
                warehouse, _build_inputs(args).stream("document_feed"), args.every
            )
        case _:
            pages, files = map(
                _build_inputs(args).stream, ("search_pages", "document_files")
            )
            query = downloads.match_downloads(
                warehouse, pages, files, _build_run(args), args.every
            )
    query.awaitTermination()


def _verify_archive(args: Namespace) -> None:
    """Verify every archived file against its receipt, publish the mismatches, and fail if there are any."""
    warehouse = _build_warehouse(args)
    file_states = check_files(warehouse.archive_listing(), warehouse.archive)
    if count := warehouse.publish(
        "damaged_files", file_states.filter("state != 'ok'")
    ).count():
        raise SystemExit(
            f"{count} files are missing or changed; see {warehouse.root}/published/damaged_files"
        )


def _unused_folders(args: Namespace) -> None:
    """List table folders that are safe to delete once no job is running or awaiting a restart. Nothing is deleted."""
    for folder in _build_warehouse(args).unused_folders():
        print(folder)


def _validate_load_date(text: str) -> str:
    try:
        parse_load_date(text)
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is no date as yyyyMMdd") from None
    return text


def _add_warehouse_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--warehouse",
        required=required,
        help="the folder of the landed files, archive and tables",
    )
    parser.add_argument(
        "--batch-layout",
        type=BatchLayout,
        choices=list(BatchLayout),
        default=BatchLayout.LINES,
        help="of the landed JSON files",
    )
    parser.add_argument(
        "--keep-snapshots",
        action="store_true",
        help="keep each extracted snapshot under its date",
    )
    parser.add_argument(
        "--trust-receipts",
        action="store_true",
        help="don't store a file again that hasn't changed",
    )


def _add_input_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--inputs", help="the folder of the input tables, each named NAME.parquet"
    )
    parser.add_argument(
        "--saved-files",
        help="take responses and downloads from single files in this folder",
    )


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date", type=_validate_load_date, help="the load date as yyyyMMdd"
    )
    parser.add_argument(
        "--time",
        type=datetime.fromisoformat,
        help="the UTC run time (default: 08:10 on that date)",
    )
    parser.add_argument(
        "--window-end",
        type=int,
        help="the window's end as an epoch (default: 08:00 UTC on that date)",
    )
    parser.add_argument(
        "--lookback-days",
        type=int,
        default=NIGHTLY_LOOKBACK_DAYS,
        help="default: %(default)s",
    )


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--url", help="the JDBC address of the database that holds the tables"
    )
    parser.add_argument(
        "--properties",
        type=Path,
        help="a JSON file of JDBC properties, such as user and password",
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="how many tasks may connect at once"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="inkledger",
        description="Load, audit and report on members and signed documents.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Namespace], None], *options: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        subparser.set_defaults(action=action)
        for add_options in options:
            add_options(subparser)
        return subparser

    init = add_command(
        "init", _init, _add_warehouse_options, _add_input_options, _add_database_options
    )
    init.add_argument(
        "--buckets",
        type=int,
        help="bucket the document table by id, so that no load shuffles it",
    )

    add_command(
        "nightly",
        _nightly,
        _add_warehouse_options,
        _add_input_options,
        _add_run_options,
        _add_database_options,
    )
    add_command(
        "sync-users",
        _sync_users,
        _add_warehouse_options,
        _add_input_options,
        _add_run_options,
    )
    add_command(
        "sync-documents",
        _sync_documents,
        _add_warehouse_options,
        _add_input_options,
        _add_run_options,
    )
    add_command("load-batch", _load_batch, _add_warehouse_options, _add_run_options)
    add_command(
        "replay-snapshots", _replay_snapshots, _add_warehouse_options, _add_run_options
    )
    add_command(
        "replay-batches", _replay_batches, _add_warehouse_options, _add_run_options
    )
    add_command(
        "refresh-resigned",
        _refresh_resigned,
        _add_warehouse_options,
        _add_input_options,
    )

    backfill = add_command(
        "backfill",
        _backfill,
        _add_warehouse_options,
        _add_input_options,
        _add_run_options,
    )
    backfill.add_argument(
        "--since",
        required=True,
        type=_validate_load_date,
        help="the first load date to make up",
    )

    add_command(
        "load-database",
        _load_database,
        _add_warehouse_options,
        _add_run_options,
        _add_database_options,
    )

    catalog = add_command("refresh-catalog", _refresh_catalog, _add_warehouse_options)
    catalog.add_argument(
        "--database",
        default="inkledger",
        help="the catalog's database (default: %(default)s)",
    )

    announce = add_command(
        "announce", _announce, _add_warehouse_options, _add_run_options
    )
    announce.add_argument("name", choices=("documents", "users"))

    stream = add_command(
        "stream", _stream, _add_warehouse_options, _add_input_options, _add_run_options
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help='keep running, with a micro-batch at this interval, such as "5 minutes"',
    )

    query = add_command("query", _query, _add_input_options, _add_run_options)
    _add_warehouse_options(query, required=False)
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of those that list prints",
    )
    query.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    query.add_argument(
        "--publish-to",
        help="the lasting warehouse for the query's register, summary or model",
    )
    query.add_argument(
        "--saved-model",
        action="store_true",
        help="score with the model published there earlier",
    )
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )

    add_command("list", _list)
    add_command("verify-archive", _verify_archive, _add_warehouse_options)
    add_command("unused-folders", _unused_folders, _add_warehouse_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("inkledger").setLevel(logging.INFO)
    args.action(args)

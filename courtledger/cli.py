"""Command-line interface. See ``python -m courtledger --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from courtledger.catalog import get_all_jobs
from courtledger.layout import DIMENSIONS, MATCHES, TABLES, TOURS
from courtledger.maintenance.databases import described, fill_database
from courtledger.maintenance.migrations import (
    LATEST_PLAYER_REVISION,
    MATCH_REVISIONS,
    PLAYER_REVISIONS,
    MigrationRefused,
    migrate_matches,
    rekey_players,
)
from courtledger.plans.runs import ingest, ingest_landed
from courtledger.session import build_session
from courtledger.sources.csv_folders import CsvFolders
from courtledger.sources.database import URL_VARIABLE, DatabaseWarehouse
from courtledger.sources.dataset import LANDING_SCHEMA, Dataset
from courtledger.sources.tables import VersionedTable
from courtledger.sources.warehouse import ParquetWarehouse, Warehouse
from courtledger.streaming.arrivals import land_new_files

_LOAD_COMMANDS = {
    "load-dimensions": (
        DIMENSIONS,
        "add the unseen players and tournaments of CSV folders",
    ),
    "load-matches": ([MATCHES], "add the unseen matches of CSV folders"),
    "load": (TABLES, "do both, reading the folders once"),
}


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return (
        _open_database(spark, args)
        if args.database
        else ParquetWarehouse(spark, args.warehouse)
    )


def _open_database(spark: SparkSession, args: argparse.Namespace) -> DatabaseWarehouse:
    table_names = {spec.name: getattr(args, f"{spec.name}_table") for spec in TABLES}
    return DatabaseWarehouse(spark, table_names=table_names)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    result = ingest(
        args.feed_root, _open_warehouse(spark, args), args.tours, args.specs
    )
    print(f"{result.records_read} records read", *result.loads, sep="\n")


def _load_landed(spark: SparkSession, args: argparse.Namespace) -> None:
    result = ingest_landed(
        VersionedTable(spark, args.landing), _open_warehouse(spark, args), args.tours
    )
    print(*result.loads, sep="\n")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    landing_table = VersionedTable(spark, args.landing, LANDING_SCHEMA)
    source = CsvFolders(spark, args.feed_root, args.tours)
    land_new_files(
        source, landing_table, f"{landing_table.path}/progress", args.every
    ).awaitTermination()


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    table = _open_warehouse(spark, args).table(MATCHES)
    if not table.exists():
        raise FileNotFoundError("The warehouse has no matches table")
    migrate_matches(table, args.to)


def _rekey(spark: SparkSession, args: argparse.Namespace) -> None:
    key_conflicts = rekey_players(_open_warehouse(spark, args), args.to)
    if count := key_conflicts.count():
        key_conflicts.show()
        raise MigrationRefused(f"{count} players share their key with another")


def _create_database(spark: SparkSession, args: argparse.Namespace) -> None:
    database = _open_database(spark, args)
    fill_database(database, Dataset(spark, args.dataset))
    description = described(database)
    description.show(description.count())


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_all_jobs()[args.job](spark, args.dataset)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="courtledger", description="A Spark warehouse of tennis results."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    tour_opts = argparse.ArgumentParser(add_help=False)
    tour_opts.add_argument(
        "--tours",
        nargs="+",
        default=TOURS,
        help="tours to read, in order of precedence",
    )
    feed_opts = argparse.ArgumentParser(add_help=False, parents=[tour_opts])
    feed_opts.add_argument(
        "feed_root", help="folder with one subfolder of CSV files per tour"
    )
    table_opts = argparse.ArgumentParser(add_help=False)
    for spec in TABLES:
        table_opts.add_argument(
            f"--{spec.name}-table",
            default=spec.name,
            help=f"the database's table of {spec.name}",
        )
    store_opts = argparse.ArgumentParser(add_help=False, parents=[table_opts])
    target_group = store_opts.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", help="folder of the Parquet warehouse")
    target_group.add_argument(
        "--database", action="store_true", help=f"use the database at ${URL_VARIABLE}"
    )

    for name, (specs, help_text) in _LOAD_COMMANDS.items():
        commands.add_parser(
            name, parents=[feed_opts, store_opts], help=help_text
        ).set_defaults(action=_load, specs=specs)

    load_landed = commands.add_parser(
        "load-landed",
        parents=[tour_opts, store_opts],
        help="load what watch has landed",
    )
    load_landed.add_argument("landing", help="folder of the landing table")
    load_landed.set_defaults(action=_load_landed)

    watch = commands.add_parser(
        "watch",
        parents=[feed_opts],
        help="append each new CSV file to a landing table, once",
    )
    watch.add_argument(
        "--landing",
        required=True,
        help="folder of the landing table and the stream's progress",
    )
    watch.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute', instead of stopping",
    )
    watch.set_defaults(action=_watch)

    revisions = [revision.name for revision in MATCH_REVISIONS]
    migrate = commands.add_parser(
        "migrate",
        parents=[store_opts],
        help="bring the matches table to a schema revision",
    )
    migrate.add_argument("--to", choices=revisions, default=revisions[-1])
    migrate.set_defaults(action=_migrate)

    rekey = commands.add_parser(
        "rekey",
        parents=[store_opts],
        help="change the players' key and add any absent table",
    )
    rekey.add_argument("--to", choices=PLAYER_REVISIONS, default=LATEST_PLAYER_REVISION)
    rekey.set_defaults(action=_rekey)

    create = commands.add_parser(
        "create-database",
        parents=[table_opts],
        help=f"copy a warehouse to ${URL_VARIABLE}",
    )
    create.add_argument("dataset")
    create.set_defaults(action=_create_database)

    run = commands.add_parser("run", help="run a job on a dataset folder")
    run.add_argument("job", choices=get_all_jobs(), metavar="job")
    run.add_argument("dataset")
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it a preview is printed",
    )
    run.set_defaults(action=_run_job)

    commands.add_parser("jobs", help="list the jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, function in get_all_jobs().items():
            print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("courtledger").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except (OSError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0

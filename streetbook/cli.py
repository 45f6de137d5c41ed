"""Load, inspect and deliver an address classifier."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
import socket
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from streetbook import plans
from streetbook.filesystem import FileSystem
from streetbook.functions.codes import IS_CURRENT
from streetbook.jobs.database_refresh import refresh_database
from streetbook.jobs.masters import ChangeCounts, record_rejects
from streetbook.jobs.publishing import publish, synchronise
from streetbook.jobs.refresh import LOADED_VERSION, Download, load_snapshot, refresh
from streetbook.operators import postal
from streetbook.operators.deliveries import FIELDS, FileNames
from streetbook.operators.hierarchy import build_full_addresses
from streetbook.operators.houses import house_index_to_sets, resolve_sets
from streetbook.operators.rendering import join_lists
from streetbook.runtime import map_concurrently, get_or_create_session, write_measured
from streetbook.schema import (
    HOUSE_BLOCKS,
    HOUSE_INDEX,
    MASTER_TABLES,
    OBJECTS,
    PUBLISHED_TABLES,
)
from streetbook.sinks.database import Database
from streetbook.sinks.exports import write_bulk_text, write_partitioned
from streetbook.sinks.store import Store
from streetbook.sources.directory import list_files
from streetbook.sources.tables import InputTables
from streetbook.streaming.watch import STREAMING_JOBS


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The queries of :mod:`streetbook.plans` by name."""
    names = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [importlib.import_module(f"{plans.__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _print_json(content: object) -> None:
    print(json.dumps(content, indent=2, ensure_ascii=False))


def _build_download(spark: SparkSession, options: argparse.Namespace) -> Download:
    headers = FileSystem(spark, options.headers).read_text(options.headers)
    names = FileNames(**{table: getattr(options, f"{table}_file") for table in FIELDS})
    return Download(
        list_files(spark, options.snapshot, options.volumes),
        headers,
        socket.gethostname(),
        names=names,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load an unpacked snapshot into a store if its version is new."""
    store = Store(spark, options.store)

    def guard(changes: Mapping[str, ChangeCounts]) -> None:
        stored = store.edition()
        for name, counts in changes.items():
            if counts.deleted - counts.inserted > options.max_shrinkage * stored.count(
                name
            ):
                raise SystemExit(
                    f"{name} would shrink by {counts.deleted - counts.inserted} rows; nothing was loaded"
                )

    report = refresh(
        store,
        _build_download(spark, options),
        force=options.force,
        cascade=options.cascade,
        approve=guard,
    )
    _print_json(asdict(report))
    return int(report.outcome == "failed")


def _refresh_database(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load an unpacked snapshot straight into the database that the spark.streetbook.jdbc.* settings name."""
    report = refresh_database(
        Database.from_settings(spark),
        _build_download(spark, options),
        faults_path=options.faults,
    )
    _print_json(asdict(report))
    return int(report.outcome == "failed")


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load one release of the decoded raw tables into a store."""
    snapshot = InputTables(spark, options.data).release(options.release)
    if snapshot.raw("places").isEmpty():
        raise SystemExit(f"there is no release {options.release} in {options.data}")
    with Store(spark, options.store).update() as draft:
        version = f"release {options.release}"
        changes = load_snapshot(
            draft, snapshot, version, force=options.force, cascade=options.cascade
        )
        map_concurrently(
            spark,
            lambda table: record_rejects(draft, snapshot.intake(table)),
            MASTER_TABLES,
        )
    _print_json({name: asdict(counts) for name, counts in changes.items()})
    return 0


def _watch(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a streaming job into a store, resuming where it stopped."""
    start = STREAMING_JOBS[options.job]
    store = Store(spark, options.store, options.keep)
    start(InputTables(spark, options.data), store, options.every).awaitTermination()
    return 0


def _status(spark: SparkSession, options: argparse.Namespace) -> int:
    """Show a store's version, the sizes of its tables and where its exports are."""
    edition = Store(spark, options.store).edition()
    rows = {name: edition.count(name) for name in edition.names()}
    version = edition.marks.get(LOADED_VERSION)
    _print_json(
        {
            "edition": edition.number,
            "version": version,
            "rows": rows,
            "exports": edition.exports(),
        }
    )
    return 0


def _unused(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the data folders that a store's newest editions no longer need."""
    _print_json(Store(spark, options.store).unused_folders(options.keep))
    return 0


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the houses whose postcode in a store's house index has gone stale."""
    edition = Store(spark, options.store).edition()
    fresh = resolve_sets(edition.read(HOUSE_BLOCKS.name), edition.read(OBJECTS.name))
    stored = house_index_to_sets(edition.read(HOUSE_INDEX.name))
    stale = write_measured(postal.stale_houses(stored, fresh), options.output)["rows"]
    _print_json({"stale_houses": stale})
    return int(stale > 0)


def _export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Export a store's six tables as CP1251 text for a database's bulk loader, and name the folders."""
    with Store(spark, options.store).update() as draft:
        for table in PUBLISHED_TABLES:
            write_bulk_text(draft, table.name, join_lists(draft.read(table.name)))
    _print_json({table.name: draft.exports()[table.name] for table in PUBLISHED_TABLES})
    return 0


def _register(spark: SparkSession, options: argparse.Namespace) -> int:
    """Export every house of a store with its full address, one folder per region, and name the register's folder."""
    with Store(spark, options.store).update() as draft:
        addresses = build_full_addresses(draft.read(OBJECTS.name).filter(IS_CURRENT))
        register = postal.register(
            house_index_to_sets(draft.read(HOUSE_INDEX.name)), addresses
        )
        write_partitioned(draft, "register", register, "region_code")
    _print_json({"register": draft.exports()["register"]})
    return 0


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Deliver a store to the database that the spark.streetbook.jdbc.* settings name."""
    edition = Store(spark, options.store).edition()
    database = Database.from_settings(spark)
    tables = {table: edition.read(table.name) for table in PUBLISHED_TABLES}
    if options.merge:
        _print_json(
            {
                table.name: asdict(changes)
                for table, changes in synchronise(database, tables).items()
            }
        )
    else:
        publish(database, tables)
    return 0


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a ready-made query over a folder of input tables."""
    result = available_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=80)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="streetbook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "store": "folder of the store",
        "snapshot": "folder with the snapshot's dBASE files",
        "headers": "file with the response headers that came with the snapshot",
        "data": "folder of the input tables",
        "output": "folder to write to",
        "faults": "new folder for whatever keeps the snapshot from being loaded",
    }

    def command(
        run: Callable[[SparkSession, argparse.Namespace], int], *paths: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(f"--{path}", required=True, help=folders[path])
        return added

    refreshing = command(_refresh, "store", "snapshot", "headers")
    for either in (
        refreshing,
        command(_refresh_database, "snapshot", "headers", "faults"),
    ):
        either.add_argument(
            "--volumes",
            action="store_true",
            help="the files lie in subfolders of the snapshot",
        )
        for table, name in asdict(FileNames()).items():
            either.add_argument(
                f"--{table}-file",
                default=name,
                help=f"what the {table} are called, if not {name}",
            )
    refreshing.add_argument(
        "--max-shrinkage",
        type=float,
        default=1.0,
        help="give up if a table would shrink by more than this share",
    )
    loading = command(_load, "store", "data")
    loading.add_argument(
        "--release", type=int, required=True, help="number of the release"
    )
    for either in (refreshing, loading):
        either.add_argument(
            "--force",
            action="store_true",
            help="load any version and build all tables anew",
        )
        either.add_argument(
            "--cascade",
            action="store_true",
            help="pass changed postcodes down to their houses",
        )
    watching = command(_watch, "store", "data")
    watching.add_argument("job", choices=STREAMING_JOBS)
    watching.add_argument(
        "--every",
        help="keep looking for new files at this interval, such as '5 minutes'",
    )
    watching.add_argument(
        "--keep",
        type=int,
        help="free what this run wrote once this many editions don't need it",
    )
    command(_status, "store")
    command(_unused, "store").add_argument(
        "--keep", type=int, default=10, help="editions that must stay readable"
    )
    command(_audit, "store", "output")
    command(_export, "store")
    command(_register, "store")
    command(_publish, "store").add_argument(
        "--merge", action="store_true", help="send only what differs"
    )
    querying = command(_query, "data")
    querying.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--output",
        help="new Parquet folder for the result; without it, the first rows are shown",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a command, in the given session or in one of its own, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    return options.run(spark or get_or_create_session(), options)

"""The command line: operating one shop's folder, and running the ready-made jobs on a dataset."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.times import as_utc
from tillhouse.plans import archive, curate, health, rejects
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.lake import QUARANTINE_PREFIX, TABLE_PREFIX, Lake
from tillhouse.plans.load import build_load_report, load_tables
from tillhouse.plans.preview import preview_load
from tillhouse.plans.stages import StageError
from tillhouse.plans.workflow import run_workflow
from tillhouse.queries.index import discover_jobs
from tillhouse.retail import ORDER_ITEMS, TABLE_NAMES, TABLES
from tillhouse.runtime import folders
from tillhouse.runtime.session import build_session
from tillhouse.sinks.tables import IncompleteTableError
from tillhouse.sinks.writers import export_csv
from tillhouse.sources.landed import RAW_PREFIX, LandedFiles
from tillhouse.spec import TableSpec, with_time_formats
from tillhouse.streaming.ingest import ingest_new_files

log = logging.getLogger(__name__)

_Options = argparse.Namespace


def _build_lake(options: _Options) -> Lake:
    zones = (
        folders.join(options.root, prefix)
        for prefix in (options.table_prefix, options.quarantine_prefix)
    )
    return Lake(build_session(), options.database, *zones)


def _read_landed_files(lake: Lake, options: _Options) -> LandedFiles:
    reading = {"sheet": options.sheet, "strict": options.strict}
    return LandedFiles.in_folder(
        lake.spark, options.root, options.raw_prefix, **reading
    )


def _build_table_specs(options: _Options) -> Sequence[TableSpec]:
    return with_time_formats(TABLES, dict.fromkeys(TABLE_NAMES, options.time_format))


def _output_result(result: DataFrame, options: _Options) -> None:
    if options.output:
        export_csv(result, options.output)
    else:
        result.show(truncate=False)


def _run(options: _Options) -> None:
    """Load the raw zone, check the tables, then archive the raw files."""
    lake = _build_lake(options)
    report = run_workflow(
        lake,
        _read_landed_files(lake, options),
        options.now,
        _build_table_specs(options),
        max_age_hours=options.max_age_hours,
        refresh_catalog=options.refresh_catalog,
        check_rows=options.check_rows,
        archive_prefix=options.archive_prefix,
    )
    report.raise_on_failure()
    build_load_report(lake, report.loads).show()
    print(f"Archived {report.moves.count()} files")


def _load(options: _Options) -> None:
    """Load the raw zone and leave its files in place."""
    lake = _build_lake(options)
    build_load_report(
        lake,
        load_tables(
            lake,
            _read_landed_files(lake, options),
            options.now,
            _build_table_specs(options),
        ),
    ).show()


def _preview(options: _Options) -> None:
    """Tell for each raw file what loading it would do, without writing to the tables."""
    lake = _build_lake(options)
    _output_result(
        preview_load(
            lake, _read_landed_files(lake, options), _build_table_specs(options)
        ),
        options,
    )


def _ingest(options: _Options) -> None:
    """Load and archive only the raw files that no earlier ingest has seen."""
    lake = _build_lake(options)
    progress = folders.join(options.root, options.progress_prefix)
    deliveries = ingest_new_files(
        _read_landed_files(lake, options),
        lake,
        progress,
        options.archive_prefix,
        _build_table_specs(options),
    )
    print(f"Ingested {deliveries} deliveries")


def _check(options: _Options) -> None:
    """Fail unless all tables are written, registered, fresh and not empty."""
    lake = _build_lake(options)
    gate = partial(health.gate, lake.spark, lake.database, lake.table_folder)
    report = gate(options.tables, options.max_age_hours, options.now)
    health.require_usable(report)
    print("All tables are usable")


def _query(options: _Options) -> None:
    """Run SQL on the tables."""
    lake = _build_lake(options)
    for spec in TABLES:
        if lake.is_published(spec.name):
            lake.published(spec)
    session = lake.spark.newSession()
    session.catalog.setCurrentDatabase(lake.database)
    _output_result(session.sql(options.sql), options)


def _restore(options: _Options) -> None:
    """Move the latest archived batch back into the raw zone."""
    moves = archive.restore_latest(
        build_session(), options.root, options.raw_prefix, options.archive_prefix
    )
    archive.require_moved(moves)
    print(f"Restored {moves.count()} files")


def _redrive(options: _Options) -> None:
    """Retry quarantined items, and write what is left as a new quarantine."""
    lake = _build_lake(options)
    lines = lake.quarantine.lines(TABLES)
    parents = curate.read_parent_keys(lake, ORDER_ITEMS)
    rejects.redrive(
        lake, ORDER_ITEMS, lines, parents, options.now, options.output
    ).groupBy("outcome").count().show()


def _expire(options: _Options) -> None:
    """Write a new quarantine without the lines that are past their retention."""
    kept = rejects.apply_retention(
        _build_lake(options).quarantine.lines(TABLES),
        options.now,
        options.output,
        options.days,
    )
    print(f"Kept {kept.count()} lines")


def _erase(options: _Options) -> None:
    """Remove customers from the orders, the items and the quarantine."""
    lake = _build_lake(options)
    print(
        erase_users(
            lake, folders.read_parquet(lake.spark, options.users, "user_id bigint")
        )
    )


def _compact(options: _Options) -> None:
    """Finish any stopped write, and combine the small files of each partition."""
    lake = _build_lake(options)
    for spec in TABLES:
        table = lake.table(spec)
        table.recover()
        print(
            f"Compacted {table.compact(options.file_mb * 2**20) if table.exists() else 0} partitions of {spec.name}"
        )
        if lake.is_published(spec.name):
            lake.publish(spec)


def _jobs(_: _Options) -> None:
    """List the ready-made jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _job(options: _Options) -> None:
    """Run a ready-made job on a dataset folder."""
    _output_result(
        discover_jobs()[options.name](build_session(), options.dataset), options
    )


def _shop_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("root", help="the shop's folder or bucket")
    parser.add_argument(
        "--database", default="shop", help="the catalog database of the tables"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=as_utc(),
        help="the run time; UTC by default",
    )
    parser.add_argument("--raw-prefix", default=RAW_PREFIX)
    parser.add_argument("--table-prefix", default=TABLE_PREFIX)
    parser.add_argument("--quarantine-prefix", default=QUARANTINE_PREFIX)
    parser.add_argument("--archive-prefix", default=archive.ARCHIVE_PREFIX)


def _reading_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sheet", help="the sheet to read, or * to add those that continue the first"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="refuse CSV files with any irregular record",
    )
    parser.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further format, such as d.M.yyyy",
    )


def _gate_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--max-age-hours",
        type=float,
        default=health.MAX_AGE_HOURS,
        help="older tables are stale",
    )


def _result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="a new folder for all rows as CSV; without it the first rows are shown",
    )


def _new_quarantine_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="a new folder for the quarantine"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[_Options], None], *option_groups: Callable
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        for add_options in option_groups:
            add_options(added)
        return added

    run = command(_run, _shop_options, _reading_options, _gate_options)
    run.add_argument(
        "--refresh-catalog", action=argparse.BooleanOptionalAction, default=True
    )
    run.add_argument(
        "--check-rows", action=argparse.BooleanOptionalAction, default=True
    )
    command(_load, _shop_options, _reading_options)
    command(_preview, _shop_options, _reading_options, _result_options)
    ingest = command(_ingest, _shop_options, _reading_options)
    ingest.add_argument(
        "--progress-prefix",
        default="ingest",
        help="where the files already seen are recorded",
    )
    check = command(_check, _shop_options, _gate_options)
    check.add_argument(
        "--tables", nargs="+", default=TABLE_NAMES, help="the tables that are required"
    )
    command(_query, _shop_options, _result_options).add_argument("sql")
    command(_restore, _shop_options)
    command(_redrive, _shop_options, _new_quarantine_options)
    expire = command(_expire, _shop_options, _new_quarantine_options)
    expire.add_argument(
        "--days",
        type=float,
        default=rejects.QUARANTINE_RETENTION_DAYS,
        help="how long a line is kept",
    )
    command(_erase, _shop_options).add_argument(
        "users", help="a Parquet table with the user_id of each"
    )
    command(_compact, _shop_options).add_argument(
        "--file-mb", type=int, default=128, help="the size to aim for"
    )
    command(_jobs)
    job = command(_job, _result_options)
    job.add_argument("name", choices=discover_jobs(), metavar="name")
    job.add_argument(
        "dataset", help="the folder that holds the dataset's Parquet tables"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a stage or a check fails."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        options.action(options)
    except (
        StageError,
        IncompleteTableError,
        health.UnhealthyTablesError,
        archive.IncompleteMoveError,
    ) as failure:
        log.error("%s", failure)
        return 1
    return 0

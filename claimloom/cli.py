"""The command line: run the platform, its single steps, or any ready-made query."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.catalog import discover_queries
from claimloom.dataset import Dataset
from claimloom.defaults import CALENDAR
from claimloom.feeds import FEEDS
from claimloom.functions.periods import Calendar, timestamp_ntz_literal
from claimloom.governance.grants import load_grants
from claimloom.governance.views import create_views
from claimloom.ingestion.landing import Landing
from claimloom.ingestion.lines import malformed_lines
from claimloom.ingestion.loader import ingest
from claimloom.marts.model import Model
from claimloom.plans.build import compact_tables
from claimloom.plans.platform import run_platform
from claimloom.plans.reports import build_dashboard_panels
from claimloom.plans.withdrawal import withdraw_claims
from claimloom.quality.gate import ChecksFailed, Gate
from claimloom.session import build_session
from claimloom.sources.warehouse import Warehouse
from claimloom.staging.load import replay_errors

_FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
_FOLDER_HELP = {
    "warehouse": "the folder that holds the stored tables",
    "landing": "the folder in which delivered files land",
    "data_dir": "the folder that holds the input tables",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    return options.command(options) or 0


def _list(options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:<28}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and show or store its result."""
    query = discover_queries()[options.name]
    stores_tables = "warehouse_dir" in signature(query).parameters
    if options.warehouse and not stores_tables:
        raise SystemExit(f"{options.name} takes no warehouse")
    location = {"warehouse_dir": options.warehouse} if stores_tables else {}
    result = query(_get_spark_session(), options.data_dir, **location)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_rows(result, options)


def _run(options: argparse.Namespace) -> int:
    """Load new files and bring staging and the marts up to date. Exits with 1 if blocked."""
    warehouse = _open_warehouse(options)
    if options.grants:
        load_grants(warehouse, options.grants)
    started = warehouse.clock()
    try:
        report = run_platform(
            warehouse,
            Landing(warehouse.spark, options.landing),
            Model(calendar=Calendar(*options.calendar)),
            gate=options.gate,
            backfill=[_FEEDS_BY_NAME[name] for name in options.backfill],
        )
    except ChecksFailed as blocked:
        print(f"{blocked}; see {warehouse.check_results.path}")
        return 1
    steps = warehouse.audit.table.read().filter(
        F.col("run_ts") >= timestamp_ntz_literal(started)
    )
    _show_rows(steps.orderBy("log_id").drop("source", "run_by", "warehouse"), options)
    for name in report.stale_feeds:
        print(f"The {name} feed is stale")
    return 0


def _ingest(options: argparse.Namespace) -> int:
    """Load new files into the raw tables only. Exits with 1 if a file was refused."""
    spark = _get_spark_session()
    loads = ingest(
        Warehouse(spark, options.warehouse),
        Landing(spark, options.landing),
        atomic=options.atomic,
        force=[_FEEDS_BY_NAME[name] for name in options.force],
    )
    for load in loads:
        refusals = "".join(f"; refused {name}" for name in load.refused_files)
        print(f"{load.feed}: {load.status}, {load.rows_loaded} rows{refusals}")
    return int(any(load.refused_files for load in loads))


def _validate(options: argparse.Namespace) -> int:
    """List the malformed lines of the landed files, loading nothing. Exits with 1 if any."""
    landing = Landing(_get_spark_session(), options.landing)
    malformed = malformed_lines(landing.numbered_lines(landing.file_names()))
    if malformed.isEmpty():
        return 0
    _show_rows(malformed.orderBy("file_name", "line_no").drop("line_text"), options)
    return 1


def _manifest(options: argparse.Namespace) -> None:
    """List the landed files with their checksums, and the feeds missing on each day."""
    manifest = Landing(_get_spark_session(), options.landing).manifest()
    _show_rows(manifest.orderBy("landing_day", "feed", "file_name"), options)


def _replay(options: argparse.Namespace) -> None:
    """Reload quarantined rows whose keys came under another name; the next run passes them on."""
    replay_errors(_open_warehouse(options), _FEEDS_BY_NAME[options.feed])


def _withdraw(options: argparse.Namespace) -> None:
    """Take a delivered claims file out of staging, the quarantine and the marts, for good."""
    withdraw_claims(_open_warehouse(options), options.file)


def _compact(options: argparse.Namespace) -> None:
    """Rewrite the upserted tables as full copies, which makes them quicker to read."""
    compact_tables(_open_warehouse(options))


def _dashboard(options: argparse.Namespace) -> None:
    """Show the operations dashboard as a role sees it."""
    panels = build_dashboard_panels(_open_warehouse(options), options.role)
    for title, panel in panels.items():
        print(title)
        _show_rows(panel, options)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the tables that a role may see."""
    create_views(_open_warehouse(options), options.role)
    _show_rows(_get_spark_session().sql(options.statement), options)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    folder = getattr(options, "history", None)
    history = Dataset(_get_spark_session(), folder).raw_input if folder else None
    return Warehouse(_get_spark_session(), options.warehouse, raw_history=history)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _show_rows(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *folders: str, shows: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__.removeprefix("_")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_HELP[folder])
        if shows:
            subparser.add_argument(
                "--rows", type=int, default=50, help="how many rows to show"
            )
        return subparser

    add(_list)
    query = add(_query, "data_dir", shows=True)
    query.add_argument(
        "name", choices=list(discover_queries()), metavar="name", help="see 'list'"
    )
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument(
        "--warehouse", help="where to keep the tables that the query stores"
    )

    run = add(_run, "warehouse", "landing", shows=True)
    run.add_argument(
        "--grants", help="a CSV file of role grants that replaces the stored ones"
    )
    run.add_argument(
        "--gate",
        type=Gate,
        choices=Gate,
        default=Gate.RECORD,
        help="what a failed check does",
    )
    run.add_argument(
        "--backfill",
        nargs="+",
        default=(),
        choices=_FEEDS_BY_NAME,
        help="fill in new fields",
    )
    run.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=(CALENDAR.first_day, CALENDAR.last_day),
        metavar=("FIRST_DAY", "LAST_DAY"),
        help="the days that the date dimension covers",
    )

    load = add(_ingest, "warehouse", "landing")
    load.add_argument(
        "--atomic", action="store_true", help="one bad file holds back its feed"
    )
    load.add_argument(
        "--force",
        nargs="+",
        default=(),
        choices=_FEEDS_BY_NAME,
        help="reload these feeds' files",
    )

    add(_validate, "landing", shows=True)
    add(_manifest, "landing", shows=True)
    add(_replay, "warehouse").add_argument("feed", choices=_FEEDS_BY_NAME)
    add(_withdraw, "warehouse").add_argument(
        "file", help="the name under which it was delivered"
    )
    add(_compact, "warehouse")
    dashboard = add(_dashboard, "warehouse", shows=True)
    dashboard.add_argument("role")
    sql = add(_sql, "warehouse", shows=True)
    sql.add_argument("role")
    sql.add_argument("statement")
    for reader in (run, dashboard, sql):
        reader.add_argument(
            "--history", help="a folder of raw tables outside the warehouse"
        )
    return parser

"""The command line: ``python -m gridledger <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gridledger.operators.geocoding import seed_cache_with_known_locations
from gridledger.periods import DEFAULT_YEARS, YearRange, select_years
from gridledger.plans import acquisition, full_run, geocoding, integration, warehouse
from gridledger.plans.ledger import Ledger
from gridledger.plans.refresh import get_current_edition, publish_edition
from gridledger.plans.reports import DataCheckError, log, write_report
from gridledger.queries.catalog import all_queries
from gridledger.session import build_session
from gridledger.sources.landing import read_landing_folder
from gridledger.sources.locations import read_known_locations
from gridledger.sources.plain_csv import MissingColumnsError
from gridledger.sources.tables import default_state_codes, empty_table, read_table
from gridledger.storage.scratch import scratch_scope
from gridledger.storage.workspace import DEFAULT_DATABASE, Workspace
from gridledger.streaming import (
    facility_files,
    facility_links,
    provider_health,
    state_totals,
)
from gridledger.streaming.arrivals import run_available_now, read_landing_stream

Arguments = argparse.Namespace

_INPUT_ERRORS = (
    AnalysisException,
    DataCheckError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
)

# The input table whose rows each stream expects to arrive.
_STREAM_INPUT_TABLES = {
    "files": "source_files",
    "totals": "facility_reports",
    "links": "facility_reports",
    "health": "geocode_responses",
}


def _data_dir(args: Arguments) -> str:
    if not args.data_dir:
        raise FileNotFoundError("this command needs the input tables: give --data-dir")
    return args.data_dir


def _read_tables(spark: SparkSession, args: Arguments, *names: str) -> list[DataFrame]:
    return [read_table(spark, _data_dir(args), name) for name in names]


def _read_source_files(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.raw_dir:
        return read_landing_folder(spark, args.raw_dir)
    return read_table(spark, _data_dir(args), "source_files")


def _read_geocoding_inputs(spark: SparkSession, args: Arguments) -> list[DataFrame]:
    """The cache, the response log and the states. Without input tables, no address is answered."""
    answers = ("geocode_cache", "geocode_responses")
    if args.data_dir:
        cache, responses, states = _read_tables(spark, args, *answers, "state_codes")
    else:
        cache, responses = (empty_table(spark, name) for name in answers)
        states = default_state_codes(spark)
    if args.known_locations:
        known = read_known_locations(spark, args.known_locations)
        cache = seed_cache_with_known_locations(cache, known, states)
    return [cache, responses, states]


def acquire(workspace: Workspace, args: Arguments) -> None:
    """List the source files that are needed, and those still to be fetched."""
    names = ("portals", "portal_pages", "source_files", "state_codes")
    acquisition.run_acquisition(
        workspace, *_read_tables(workspace.spark, args, *names), args.years
    )


def integrate(workspace: Workspace, args: Arguments) -> None:
    """Clean and link the raw files, and publish the six integrated outputs."""
    integration.run_integration(
        workspace, _read_source_files(workspace.spark, args), args.years
    )


def geocode(workspace: Workspace, args: Arguments) -> None:
    """Add coordinates to the consolidated facility-years of an integration or of plain CSV."""
    inputs = _read_geocoding_inputs(workspace.spark, args)
    geocoding.run_geocoding(workspace, *inputs, args.forget_misses, args.csv_dir)


def build_warehouse(workspace: Workspace, args: Arguments) -> None:
    """Build the warehouse from the exports of integration and geocoding, or from plain CSV."""
    warehouse.run_warehouse(workspace, args.csv_dir)


def run(workspace: Workspace, args: Arguments) -> None:
    """Integrate, geocode and build the warehouse in one go."""
    spark = workspace.spark
    inputs = full_run.RunInputs(
        _read_source_files(spark, args), *_read_geocoding_inputs(spark, args)
    )
    full_run.run_all(
        workspace, inputs, args.years, resume=args.resume, until=args.until
    )


def refresh(workspace: Workspace, args: Arguments) -> None:
    """Publish everything anew with the files that have landed since, keeping the issued ids."""
    inputs = full_run.RunInputs.read(workspace.spark, _data_dir(args))
    publish_edition(workspace, inputs, args.years)


def stream(workspace: Workspace, args: Arguments) -> None:
    """Process what has arrived since a stream last ran, once or at intervals."""
    spark = workspace.spark
    arrivals = read_landing_stream(
        spark, args.arrivals_dir, _STREAM_INPUT_TABLES[args.name]
    )
    if args.name == "files":
        writer = facility_files.load_facility_files(workspace, arrivals, args.years)
    elif args.name == "totals":
        writer = state_totals.maintain_totals(workspace, arrivals, args.years)
    elif args.name == "links":
        index = facility_links.store_index(
            workspace, Ledger(spark, _data_dir(args)).stations
        )
        writer = facility_links.link_arrivals(workspace, arrivals, index, args.years)
    else:
        writer = provider_health.monitor_providers(workspace, arrivals)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def query(workspace: Workspace, args: Arguments) -> None:
    """Run a ready-made query, store its result as a table and show the first rows."""
    with select_years(args.years):
        write_report(
            workspace,
            args.name,
            all_queries()[args.name](workspace.spark, _data_dir(args)),
        )


def sql(workspace: Workspace, args: Arguments) -> None:
    """Run SQL on the tables and views that earlier runs published, and print the first rows."""
    full_run.register_published_tables(get_current_edition(workspace) or workspace)
    workspace.spark.sql(args.statement).show(args.rows, truncate=False)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected key=value, not {text!r}")
    return key, value


def _format_query_list() -> str:
    lines = (
        f"  {name}\n      {function.__doc__}"
        for name, function in all_queries().items()
    )
    return "\n".join(["queries:", *lines])


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--output-dir", required=True, help="folder for all that is written"
    )
    shared.add_argument(
        "--database", default=DEFAULT_DATABASE, help="name in the catalog"
    )
    shared.add_argument(
        "--compress-exports", action="store_true", help="gzip the CSV exports"
    )
    shared.add_argument("--master", help="Spark master, unless spark-submit sets it")
    shared.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="Spark setting as key=value",
    )
    tables = argparse.ArgumentParser(add_help=False)
    tables.add_argument("--data-dir", help="folder of the input tables")
    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument(
        "--raw-dir", help="folder of downloaded files, in place of source_files"
    )
    known = argparse.ArgumentParser(add_help=False)
    known.add_argument(
        "--known-locations", help="CSV of coordinates to add to the cache"
    )
    plain = argparse.ArgumentParser(add_help=False)
    plain.add_argument(
        "--csv-dir", help="folder of processed CSV files from another tool"
    )
    years = argparse.ArgumentParser(add_help=False)
    years.add_argument(
        "--start-year", type=int, help="year in which the first period starts"
    )
    years.add_argument(
        "--end-year", type=int, help="year in which the last period ends"
    )

    parser = argparse.ArgumentParser(prog="gridledger")
    commands = parser.add_subparsers(required=True)

    def add(
        action: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=[shared, *options], help=action.__doc__
        )
        command.set_defaults(action=action, **vars(DEFAULT_YEARS))
        return command

    add(acquire, tables, years)
    add(integrate, tables, raw, years)
    geocodes = add(geocode, tables, known, plain)
    geocodes.add_argument(
        "--forget-misses", action="store_true", help="drop remembered misses"
    )
    add(build_warehouse, plain)
    add(refresh, tables, years)
    runs = add(run, tables, raw, known, years)
    runs.add_argument(
        "--resume", action="store_true", help="keep the stages already completed"
    )
    runs.add_argument(
        "--until", choices=full_run.STAGES, default="warehouse", help="last stage"
    )
    streams = add(stream, tables, years)
    streams.add_argument("name", choices=_STREAM_INPUT_TABLES)
    streams.add_argument(
        "--arrivals-dir", required=True, help="folder in which Parquet files land"
    )
    streams.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    queries = add(query, tables, years)
    queries.add_argument("name", choices=all_queries(), metavar="name")
    queries.epilog, queries.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    statements = add(sql)
    statements.add_argument("statement")
    statements.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.years = YearRange(args.start_year, args.end_year)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        with scratch_scope(spark):
            workspace = Workspace(
                spark, args.output_dir, args.database, args.compress_exports
            )
            args.action(workspace, args)
    except _INPUT_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0

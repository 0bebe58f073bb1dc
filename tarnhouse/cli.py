"""Command-line interface. See ``python -m tarnhouse --help``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tarnhouse.functions.dates import CROSSING_DATE_FORMATS
from tarnhouse.operators.paging import DEFAULT_INGEST_RULES, IngestRules
from tarnhouse.operators.quarantine import find_rejected_work_lines
from tarnhouse.operators.schema_inference import infer_json_schema, describe_schema
from tarnhouse.plans import crawling, etl, serving, workflow
from tarnhouse.plans.compaction import compact_landed_files
from tarnhouse.plans.lake import CLEANED_TABLES, Lake
from tarnhouse.queries.listing import all_queries
from tarnhouse.runtime.session import build_session
from tarnhouse.sources.csv_uploads import read_csv
from tarnhouse.sources.exports import export_csv
from tarnhouse.sources.json_lines import read_lines, read_numbered_lines
from tarnhouse.sources.run_log import RunLog
from tarnhouse.sources.tables import Table
from tarnhouse.streaming import jobs

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (
        workflow.StageFailedError,
        etl.ExcessiveRowLossError,
        AnalysisException,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        print(error, error.__cause__ or "", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tarnhouse", description="Load, clean and query the lake."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, also_dates=[], by_year=False)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    refresh_parser = add_command("refresh", _refresh, "lake")
    refresh_parser.add_argument(
        "--no-ingest", action="store_true", help="start at cleaning"
    )
    refresh_parser.add_argument(
        "--no-export", action="store_true", help="stop after cleaning"
    )
    refresh_parser.add_argument(
        "--cap", type=int, help="the most works that an ingest run takes"
    )
    refresh_parser.add_argument(
        "--days", type=int, help="how far back an ingest run looks"
    )
    refresh_parser.add_argument(
        "--records-per-file", type=int, help="the most works in a landed file"
    )
    refresh_parser.set_defaults(**asdict(DEFAULT_INGEST_RULES))

    crossings_parser = add_command(
        "clean-crossings", _clean_crossings, "source", "target", "log"
    )
    works_parser = add_command("clean-works", _clean_works, "source", "target", "log")
    works_parser.add_argument(
        "--quarantine", metavar="TABLE", help="also store the rejected lines there"
    )
    add_command("compact", _compact, "source", "target")
    add_command("compact-log", _compact_log, "log", "target")

    follow_parser = add_command("follow", _run_stream, "lake")
    follow_parser.add_argument("stream", choices=jobs.JOBS_BY_NAME)
    feed_parser = add_command("feed", _run_live_feed, "lake")
    feed_parser.add_argument(
        "--buffered", action="store_true", help="land files of five minutes or 5 MB"
    )

    add_command("status", _show_status, "lake")
    add_command("infer", _infer_schema, "source").add_argument(
        "--format", choices=("csv", "json"), default="json"
    )
    sql_parser = add_command("sql", _run_sql, "lake", "statement")
    reports_parser = add_command("reports", _export_reports, "lake")
    reports_parser.add_argument(
        "--years", type=int, nargs=2, metavar=("FIRST", "LAST"), help="by default all"
    )
    run_parser = add_command("run", _run_query)
    run_parser.add_argument("query", choices=all_queries(), metavar="query")
    run_parser.add_argument("raw_tables")
    run_parser.add_argument(
        "--lake", help="where a query that writes keeps its tables and progress"
    )
    add_command("list", _list_queries)

    for command_parser in (follow_parser, feed_parser):
        command_parser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
        )
    for command_parser in (refresh_parser, follow_parser, feed_parser):
        command_parser.add_argument(
            "--raw-tables", help="folder of the raw Parquet tables, if not LAKE/raw"
        )
    for command_parser in (refresh_parser, crossings_parser):
        command_parser.add_argument(
            "--also-dates",
            nargs="+",
            metavar="FORMAT",
            help="more spellings, such as 'MMM yyyy'",
        )
    for command_parser in (refresh_parser, crossings_parser, works_parser):
        command_parser.add_argument(
            "--min-kept",
            type=float,
            default=0,
            metavar="SHARE",
            help="fail if fewer rows are kept",
        )
        command_parser.add_argument(
            "--by-year", action="store_true", help="store a folder per year"
        )
    for command_parser in (sql_parser, run_parser):
        command_parser.add_argument(
            "--export",
            metavar="FOLDER",
            help="write all rows as CSV instead of showing some",
        )
    return parser


def _refresh(options: argparse.Namespace) -> None:
    """Ingest new works, rebuild the cleaned tables, catalog them and export the summary."""
    lake = Lake(build_session(), options.lake, options.raw_tables)
    run_workflow = (
        workflow.refresh_lake if options.no_export else workflow.refresh_warehouse
    )
    ingest_rules = (
        None
        if options.no_ingest
        else IngestRules(options.cap, options.days, options.records_per_file)
    )
    result = run_workflow(lake, ingest_rules, _build_cleaning_rules(options))
    print(
        f"Ingested {result.works_ingested} works",
        *(run.headline() for run in result.runs.values()),
        sep="\n",
    )
    if result.export:
        print(f"Exported to {result.export}")


def _clean_crossings(options: argparse.Namespace) -> None:
    """Clean a directory of CSV uploads, write the result to a table and log the run."""
    run = etl.crossings_csv_etl(
        build_session(),
        options.source,
        options.target,
        options.log,
        _build_cleaning_rules(options),
    )
    print(run.report())


def _clean_works(options: argparse.Namespace) -> None:
    """Clean a directory tree of JSON Lines files, write the result to a table and log the run."""
    spark = build_session()
    if options.quarantine:
        Table(spark, options.quarantine).replace(
            find_rejected_work_lines(read_numbered_lines(spark, options.source))
        )
    print(
        etl.works_json_etl(
            spark,
            options.source,
            options.target,
            options.log,
            _build_cleaning_rules(options),
        ).report()
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact a directory tree of small JSON files into a new directory with a few large files per day."""
    daily_summary = compact_landed_files(
        read_lines(build_session(), options.source), options.target
    )
    daily_summary.orderBy("delivery_date").show(MAX_DISPLAY_ROWS)


def _compact_log(options: argparse.Namespace) -> None:
    """Compact a run log (one file per run) into a new log with a few large files."""
    compacted = RunLog(build_session(), options.log).compact(options.target)
    print(f"Copied {compacted.read().count()} records to {compacted.path}")


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    lake = Lake(build_session(), options.lake, options.raw_tables)
    jobs.JOBS_BY_NAME[options.stream].start(lake, options.every).awaitTermination()


def _run_live_feed(options: argparse.Namespace) -> None:
    """Ingest the live feed, clean the landed records and keep the works in the warehouse up to date."""
    lake = Lake(build_session(), options.lake, options.raw_tables)
    jobs.feed_to_warehouse(
        lake, options.every, jobs.BUFFER_WORKS if options.buffered else jobs.LAND_WORKS
    )
    if options.every:
        lake.spark.streams.awaitAnyTermination()


def _export_reports(options: argparse.Namespace) -> None:
    """Run the saved reports on the cleaned tables and write each to a new CSV export."""
    lake = Lake(build_session(), options.lake)
    years = tuple(options.years) if options.years else None
    output_dir = lake.path(
        "results", "reports", "{}-{}".format(*years) if years else "all"
    )
    for report in serving.period_reports(
        crawling.crawl_cleaned_tables(lake), years, output_dir
    ).values():
        print(f"Exported to {report.export}")


def _show_status(options: argparse.Namespace) -> None:
    """Crawl the cleaned tables, show their status and list their superseded directories."""
    lake = Lake(build_session(), options.lake)
    crawling.table_states(crawling.crawl_cleaned_tables(lake)).show()
    for table in filter(Table.exists, map(lake.cleaned, CLEANED_TABLES)):
        for directory in table.superseded():
            print(f"Superseded: {directory}")


def _infer_schema(options: argparse.Namespace) -> None:
    """Infer a schema from the values in raw files and print it."""
    spark = build_session()
    if options.format == "csv":
        fields = describe_schema(read_csv(spark, options.source))
    else:
        fields = infer_json_schema(read_lines(spark, options.source))
    for path, data_type in fields.toLocalIterator():
        print(f"{path}: {data_type}")


def _run_sql(options: argparse.Namespace) -> None:
    """Run SQL over the lake's tables border_crossing and works. Uploaded names, such as "port name", work too."""
    lake = Lake(build_session(), options.lake)
    crawling.crawl_cleaned_tables(lake)
    _output_result(
        serving.create_upload_alias_views(lake).sql(options.statement), options
    )


def _run_query(options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of raw tables."""
    query = all_queries()[options.query]
    query_kwargs = (
        {"lake_root": options.lake}
        if "lake_root" in inspect.signature(query).parameters
        else {}
    )
    _output_result(query(build_session(), options.raw_tables, **query_kwargs), options)


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _build_cleaning_rules(options: argparse.Namespace) -> etl.CleaningRules:
    return etl.CleaningRules(
        (*CROSSING_DATE_FORMATS, *options.also_dates), options.min_kept, options.by_year
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.export:
        print(f"Exported to {export_csv(df, options.export)}")
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)

"""Command-line interface. Exits with status 1 if a table, gate, promotion or SQL query fails."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from voltlake.catalog import MissingTableError, Tables, with_layer_prefix
from voltlake.clustering.kmeans import SEED
from voltlake.history import loads, republish
from voltlake.jobs import discover_jobs, run_job
from voltlake.lake import CONVERTED, GOLD, REPORTS, RESULTS, SILVER, STREAMED, Lake
from voltlake.models.model import build_lazy_layer
from voltlake.models.views import VIEWS
from voltlake.operators.changes import compare_versions
from voltlake.plans.impact import compute_branch_impact
from voltlake.plans.ingest import ingest
from voltlake.plans.refresh import RefreshPlan, check_layers, refresh, resume
from voltlake.plans.reviews import analyze_reviews
from voltlake.plans.segmentation import segment_customers
from voltlake.plans.streams import STREAM_NAMES, Streams
from voltlake.quality.sql_checks import SqlCheck, run_sql_checks
from voltlake.reporting import adhoc
from voltlake.reporting.dashboard import (
    CHARTS,
    SESSION_DATASETS,
    TIME_CHARTS,
    dashboard,
)
from voltlake.runtime import repartition_if_few_files
from voltlake.segmentation.rfm import rfm_features, rfm_features_by_id
from voltlake.session import build_session
from voltlake.sources import bronze
from voltlake.sources.convert import convert_json_arrays
from voltlake.sources.feeds import conform_to_schema, conform_feeds
from voltlake.sources.files import SPARK_FORMATS, read_landed

MAX_DISPLAY_ROWS = 200
LANDED_HELP = "folder of <feed>/<file>, or a .parquet table with a row per file"

# Commands return False for expected failures, such as a failed quality gate.
Command = Callable[[Lake, Namespace], bool | None]


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _read_landed_source(spark: SparkSession, source: str) -> DataFrame:
    is_table = source.rstrip("/").endswith(".parquet")
    return (
        repartition_if_few_files(spark.read.parquet(source))
        if is_table
        else read_landed(spark, source)
    )


def _get_tables(lake: Lake, layer: str, as_of: datetime | None) -> Tables:
    """Return a layer's tables by unqualified name, plus all tables as ``<layer>_<table>``."""
    if layer == STREAMED and as_of:
        raise SystemExit("Streamed tables can only be read as they are now.")
    streamed = {} if as_of else Streams(lake).tables()
    layer_tables = streamed if layer == STREAMED else lake.layer(layer, as_of)
    views = build_lazy_layer(VIEWS, layer_tables) if layer == GOLD else {}
    return ChainMap(
        layer_tables, views, with_layer_prefix(STREAMED, streamed), lake.tables(as_of)
    )


def _convert(lake: Lake, args: Namespace) -> None:
    """Convert JSON array files to JSON Lines."""
    files_df = _read_landed_source(lake.spark, args.source)
    conversion = convert_json_arrays(files_df, lake.path(CONVERTED), args.expect)
    _show(conversion.skipped())
    print(conversion.folder)


def _sync(lake: Lake, args: Namespace) -> None:
    """Load all CSV and JSON Lines files into bronze, overwriting each feed's table."""
    files_df = _read_landed_source(lake.spark, args.source)
    sync = ingest(lake, files_df, args.branch, args.convert, args.rediscover)
    _show(sync.report())
    _show(sync.notices().drop("spelling", "position").orderBy("feed", "field_name"))


def _load(lake: Lake, args: Namespace) -> None:
    """Overwrite a bronze table from a bulk export, with no limit on file size."""
    options = {"multiLine": "false"} if args.split else {}
    load_args = args.source, args.format, args.table, lake.bronze
    bronze.load_large_files(*load_args, args.schema, **options).printSchema()


def _refresh(lake: Lake, args: Namespace) -> bool:
    """Rebuild silver, gold or both, or resume a failed run."""
    options = {
        option.name: getattr(args, option.name) for option in fields(RefreshPlan)
    }
    run = (
        resume(lake, args.resume)
        if args.resume
        else refresh(lake, RefreshPlan(**options))
    )
    _show(run.journal("run_tables").orderBy("attempt", "recorded_at"))
    _show(run.journal("run_stages").orderBy("attempt", "stage_no"))
    print(run.target.root)
    return run.succeeded


def _impact(lake: Lake, args: Namespace) -> None:
    """Show how each non-main bronze branch would affect gold, and save the row-level diffs."""
    store = lake.bronze
    _show(
        compute_branch_impact(
            lake, store.log(), lambda load_ids: conform_feeds(store.tables_at(load_ids))
        )
    )


def _check(lake: Lake, args: Namespace) -> bool:
    """Run the quality gate checks on the stored tables without modifying them."""
    scans = check_layers(lake, args.layers).values()
    for scan in scans:
        _show(scan.to_frame().drop("check_name"))
    return all(scan.passed for scan in scans)


def _check_sql(lake: Lake, args: Namespace) -> bool:
    """Check that an SQL query returns no rows, and save any failing rows."""
    check = SqlCheck(args.name, args.query, args.key)
    scan, report_df = run_sql_checks(
        lake, "sql_checks", _get_tables(lake, args.layer, None), [check]
    )
    _show(report_df)
    if error := scan.results[0].error:
        print(error, file=sys.stderr)
    return scan.passed


def _loads(lake: Lake, args: Namespace) -> None:
    """List the head of every branch, or the load history of one bronze table."""
    log_df = lake.bronze.log()
    if args.table:
        audit_df = loads.load_audit(
            lake.bronze.row_load_ids(args.table), log_df, args.table
        )
        _show(audit_df.orderBy("branch", "position"))
    else:
        _show(loads.branch_heads(log_df).orderBy("table_name", "branch"))


def _compare(lake: Lake, args: Namespace) -> None:
    """Show the keys that were added, removed or changed between two loads of a bronze table."""
    old_df, new_df = (
        conform_to_schema(lake.bronze.read_load(args.table, n), args.table)
        for n in args.load_ids
    )
    _show(compare_versions(old_df, new_df, args.key))


def _restore(lake: Lake, args: Namespace) -> None:
    """Republish an earlier load of a bronze table as the latest load."""
    republish.restore_load(lake.bronze, args.table, args.load_id)


def _promote(lake: Lake, args: Namespace) -> bool:
    """Promote a branch's latest load of a bronze table to main if it passes its checks."""
    scan = republish.promote_branch(lake.bronze, args.table, args.branch).scan
    _show(scan.to_frame().drop("check_name"))
    return scan.passed


def _segment(lake: Lake, args: Namespace) -> None:
    """Cluster the customers and export the segments as CSV."""
    silver = lake.layer(SILVER)
    inputs = silver["customers"], silver["sales"]
    features_df = (
        rfm_features_by_id(*inputs, args.by_id) if args.by_id else rfm_features(*inputs)
    )
    output_dir = args.output or lake.path(REPORTS)
    result = segment_customers(
        features_df, output_dir, args.k, args.seed, args.warm_start
    )
    print(result.customers_csv, result.summary_csv, sep="\n")


def _reviews(lake: Lake, args: Namespace) -> None:
    """Export rating statistics, top terms and sentiment for product reviews."""
    report = analyze_reviews(
        lake.layer(SILVER)["product_reviews"],
        lake.layer(GOLD)["customer_segmentation"],
        lake.spark.read.parquet(args.lexicon),
        args.output or lake.path(REPORTS),
    )
    _show(report.sentiment_breakdowns.orderBy("breakdown", "bucket"))


def _dashboard(lake: Lake, args: Namespace) -> None:
    """Compute the dashboard chart data and save it as the 'dashboard' or 'time_charts' report."""
    filters = {column: values for column, *values in args.select}
    datasets = ChainMap(
        lake.layer(GOLD), build_lazy_layer(SESSION_DATASETS, lake.layer(SILVER))
    )
    name, charts = (
        ("time_charts", TIME_CHARTS) if args.over_time else ("dashboard", CHARTS)
    )
    report_df = lake.table(REPORTS, name).replace(dashboard(datasets, charts, filters))
    _show(report_df.orderBy(*report_df.drop("value").columns))


def _describe(lake: Lake, args: Namespace) -> None:
    """List a layer's tables with their columns, data types and completeness."""
    _show(adhoc.build_data_dictionary(lake.spark, lake.layer(args.layer)))


def _sql(lake: Lake, args: Namespace) -> bool:
    """Preview an SQL query on a layer's tables and views; use <layer>_<table> for other layers."""
    result = adhoc.preview_query(
        lake.spark, _get_tables(lake, args.layer, args.as_of), args.query
    )
    if result.error:
        print(result.error, file=sys.stderr)
        return False
    _show(result.rows)
    return True


def _stream(lake: Lake, args: Namespace) -> None:
    """Incrementally update a table from new files in a directory."""
    Streams(lake).start(args.name, args.source, args.every).awaitTermination()


def _job(lake: Lake, args: Namespace) -> None:
    """Run a built-in job on a directory of raw tables and save its output under 'results'."""
    _show(lake.table(RESULTS, args.name).replace(run_job(args.name, args.source, lake)))


def _format_job_list() -> str:
    return "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__}" for name, job in discover_jobs().items()
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = ArgumentParser(prog="voltlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, **kwargs) -> Callable:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.add_argument("--lake", required=True, help="the storage root")
        subparser.set_defaults(command=command)
        return subparser.add_argument

    layers_kwargs = {"nargs": "+", "choices": (SILVER, GOLD), "default": (SILVER, GOLD)}

    add_arg = add_command("convert", _convert)
    add_arg("--source", required=True, help=LANDED_HELP)
    add_arg(
        "--expect",
        nargs="+",
        default=(),
        metavar="FILE",
        help="report these if missing",
    )

    add_arg = add_command("sync", _sync)
    add_arg("--source", required=True, help=LANDED_HELP)
    add_arg("--branch", default=loads.MAIN_BRANCH)
    add_arg(
        "--convert",
        action="store_true",
        help="also convert and load the JSON array files",
    )
    add_arg(
        "--rediscover", action="store_true", help="accept retyped and removed fields"
    )

    add_arg = add_command("load", _load)
    add_arg("table")
    add_arg("--source", required=True, help="a file, folder or pattern")
    add_arg("--format", required=True, choices=SPARK_FORMATS)
    add_arg(
        "--schema", help="such as 'id bigint, name string'; by default it is inferred"
    )
    add_arg(
        "--split",
        action="store_true",
        help="split CSV files, whose fields span no lines",
    )

    add_arg = add_command("refresh", _refresh)
    add_arg("--layers", **layers_kwargs)
    add_arg(
        "--source",
        help="a folder of raw Parquet tables to use in place of the lake's bronze",
    )
    add_arg(
        "--branch", default=loads.MAIN_BRANCH, help="the branch of bronze to build from"
    )
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        help="build from bronze at this UTC time",
    )
    add_arg(
        "--gated",
        action="store_true",
        help="go past a layer only if all its checks pass",
    )
    add_arg("--key-tests", action="store_true", help="also report the key tests")
    add_arg("--quarantine", action="store_true", help="set faulty silver rows aside")
    add_arg(
        "--no-replace",
        dest="replace",
        action="store_false",
        help="fail on existing tables",
    )
    add_arg(
        "--resume",
        metavar="RUN_ID",
        help="finish this run, with the options it began with",
    )

    add_command("check", _check)("--layers", **layers_kwargs)
    add_command("impact", _impact)

    add_arg = add_command("check-sql", _check_sql)
    add_arg("name")
    add_arg("query", help="returns the rows that fail")
    add_arg("--key", help="a column of the result whose distinct values are counted")
    add_arg("--layer", default=SILVER)

    add_command("loads", _loads)("table", nargs="?")

    add_arg = add_command("compare", _compare)
    add_arg("table")
    add_arg("load_ids", type=int, nargs=2, help="the old and the new load")
    add_arg("--key", default="id")

    add_arg = add_command("restore", _restore)
    add_arg("table")
    add_arg("load_id", type=int)

    add_arg = add_command("promote", _promote)
    add_arg("table")
    add_arg("branch")

    add_arg = add_command("segment", _segment)
    add_arg("--k", type=int, default=5, help="the number of clusters")
    add_arg("--seed", type=int, default=SEED)
    add_arg(
        "--warm-start",
        action="store_true",
        help="refine the saved model, keeping its numbers",
    )
    add_arg(
        "--by-id", type=date.fromisoformat, metavar="DATE", help="keep namesakes apart"
    )
    add_arg("--output", help="by default the lake's reports folder")

    add_arg = add_command("reviews", _reviews)
    add_arg(
        "--lexicon",
        required=True,
        help="Parquet table of word, polarity, is_negator, is_stop",
    )
    add_arg("--output", help="by default the lake's reports folder")

    add_arg = add_command("dashboard", _dashboard)
    add_arg(
        "--select", nargs="+", action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    add_arg(
        "--over-time",
        action="store_true",
        help="the time series in place of the summaries",
    )

    add_command("describe", _describe)("--layer", default=GOLD)

    add_arg = add_command("sql", _sql)
    add_arg("query")
    add_arg("--layer", default=GOLD)
    add_arg(
        "--as-of",
        type=datetime.fromisoformat,
        help="read the tables as at this UTC time",
    )

    add_arg = add_command("stream", _stream)
    add_arg("name", choices=STREAM_NAMES)
    add_arg("--source", required=True, help="the folder in which files arrive")
    add_arg(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )

    add_arg = add_command(
        "job",
        _job,
        epilog=_format_job_list(),
        formatter_class=RawDescriptionHelpFormatter,
    )
    add_arg("name", choices=discover_jobs(), metavar="name")
    add_arg("--source", required=True, help="a folder of raw Parquet tables")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltlake").setLevel(logging.INFO)
    try:
        result = args.command(Lake(spark or build_session(), args.lake), args)
    except MissingTableError as error:
        print(error, file=sys.stderr)
        return 1
    return 1 if result is False else 0

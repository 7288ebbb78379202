"""Load the warehouse, inspect it, and run individual jobs."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import catalog
from starmart.database import SETTINGS_PREFIX, Database, get_session_database
from starmart.plans.activity import CHECKIN_PREFIX_SETTING
from starmart.plans.load import TABLE_KEYS, load_warehouse, open_warehouse
from starmart.quality.integrity import check_warehouse
from starmart.session import create_local_session
from starmart.settings import read_load_settings
from starmart.sinks.jdbc import load_table
from starmart.sinks.warehouse import Warehouse
from starmart.sources.intake import land_sources
from starmart.sources.tables import read_table
from starmart.streaming import businesses, reviews
from starmart.streaming.runner import FILES_PER_BATCH, read_source_stream
from starmart.workspace import remove_scratch_tables

# Streaming job name -> (job function, streaming sources, static sources).
STREAMS = {
    "dim_review": (reviews.load_review_dimension, ["reviews"], []),
    "review_changes": (reviews.track_review_changes, ["review_changes"], ["reviews"]),
    "reviews_per_category": (
        reviews.track_category_reviews,
        ["reviews"],
        ["businesses"],
    ),
    "daily_business_ratings": (reviews.track_daily_ratings, ["reviews"], []),
    "review_sessions": (reviews.track_sessions, ["reviews"], []),
    "tip_review_matches": (reviews.match_tips_to_reviews, ["tips", "reviews"], []),
    "business_upsert": (businesses.track_latest_businesses, ["business_lines"], []),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:32}{catalog.summary(job)}")
        return
    if usage_error := _get_usage_error(options):
        parser.error(usage_error)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = (
        create_local_session(options.local)
        if options.local
        else SparkSession.builder.getOrCreate()
    )
    try:
        options.handle(spark, options)
    finally:
        remove_scratch_tables(spark)


def _run_load(spark: SparkSession, options: Namespace) -> None:
    _output_result(load_warehouse(spark, read_load_settings(options.settings)), options)


def _run_extract(spark: SparkSession, options: Namespace) -> None:
    _output_result(
        land_sources(spark, read_load_settings(options.settings), options.source_dir),
        options,
    )


def _run(spark: SparkSession, options: Namespace) -> None:
    job_kwargs = (
        {"warehouse_dir": options.warehouse_dir} if options.warehouse_dir else {}
    )
    if options.checkin_prefix_length is not None:
        spark.conf.set(CHECKIN_PREFIX_SETTING, options.checkin_prefix_length)
    target = _get_target_database(spark, options) if options.database_table else None
    result = catalog.discover_jobs()[options.job](
        spark, options.source_dir, **job_kwargs
    )
    if target:
        load_table(result, target, options.database_table)
    if options.output or not target:
        _output_result(result, options)


def _get_target_database(spark: SparkSession, options: Namespace) -> Database:
    target = (
        read_load_settings(options.settings).target_database
        if options.settings
        else get_session_database(spark)
    )
    return target or sys.exit(
        f"--database-table needs --settings with a target_database, or {SETTINGS_PREFIX}url"
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    job, streaming_sources, static_sources = STREAMS[options.job]
    inputs = [
        read_source_stream(
            spark, f"{options.landing_dir}/{name}", name, options.files_per_batch
        )
        for name in streaming_sources
    ]
    inputs += [read_table(spark, options.source_dir, name) for name in static_sources]
    _output_result(job(*inputs, Warehouse(spark, options.warehouse_dir)), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    open_warehouse(spark, options.warehouse_dir)
    _output_result(spark.sql(options.statement), options)


def _run_preview(spark: SparkSession, options: Namespace) -> None:
    for name, df in open_warehouse(
        spark, options.warehouse_dir, ["clean_businesses", *TABLE_KEYS]
    ).items():
        print(name)
        df.printSchema()
        df.show(options.rows)


def _run_verify(spark: SparkSession, options: Namespace) -> None:
    violations = (
        check_warehouse(open_warehouse(spark, options.warehouse_dir))
        .filter("faulty_rows > 0")
        .collect()
    )
    if violations:
        sys.exit(
            "\n".join(
                f"{table}: {count} rows break the rule '{rule}'"
                for table, rule, count in violations
            )
        )
    print("Every key is unique, and every fact finds its dimensions.")


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=40)


def _get_usage_error(options: Namespace) -> str | None:
    if (
        options.command == "stream"
        and STREAMS[options.job][2]
        and not options.source_dir
    ):
        return f"{options.job} needs --source-dir"
    if options.command == "run" and options.warehouse_dir:
        if (
            "warehouse_dir"
            not in inspect.signature(catalog.discover_jobs()[options.job]).parameters
        ):
            return f"{options.job} stores no table; use --output to save its result"
    return None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs that 'run' accepts")

    def add_command(
        name: str, handler, help_text: str, *, has_result: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(handle=handler)
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        if has_result:
            subparser.add_argument(
                "--rows", type=int, default=20, help="how many rows to show"
            )
            subparser.add_argument(
                "--output",
                help="a new folder to save the result in, instead of showing it",
            )
        return subparser

    load = add_command("load", _run_load, "replace all dimensions and facts")
    load.add_argument("settings", help="a TOML file with the locations and connections")

    extract = add_command(
        "extract", _run_extract, "copy the sources into a new folder of source tables"
    )
    extract.add_argument(
        "settings", help="a TOML file with the locations and connections"
    )
    extract.add_argument("--source-dir", required=True)

    run = add_command("run", _run, "run one job on a folder of source tables")
    run.add_argument("job", choices=catalog.discover_jobs(), metavar="job")
    run.add_argument("--source-dir", required=True)
    run.add_argument("--warehouse-dir", help="where the job stores its tables")
    run.add_argument(
        "--database-table",
        help="replace this table of the target database with the result",
    )
    run.add_argument(
        "--settings",
        help="a TOML file that names the target database, if the session does not",
    )
    run.add_argument(
        "--checkin-prefix-length",
        type=int,
        help="characters before the business id in a check-in's id",
    )

    stream = add_command(
        "stream", _run_stream, "take in the files that have arrived since the last run"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing-dir",
        required=True,
        help="holds a folder of Parquet files per source",
    )
    stream.add_argument("--warehouse-dir", required=True)
    stream.add_argument("--source-dir", help="holds the tables that are not streamed")
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    sql = add_command("sql", _run_sql, "query a loaded warehouse")
    sql.add_argument("statement")
    sql.add_argument("--warehouse-dir", required=True)

    preview = add_command(
        "preview",
        _run_preview,
        "show each loaded table's schema and first rows",
        has_result=False,
    )
    preview.add_argument("--warehouse-dir", required=True)
    preview.add_argument(
        "--rows", type=int, default=10, help="how many rows of each table to show"
    )

    verify = add_command(
        "verify",
        _run_verify,
        "fail if a key repeats or a fact misses its dimension",
        has_result=False,
    )
    verify.add_argument("--warehouse-dir", required=True)
    return parser

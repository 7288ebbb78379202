"""Command-line interface for the corpus jobs and the pipeline."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.jobs import TOKEN_FOLDER_SETTING
from starmart.session import create_local_session
from starmart.workspace import remove_scratch_tables


def run_from_command_line(
    jobs: Mapping[str, Callable[[SparkSession, str], DataFrame]],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the selected (or only) job on a directory of tables and write the result as Parquet."""
    parser = ArgumentParser(description="Prepare a text corpus.")
    parser.set_defaults(job=next(iter(jobs)))
    if len(jobs) > 1:
        parser.add_argument("job", choices=jobs)
    parser.add_argument("--source-dir", required=True)
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--token-dir", help="a new folder for the token files, if the job writes any"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    spark = (
        create_local_session(args.local)
        if args.local
        else SparkSession.builder.getOrCreate()
    )
    if args.token_dir:
        spark.conf.set(TOKEN_FOLDER_SETTING, args.token_dir)
    try:
        jobs[args.job](spark, args.source_dir).write.parquet(args.output)
    finally:
        remove_scratch_tables(spark)

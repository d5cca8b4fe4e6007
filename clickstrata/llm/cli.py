"""Command-line interface for the training data jobs. Each job reads a data directory and writes Parquet output."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickstrata.llm import queries
from clickstrata.session import build_session
from clickstrata.sources import files

Job = Callable[[SparkSession, str], DataFrame]

JOBS = (
    queries.page_texts,
    queries.quality_rule_report,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_report,
    queries.contamination_report,
    queries.personal_data_report,
    queries.credential_report,
    queries.chat_examples,
    queries.packing_plan,
)


def build_parser(jobs: Sequence[Job]) -> ArgumentParser:
    """Build an argument parser with one subcommand per job, named after the job's function."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder with the input tables, each as <name>.parquet"
        )
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        subparser.set_defaults(job=job)
    return parser


def run_and_save_job(spark: SparkSession, args: Namespace) -> None:
    """Run the selected job and write its result as Parquet. Fails fast with FileExistsError if the output exists."""
    if files.exists(spark, args.output):
        raise FileExistsError(args.output)
    args.job(spark, args.data_dir).write.parquet(args.output)


def main(jobs: Sequence[Job] = JOBS) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser(jobs).parse_args()
    run_and_save_job(build_session(args.local), args)

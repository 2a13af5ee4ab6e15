"""Run one corpus job on a data directory: `python -m trendloom.llm JOB DATA OUTPUT`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendloom.llm import queries
from trendloom.session import build_session, local_session

JOBS = [
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.benchmark_contamination,
    queries.simhash_groups,
    queries.embedding_groups,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.source_mixture,
    queries.shard_manifest,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line and write its result as Parquet."""
    parser = ArgumentParser(
        "python -m trendloom.llm", description="Prepare a corpus for training."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, without spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job).splitlines()[0]
        job_parser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        job_parser.add_argument("data", help="folder with the input tables")
        job_parser.add_argument("output", help="new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    job_name = args.job.__name__
    spark = SparkSession.getActiveSession() or (
        local_session(job_name, args.local) if args.local else build_session(job_name)
    )
    args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

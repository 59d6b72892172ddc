"""Run one job on a corpus folder and write its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from thermoscope.llm import jobs
from thermoscope.workspace import temporary_intermediates

JOBS = (
    jobs.suffix_array_dedup,
    jobs.line_dedup,
    jobs.simhash_near_dedup,
    jobs.toxicity_scores,
    jobs.benchmark_decontamination,
    jobs.secret_scan,
    jobs.file_licenses,
    jobs.best_fit_packing,
    jobs.token_id_files,
    jobs.approximate_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. The Spark master and configuration come from ``spark-submit``."""
    parser = ArgumentParser(prog="thermoscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="corpus folder"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="new Parquet folder"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(parser.prog).config(
        "spark.ui.enabled", "false"
    )
    spark = builder.getOrCreate()
    with temporary_intermediates(spark):
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

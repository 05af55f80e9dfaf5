"""Run a corpus job on a data directory: `python -m reelrank.llm <job> --data <folder> --save <path>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelrank.llm.jobs import JOBS
from reelrank.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="reelrank.llm",
        description="Prepare a text corpus for language-model training.",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in jobs_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with the tables documents, labels and embeddings",
    )
    parser.add_argument(
        "--save",
        required=True,
        help="a new path for the result, which is written as Parquet",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    options = parser.parse_args(argv)
    spark = spark or build_session(
        options=dict(setting.split("=", 1) for setting in options.conf)
    )
    jobs_by_name[options.job](spark, options.data).write.parquet(options.save)


if __name__ == "__main__":
    main()

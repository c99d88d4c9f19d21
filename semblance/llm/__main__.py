"""Command-line interface: ``python -m semblance.llm JOB --data DATASET [--output OUT]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from semblance.llm import jobs
from semblance.session import build_session

JOBS = {
    name: function
    for name, function in inspect.getmembers(jobs, inspect.isfunction)
    if [*inspect.signature(function).parameters] == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    job_help = "\n".join(
        f"{name:24}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "semblance.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the names below"
    )
    parser.add_argument("--data", required=True, help="the dataset folder")
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    arguments = parser.parse_args(argv)
    result_df = JOBS[arguments.job](
        SparkSession.getActiveSession() or build_session(), arguments.data
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()

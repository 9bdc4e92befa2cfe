"""Command-line interface for running jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skysieve.plans import (
    audits,
    detection,
    exploration,
    features,
    fitting,
    ingest,
    injection,
    remote,
    rule,
    screening,
    stored_models,
)
from skysieve.session import build_session
from skysieve.sources.sinks import write_table
from skysieve.streaming import readings, uploads
from skysieve.streaming.runner import Pace

_JOB_MODULES = (
    detection,
    exploration,
    stored_models,
    screening,
    fitting,
    rule,
    ingest,
    audits,
    features,
    remote,
    injection,
    readings,
    uploads,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming jobs, keyed by name."""
    return {job.__name__: job for module in _JOB_MODULES for job in module.JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to the output directory, or show it if none is given."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = get_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = args.output
    if "report_dir" in job_params:
        job_kwargs["report_dir"] = args.output
    if ("pipeline_path" in job_params) != bool(args.pipeline):
        parser.error(
            f"{args.job} {'takes no' if args.pipeline else 'needs a'} --pipeline"
        )
    if args.pipeline:
        job_kwargs["pipeline_path"] = args.pipeline
    if args.every and not args.output:
        parser.error(
            "a stream that keeps running needs an output folder to resume from"
        )
    if "pace" in job_params:
        job_kwargs["pace"] = Pace(args.every, args.files_per_batch)
    elif args.every or args.files_per_batch:
        parser.error(f"{args.job} is not a stream")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skysieve").setLevel(logging.INFO)
    result_df = job(build_session(args.master), args.input, **job_kwargs)
    if not args.output:
        result_df.show()
    elif "output_dir" not in job_params:
        write_table(result_df, args.output, args.job)


def _build_parser() -> argparse.ArgumentParser:
    job_help = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in get_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="skysieve",
        description="Find spoofing in the logs of satellite-navigation receivers.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=get_jobs(), metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "input", help="the folder of the tables, or the CSV files of that job"
    )
    parser.add_argument("output", nargs="?", help="the folder to write to")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--pipeline", help="the saved pipeline to screen logs with")
    parser.add_argument(
        "--every", help='keep a stream running with this interval: "1 minute"'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the size of a stream's micro-batches"
    )
    return parser

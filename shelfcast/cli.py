"""Run a job from the command line: `python -m shelfcast <job> --data <folder>`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

import yaml

from shelfcast.errors import IngestionError
from shelfcast.plans import (
    baseline,
    cleaning,
    evaluation,
    features,
    ingestion,
    inventory,
    maintenance,
    planning,
    quality,
    reports,
    sales,
    seasonal,
    streams,
    training,
    trees,
    validation,
)
from shelfcast.session import build_session
from shelfcast.settings import apply_overrides
from shelfcast.sources.stored import TableFolder

JOB_MODULES = (
    training,
    planning,
    inventory,
    reports,
    ingestion,
    cleaning,
    quality,
    sales,
    features,
    baseline,
    validation,
    seasonal,
    trees,
    evaluation,
    maintenance,
    streams,
)


def discover_jobs() -> dict[str, Callable]:
    """Return public functions in `JOB_MODULES` that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and write the `result` table. Return 1 if a model or fold failed, otherwise 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    job_kwargs = {}
    if args.settings:
        if "settings" not in job_params:
            parser.error(f"{args.job} takes no settings file")
        overrides = yaml.safe_load(args.settings.read_text()) or {}
        job_kwargs["settings"] = apply_overrides(
            job_params["settings"].default, overrides
        )
    if args.dataset:
        if "dataset" not in job_params:
            parser.error(f"{args.job} takes no dataset")
        job_kwargs["dataset"] = args.dataset

    spark = build_session(args.master)
    output = TableFolder(spark, args.output)
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = output.path
    failures = output.table("failed_folds")
    previous_failure_dirs = failures.exists() and failures.folders()
    try:
        result_df = output.write("result", job(spark, args.data, **job_kwargs))
    except IngestionError as error:
        parser.error(str(error))
    result_df.show()
    print(f"Tables are in {output.path}")
    print("The result as plain Parquet:", *output.table("result").folders())
    if (
        not failures.exists()
        or failures.folders() == previous_failure_dirs
        or failures.read().isEmpty()
    ):
        return 0
    failures.read().show(truncate=False)
    return 1


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="shelfcast",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of the jobs listed below",
    )
    parser.add_argument(
        "--data", required=True, help="folder of the input tables or .xlsx files"
    )
    parser.add_argument(
        "--dataset", help="name of a dataset of the settings, below that folder"
    )
    parser.add_argument("--output", help="folder for the results; by default a new one")
    parser.add_argument("--settings", type=Path, help="YAML file of settings to change")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    return parser

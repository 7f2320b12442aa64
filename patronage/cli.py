"""Run a job from the command line. A job's keyword-only parameters are exposed as CLI options."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from patronage.config import Policy
from patronage.jobs import Job, all_jobs
from patronage.session import build_session
from patronage.sources.storage import JobOutput, ScratchScope

_OPTION_HELP = {
    "as_of": "analysis date, as yyyy-MM-dd",
    "customers": "number of customers to refer to",
    "files_per_batch": "most input files per micro-batch",
    "k": "number of personas",
    "max_k": "largest number of personas to try",
    "min_support": "least share of buyers that a set must have",
    "months": "number of months",
    "policy": "JSON file with the shop's own thresholds and segment rules",
    "rows": "number of rows to generate",
    "seed": "seed of all random draws",
    "top": "number of rows to list",
    "trigger_seconds": "keep running, and look for new files this often",
}


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the selected job, optionally save its result, and print the first rows."""
    jobs = jobs or all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name, data_dir, output_dir, show_rows, explain = map(
        options.pop, ("job", "input", "output", "show", "explain")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("patronage").setLevel(logging.INFO)

    spark, job = build_session(), jobs[name]
    job_writes_output = "output_dir" in inspect.signature(job).parameters
    if job_writes_output:
        options["output_dir"] = output_dir
    with ScratchScope():
        result = job(spark, data_dir, **options)
        if explain:
            result.explain("formatted")
        if output_dir and not job_writes_output:
            result = JobOutput(spark, name, output_dir).save(name, result)
        result.show(show_rows, truncate=40)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="patronage", description="Customer analytics for retail on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        parameters = inspect.signature(job).parameters
        needs_input = parameters["data_dir"].default is inspect.Parameter.empty
        subparser.add_argument(
            "--input", required=needs_input, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output", help="folder for the job's tables and reports"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the plan of the result"
        )
        for option in parameters.values():
            if option.kind is option.KEYWORD_ONLY and option.name != "output_dir":
                _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    option_type = (get_args(option.annotation) or [option.annotation])[0]
    show_default = option.default is not None and option_type is not Policy
    help_text = _OPTION_HELP.get(option.name, option.name.replace("_", " "))
    parser.add_argument(
        f"--{option.name.replace('_', '-')}",
        type={date: date.fromisoformat, Policy: _read_policy}.get(
            option_type, option_type
        ),
        default=option.default,
        help=help_text + (" (default: %(default)s)" if show_default else ""),
    )


def _read_policy(path: str) -> Policy:
    try:
        return Policy.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error

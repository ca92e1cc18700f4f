"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from tallyhouse.defaults import CUTOVER, TODAY
from tallyhouse.reports.periods import Period, standard_periods
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import export_csv
from tallyhouse.sources.registry import SERVICE_LINES, SIDE_FEEDS
from tallyhouse.steps import StepsFailed

log = logging.getLogger(__name__)

JOB_PACKAGES = (
    "plans",
    "landing",
    "narrations",
    "vault",
    "gold",
    "refresh",
    "reports",
    "audits",
    "insights",
    "streaming",
)

_PERIOD_HELP = f"FIRST_DAY:LAST_DAY, or one of: {', '.join(standard_periods(TODAY))}"

# argparse settings for each job parameter.
OPTIONS = {
    "data_dir": {"help": "the folder with the exports"},
    "out_dir": {
        "help": "the folder with the tables (default: a new one in spark.checkpoint.dir)"
    },
    "gold_dir": {
        "help": "answer from the warehouse in this folder instead of the exports"
    },
    "today": {
        "type": date.fromisoformat,
        "help": f"the reporting date (default: {TODAY})",
    },
    "cutover": {
        "type": lambda text: None if text == "none" else datetime.fromisoformat(text),
        "help": f"missing tables start from the rows fetched before this, or 'none' (default: {CUTOVER})",
    },
    "fetched_from": {
        "type": datetime.fromisoformat,
        "help": "do not read what was fetched before this",
    },
    "period": {"help": _PERIOD_HELP},
    "custom_range": {"help": _PERIOD_HELP},
    "service_lines": {"nargs": "*", "choices": SERVICE_LINES},
    "expense_groups": {"nargs": "*"},
    "expense_types": {"nargs": "*", "choices": ("Fixed", "Variable")},
    "collections": {"nargs": "*", "help": "the document collections to land"},
    "side_feeds": {
        "nargs": "*",
        "choices": SIDE_FEEDS,
        "help": "the optional bank feeds to build",
    },
    "if_exists": {"choices": ("overwrite", "append")},
    "lookback_days": {
        "type": int,
        "help": "how far before the high-water mark to read again",
    },
    "default_missing_times": {"action": argparse.BooleanOptionalAction},
    "from_landed": {
        "action": "store_true",
        "help": "read the raw tables in the output folder",
    },
    "from_gold": {
        "action": "store_true",
        "help": "read the facts in the output folder",
    },
    "pages_per_step": {"type": int, "help": "save progress after this many pages"},
    "files_per_batch": {"type": int},
    "every": {
        "help": "keep running, and look for new files at this interval, such as '1 minute'"
    },
}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    jobs_by_name = {}
    for package in JOB_PACKAGES:
        module = import_module(f"tallyhouse.{package}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs_by_name[name] = function
    return jobs_by_name


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options are suppressed so that job defaults apply."""
    parser = argparse.ArgumentParser(prog="tallyhouse")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            argument_default=argparse.SUPPRESS,
        )
        parameters = inspect.signature(job).parameters
        for option, settings in OPTIONS.items():
            if option in parameters or (option == "today" and "period" in parameters):
                required = (
                    option in parameters
                    and parameters[option].default is inspect.Parameter.empty
                )
                subparser.add_argument(
                    "--" + option.replace("_", "-"), required=required, **settings
                )
        subparser.add_argument(
            "--csv", help="write the result to this new folder instead of showing it"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return its exit code: 1 if any step failed, otherwise 0."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    csv_dir = options.pop("csv", None)
    job = jobs()[job_name]
    try:
        options = _resolve_period_options(job, options)
    except ValueError as error:
        parser.error(f"{error}. A period is {_PERIOD_HELP}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result_df = job(build_session(f"tallyhouse {job_name}"), **options)
    except StepsFailed as exc:
        log.error("%s did not complete: %s", job_name, exc)
        return 1
    if csv_dir:
        export_csv(result_df, csv_dir)
    else:
        result_df.show(100, truncate=60)
    # The scheduled run reports a failed source in its summary instead of raising.
    return int(
        job_name == "scheduled_landing_run"
        and not result_df.filter("status = 'failed'").isEmpty()
    )


def _resolve_period_options(job: Callable[..., DataFrame], options: dict) -> dict:
    """Resolve periods relative to the reporting date and return the options that the job accepts."""
    parameters = inspect.signature(job).parameters
    periods = standard_periods(options.get("today", TODAY))
    options = {"period": "This Year", **options}
    for name in {"period", "custom_range"}.intersection(options):
        start, _, end = options[name].partition(":")
        options[name] = periods.get(start) or Period(
            date.fromisoformat(start), date.fromisoformat(end)
        )
    return {name: value for name, value in options.items() if name in parameters}

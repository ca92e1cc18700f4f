"""The command line of the corpus jobs: ``python -m tallyhouse.llm JOB --data-dir CORPUS --result-dir NEW``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}

OPTIONS = {
    "tokenizer_dir": "the folder with the tokenizer files (default: $TOKENIZER_DIR)",
    "out_dir": "a new folder for the token files (default: one in spark.checkpoint.dir)",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="python -m tallyhouse.llm")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with the corpus tables"
        )
        subparser.add_argument(
            "--result-dir", required=True, help="a new folder for the result"
        )
        for option in OPTIONS.keys() & inspect.signature(job).parameters:
            subparser.add_argument(
                "--" + option.replace("_", "-"), help=OPTIONS[option]
            )
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    result_dir = options.pop("result_dir")
    JOBS[name](build_session(f"tallyhouse {name}"), **options).write.parquet(result_dir)


if __name__ == "__main__":
    main()

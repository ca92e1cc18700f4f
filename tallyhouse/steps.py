"""Run a job's independent steps concurrently, so that one failure does not stop the others."""

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

# Maximum steps submitted to the cluster at once. Small tables use the capacity that large ones leave idle.
MAX_CONCURRENT_STEPS = 16


class StepsFailed(RuntimeError):
    """Raised at the end of a job with failed steps, after all runnable steps have finished."""

    def __init__(self, errors: Mapping[str, str]):
        self.errors = dict(errors)
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )


def utc_now() -> datetime:
    """Return the current UTC time for logs and loads, timezone-naive like all other timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def format_error(error: Exception) -> str:
    """Format an error as its type and first line, short enough for a log table."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def try_run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> tuple[dict[str, T], dict[str, str]]:
    """Run every step and return the results and error messages, each keyed by step name."""
    results, errors = {}, {}
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as error:
                log.exception("%s failed", name)
                errors[name] = format_error(error)
    return results, errors


def run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run every step, then raise if any of them failed."""
    results, errors = try_run_steps(spark, steps)
    if errors:
        raise StepsFailed(errors)
    return results

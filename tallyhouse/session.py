"""SparkSession configuration for the CLI, and the setup jobs need on externally created sessions."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, Spark otherwise reports only the average shuffle block size, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Listing a table's monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A warehouse build compiles several hundred stages; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit.

    Jobs also run on any other classic (non-Connect) session, regardless of its time zone and ANSI mode.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the workers' PYTHONPATH so it imports from any working directory.

    Remote workers need the package installed or shipped with ``--py-files``.
    """
    worker_env = spark.sparkContext.environment
    import_root = str(Path(__file__).resolve().parents[1])
    existing_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in existing_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*existing_paths, import_root])

"""Helpers for Spark sessions, the shared scratch directory and concurrent job execution."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Sets the scratch directory for a local-mode session that has no ``spark.checkpoint.dir``.
LOCAL_SCRATCH_ENV_VAR = "TILLWISE_LOCAL_SCRATCH"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The next three settings reduce the fixed overhead of building and compiling each query.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("tillwise")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block. Overrides are visible to other threads."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. The folder is then the one that the caller
    names in ``TILLWISE_LOCAL_SCRATCH``, or else lies in the session's warehouse.
    """
    context = spark.sparkContext
    if (
        root := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return root
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    default_root = f"{spark.conf.get('spark.sql.warehouse.dir')}/tillwise-scratch"
    return os.environ.get(LOCAL_SCRATCH_ENV_VAR, default_root)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}_{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}

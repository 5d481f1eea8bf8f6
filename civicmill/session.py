"""Helpers for creating and configuring a Spark session and running independent actions concurrently."""

import contextlib
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12
PYTHON_BATCH_BYTES = 8_000_000

_settings_lock = threading.RLock()


def create_session(
    app_name: str = "civicmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster, or from ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Disable features meant for shared, interactive sessions; they slow down planning and code generation.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. Holds a lock, so keep the block short."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, settings[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def limit_python_batches(
    spark: SparkSession, max_bytes: int = PYTHON_BATCH_BYTES
) -> None:
    """Limit the Arrow batches sent to Python workers to ``max_bytes``, unless a limit is already configured.

    The setting is not restored, because Spark only reads it at execution time.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, max_bytes)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    A job's side outputs are too small to saturate a cluster individually. All actions run to
    completion before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

"""Spark runtime utilities: sessions, shared storage, checkpoints and concurrency."""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows planning noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session reference counts: the number of active contexts using each default.
_DEFAULTS_REF_COUNTS: WeakKeyDictionary[SparkSession, Counter[str]] = (
    WeakKeyDictionary()
)
_DEFAULTS_LOCK = Lock()


def start_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Any other session works as well."""
    config = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder, reachable by every executor, that ``spark.checkpoint.dir`` names.

    Only a local session may do without the setting: it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripsieve-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame, *, release_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss.

    With ``release_shuffles``, Spark removes the upstream shuffle files immediately instead of
    waiting for garbage collection.
    """
    spark = df.sparkSession
    shared_dir = get_shared_dir(spark)
    if not _is_subpath(spark.sparkContext.getCheckpointDir() or "", shared_dir):
        spark.sparkContext.setCheckpointDir(shared_dir)
    if not release_shuffles:
        return df.checkpoint()
    with session_defaults(spark, {_SHUFFLE_CLEANUP_KEY: "true"}):
        # A DataFrame captures this setting at creation, so create a new one.
        return df.select("*").checkpoint()


def _is_subpath(uri: str, directory: str) -> bool:
    """Check whether a Spark-qualified URI is under a possibly unqualified directory path."""
    child, parent = urlsplit(uri), urlsplit(directory)
    same_filesystem = parent.scheme in ("", child.scheme) and parent.netloc in (
        "",
        child.netloc,
    )
    return same_filesystem and f"/{parent.path.strip('/')}/" in f"{child.path}/"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the tuning settings that the session has not already set.

    Contexts may overlap across threads: a setting is unset when the last context using it exits.
    """
    with _DEFAULTS_LOCK:
        ref_counts = _DEFAULTS_REF_COUNTS.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _DEFAULTS_LOCK:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)

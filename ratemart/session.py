"""Spark session setup and the shared scratch directory that lets jobs recover from executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition's runtime size is within this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One refresh compiles several hundred classes, which the default cache of 100 would keep evicting.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Spark's default in-memory catalog is lost when the session ends, so a persistent warehouse needs the Hive catalog.
PERSISTENT_CATALOG_SETTINGS = {"spark.sql.catalogImplementation": "hive"}

_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

ROWS_PER_TASK = 250_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_TASK_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    # Scaled with the split size so that each task still reads the same number of small files.
    "spark.sql.files.openCostInBytes": 2**19,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
}

_run_id = ContextVar("run_id", default=uuid.uuid4().hex)

_limits_lock = Lock()
_limit_ref_counts: Counter[SparkSession] = Counter()
_applied_limits: dict[SparkSession, ExitStack] = {}


def build_session(
    app_name: str = "ratemart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Master and sizing come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def bounded_tasks(
    spark: SparkSession, row_count: int = 0, *, open_files: int = 0
) -> Iterator[None]:
    """Limit task size within this context so that each task can sort or hash its rows in memory.

    Spark sizes tasks by compressed bytes, but repetitive rows can be ten or more times larger in memory. This shrinks
    input splits and coalesced shuffle partitions, and sets enough shuffle partitions for `row_count` rows. Stricter
    settings are preserved. Contexts may overlap across threads; the original values are restored when the last exits.

    With `open_files`, partitioned writes use concurrent file writers instead of sorting all rows first. Once a task
    has that many files open, it falls back to sorting the rest. An existing session limit takes precedence.
    """
    with _limits_lock:
        overrides = {
            key: str(limit)
            for key, limit in _TASK_BYTE_LIMITS.items()
            if _parse_byte_size(spark.conf.get(key)) > limit
        }
        if (num_partitions := row_count // ROWS_PER_TASK + 1) > int(
            spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        ):
            overrides[_SHUFFLE_PARTITIONS_SETTING] = str(num_partitions)
        if open_files and not int(spark.conf.get(_MAX_WRITERS_SETTING)):
            overrides[_MAX_WRITERS_SETTING] = str(open_files)
        _applied_limits.setdefault(spark, ExitStack()).enter_context(
            session_settings(spark, overrides)
        )
        _limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _limits_lock:
            _limit_ref_counts[spark] -= 1
            if not _limit_ref_counts[spark]:
                del _limit_ref_counts[spark]
                _applied_limits.pop(spark).close()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse within this context and unpersist it on exit. Lost partitions are recomputed."""
    with session_settings(df.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently to make use of otherwise idle cores.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    for future in futures:
        future.result()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratemart-"))
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """Return the current run's scratch directory under the shared directory."""
    return f"{shared_folder(spark)}/ratemart-{_run_id.get()}"


@contextmanager
def separate_scratch() -> Iterator[None]:
    """Use an isolated `scratch_root` within this context."""
    token = _run_id.set(uuid.uuid4().hex)
    try:
        yield
    finally:
        _run_id.reset(token)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate files."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` to the shared directory and read it back.

    This truncates the lineage, freezes nondeterministic results, and gives the optimizer
    accurate size statistics, so downstream joins broadcast the data only if it really is small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as `64MB` or `512k`, into a number of bytes."""
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")

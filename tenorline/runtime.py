"""Spark session setup, shared scratch storage, and execution helpers."""

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any, Self
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tenorline.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Maximum input bytes per streaming micro-batch. If unset, the limit scales with the number of cores.
BATCH_BYTES = "spark.tenorline.batchBytes"
BATCH_BYTES_PER_CORE = 64 << 20
# Per-task limits on Parquet and shuffle reads in ``bounded_tasks``.
TASK_FILE_BYTES = 8 << 20
TASK_SHUFFLE_BYTES = 12 << 20
# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION_FACTOR = 8
_MAX_SAMPLED_FILES = 64

# Parquet predicate pushdown on timestamps requires this encoding; it does not work with the default INT96.
TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Performance tuning only: jobs produce the same results without these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    **TIMESTAMP_PUSHDOWN_SETTINGS,
    # Stored text is ASCII, so the slow-loading ICU case mappings would have no effect.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Listing a few months of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # A batch with live views uses more generated classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session ID, setting name) to the original value followed by the active ``session_settings`` overrides.
_changed_settings: dict[tuple[int, str], list[str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    app_name: str = "tenorline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    # Streaming state keeps its initial partition count, and the default of 200 is far too high for one machine.
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory that all executors share for checkpoints and intermediate tables.

    It is configured by ``spark.checkpoint.dir``. Only a local session may leave it unset and fall back
    to a temporary directory; on a cluster, such a directory would be lost along with its node.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="tenorline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
        shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/tenorline/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage with a checkpoint that survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def save_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, for compact storage and accurate size statistics.

    Prefer this to ``checkpoint`` for large results, and use it at least once per iteration of a loop with
    joins. A checkpoint retains its plan's *estimated* size. Joins multiply these estimates, so after a few
    iterations the planner would spend minutes on numbers with millions of digits.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTables:
    """Context manager that writes a job's intermediate tables like ``save_table`` and deletes them on exit.

    The job's results must not depend on these tables after exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        files.remove_dir(self._spark, self._folder)

    def table(self, rows: DataFrame) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        # Delete shuffle files once the table is written; otherwise they fill the disks until garbage collection.
        with session_settings(
            rows.sparkSession, {_SHUFFLE_CLEANUP: "true", **TIMESTAMP_PUSHDOWN_SETTINGS}
        ):
            rows.write.parquet(path, compression="zstd")
        table = rows.sparkSession.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete scratch tables before the context exits, such as those from a previous loop iteration."""
        for table in tables:
            files.remove_dir(self._spark, self._paths.pop(table))


def materialize_with_metrics[Kept](
    keep: Callable[[DataFrame], Kept], rows: DataFrame, **aggregates: Column
) -> tuple[Kept, dict[str, Any]]:
    """Return the result of ``keep(rows)`` and the named aggregates, computed in the same pass."""
    observation = Observation()
    materialized = keep(
        rows.observe(observation, *[c.alias(name) for name, c in aggregates.items()])
    )
    return materialized, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk, and unpersist them on exit."""
    # Let AQE coalesce partitions; otherwise a small result is cached with the full shuffle partition count.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as temporary Parquet files in the shared directory. Like ``cached``, but for data of any size."""
    with ScratchTables(rows.sparkSession, "staged") as scratch:
        yield scratch.table(rows)


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` without affecting concurrent jobs."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``rows`` to another session in the same application, so that session plans queries on them."""
    view_name = f"rows_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. Contexts may overlap; the last to exit restores the original values."""
    with _settings_lock:
        for name, value in settings.items():
            _changed_settings.setdefault(
                (id(spark), name), [spark.conf.get(name, None)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name, value in settings.items():
                values = _changed_settings.pop((id(spark), name))
                del values[values.index(value, 1)]
                if len(values) > 1:
                    _changed_settings[id(spark), name] = values
                if values[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, values[-1])


@contextmanager
def bounded_tasks(*inputs: DataFrame, pieces: int | None = None) -> Iterator[None]:
    """Limit task size within the context, so larger ``inputs`` produce more tasks rather than larger ones.

    Spark sizes tasks by compressed bytes and a fixed shuffle partition count, but IDs and tags expand
    about 20x in a sort or hash table. Stricter settings already on the session are preserved.
    ``pieces`` sets an exact shuffle partition count, as required for shuffles that feed a table's buckets.
    """
    spark = inputs[0].sparkSession
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_FILE_BYTES,
        "spark.sql.files.openCostInBytes": TASK_FILE_BYTES // 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SHUFFLE_BYTES,
    }
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: str(min(limit, parse_bytes(spark.conf.get(name))))
        for name, limit in limits.items()
    }
    n_partitions = (
        pieces
        or estimate_input_bytes(inputs)
        * _SHUFFLE_EXPANSION_FACTOR
        // TASK_SHUFFLE_BYTES
    )
    if pieces or n_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or shuffle_partitions(spark)
    ):
        settings[_INITIAL_PARTITIONS] = str(n_partitions)
    with session_settings(spark, settings):
        yield


def estimate_input_bytes(inputs: Sequence[DataFrame]) -> int:
    """Estimate the total size of the files backing ``inputs``, extrapolating from a sample if there are many."""
    paths = sorted({path for df in inputs for path in df.inputFiles()})
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        files.get_dir_size(inputs[0].sparkSession, unquote(path))
        for path in sampled_paths
    )
    return sampled_bytes * len(paths) // max(len(sampled_paths), 1)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition newly read rows across all cores before expensive text processing.

    Inputs that already have enough partitions, as all large inputs do, are not shuffled.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows if 2 * rows.rdd.getNumPartitions() > n_cores else rows.repartition(n_cores)
    )


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable by a local session's Python workers even if it is not installed.

    On a cluster, install it on the executors or ship it with ``--py-files``.
    """
    if is_local(spark):
        environment = spark.sparkContext.environment
        paths = [
            *environment.get("PYTHONPATH", "").split(os.pathsep),
            str(Path(__file__).resolve().parents[1]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def batch_limit_options(
    spark: SparkSession, files_per_batch: int | None = None
) -> dict[str, str]:
    """Return file stream options that split a backlog into bounded micro-batches without skipping any input."""
    if files_per_batch is not None:
        return {"maxFilesPerTrigger": str(files_per_batch)}
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": spark.conf.get(BATCH_BYTES, str(default_bytes))}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))

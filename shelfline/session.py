"""Session helpers: building a session and finding the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder named by the
``spark.checkpoint.dir`` setting, which on a cluster must be storage every
executor can reach. Nothing here picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Executor, Future
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PYTHON_BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# State store kept on local disk per task and checkpointed, for large stream state.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str = "local[*]", app: str = "shelfline",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the catalogue jobs expect (UTC, AQE, no UI)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: point it at a folder every executor can reach")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


_made: ContextVar[list[str] | None] = ContextVar("intermediate_tables", default=None)


def _record(path: str) -> None:
    made = _made.get()
    if made is not None:
        made.append(path)


@contextmanager
def intermediate_tables(spark: SparkSession):
    """Remove, on leaving, the intermediate tables this block stored with ``durable``.

    Only for blocks whose results are read from their own written outputs,
    never from the intermediate tables; nothing else is removed. Runs in other
    threads have blocks of their own; a block's own worker threads join it by :func:`submit`.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)


def submit(pool: Executor, job: Callable, *args) -> Future:
    """Run ``job`` in ``pool`` as part of the block of intermediate tables open here."""
    return pool.submit(copy_context().run, job, *args)


_held: dict[tuple[str, str], tuple[int, str]] = {}  # per session and setting: open blocks, and the value before the first
_held_lock = Lock()


@contextmanager
def _setting_held(spark: SparkSession, key: str, value: str):
    """Keep a session's setting at ``value`` until the last of the blocks that hold it has ended."""
    held = spark._jsparkSession.sessionUUID(), key
    with _held_lock:
        n_open, before = _held.get(held, (0, spark.conf.get(key)))
        _held[held] = n_open + 1, before
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _held_lock:
            n_open, before = _held.pop(held)
            if n_open > 1:
                _held[held] = n_open - 1, before
            else:
                spark.conf.set(key, before)


def shuffles_removed(spark: SparkSession):
    """Have Spark delete the shuffle files of each write in this block as soon as it has ended.

    For results that are read back from storage: their shuffles are never needed again, but would otherwise
    fill the executors' disks until the driver happens to collect garbage.
    """
    return _setting_held(spark, SHUFFLE_CLEANUP_KEY, "true")


def small_python_batches(spark: SparkSession):
    """Have Spark hand Python workers about 1 MB of rows at a time in the writes of this block.

    For large rows that take long to work on: by default each worker would hold up to 64 MB of them.
    """
    return _setting_held(spark, PYTHON_BATCH_KEY, "1m")


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where later steps read the same rows more than once and must see
    exactly the same values (ids built from partition positions), and so that
    a lost executor recomputes from the stored copy instead of the whole plan.
    One write job, and the read-back table carries file statistics the
    planner can use (for example to broadcast a small step result).
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    _record(path)
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def durable_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`durable`, also returning the row count, observed during the write."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    _record(path)
    seen = Observation()
    with shuffles_removed(spark):
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(seen.get["rows"])


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python path (once per session).

    Equivalent to ``spark-submit --py-files``; needed when executors do not
    have the package installed.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_shelfline_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package)
    target = os.path.join(tempfile.mkdtemp(prefix="shelfline-code-"), "shelfline.zip")
    with zipfile.ZipFile(target, "w") as bundle:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    bundle.write(path, os.path.relpath(path, parent))
    sc.addPyFile(target)
    sc._shelfline_shipped = True

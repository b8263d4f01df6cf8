"""Session settings and the shared scratch folder used by stream checkpoints and outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC so that epoch-aligned windows and
# printed times agree everywhere, adaptive execution so shuffle sizes and skewed
# partitions are re-planned from runtime statistics, and RocksDB state so that
# streaming aggregates can hold more keys than fit in executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# A task that groups rows needs about twenty times the compressed size of its part as memory.
SMALL_PARTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}

OPEN_COST = "spark.sql.files.openCostInBytes"
# To open a small file costs about as much as to split this much text into words.
SMALL_FILE_OPEN_COST = "256k"


def build_session(app_name: str = "tallystream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``conf`` entries override the defaults (for example the shuffle partition
    count, which should be sized so that one shuffle partition holds roughly
    100-200 MB at the target data size).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def in_small_parts(spark: SparkSession) -> Iterator[None]:
    """Shuffle into parts of at most some megabytes, for actions that run inside.

    Spark merges parts that are too small, so larger inputs take more tasks, not larger ones.
    """
    before = {name: spark.conf.get(name, None) for name in SMALL_PARTS}
    for name, value in SMALL_PARTS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def many_files_by_task(spark: SparkSession) -> Iterator[None]:
    """Let a task read many small files, for actions that run inside, where Spark would start one for every few.

    A value that the session has is kept.
    """
    own = spark.conf.get(OPEN_COST, None)
    if own is None:
        spark.conf.set(OPEN_COST, SMALL_FILE_OPEN_COST)
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(OPEN_COST)


def _checkpoint_root(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    return sc.getConf().get("spark.checkpoint.dir", None)


def scratch_dir(spark: SparkSession, label: str = "run") -> str:
    """Return a new, unused folder under the cluster's checkpoint directory.

    The root is the session's ``spark.checkpoint.dir`` (a shared file system on
    a cluster).  Only a local-mode session without one gets a fresh temporary
    folder, which then becomes its checkpoint directory.  Every call returns a
    new sub-folder, so runs never share or clear each other's files.
    """
    root = _checkpoint_root(spark)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running streaming or file-writing jobs on a cluster")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to a new scratch folder and go on from there.

    A lost executor then costs a reread, and the size of the files tells Spark whether it
    may broadcast the table.
    """
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

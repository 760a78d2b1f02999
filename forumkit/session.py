"""Session construction and the shared working folder.

Jobs that materialise intermediate tables (bucketed tables, stored snapshots, stream checkpoints,
written reports) put them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared storage on a cluster, so work written there survives the loss of an executor.
Only a local session with no such setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Target size of one task's input: small enough to sort and aggregate in executor memory
# without heavy spilling, large enough to keep per-task overhead low.
TASK_BYTES = 256 * 1024 * 1024


def scale_settings(input_bytes: int, task_bytes: int = TASK_BYTES) -> dict:
    """Settings sized to an input of ``input_bytes``: file splits of ``task_bytes`` and an
    initial shuffle width of one partition per ``task_bytes`` of input, which adaptive
    execution then coalesces toward its advisory size.  For 100 TB that is about 400,000
    shuffle partitions of 256 MB before coalescing."""
    partitions = max(8, -(-int(input_bytes) // task_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(task_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def build_session(app_name: str = "forumkit", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew-join splitting on.

    ``input_bytes`` (the size of the export to be read) sizes splits and shuffles with
    ``scale_settings``; ``shuffle_partitions`` and ``extra`` override single settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Per-key stream state (one entry per user) kept off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes:
        settings.update(scale_settings(input_bytes))
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_base(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    base = conf.get(CHECKPOINT_CONF, None)
    if not base:
        try:
            base = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:
            base = None
    return base or None


def shared_dir(spark: SparkSession) -> str:
    """The shared base folder for this session's materialised work.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session runs in local mode, a
    private folder is created and registered as the checkpoint folder; a cluster session without
    the setting is an error, since a machine-local folder would not survive executor loss.
    """
    base = _configured_checkpoint_base(spark)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared folder for its work")
    base = tempfile.mkdtemp(prefix="forumkit-")
    spark.conf.set(CHECKPOINT_CONF, base)
    spark.sparkContext.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared base folder."""
    return f"{shared_dir(spark)}/forumkit-runs/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(spark: SparkSession, df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage, so a lost
    executor recomputes nothing before this point."""
    shared_dir(spark)
    return df.checkpoint(eager=True)

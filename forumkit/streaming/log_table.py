"""A table kept current by a streaming aggregation in update mode.

Each micro-batch writes the rows it updated, with their full current values, to its own folder
``updates/batch=<id>``; replaying a batch after a failure rewrites that folder with the same
rows, so the sink is idempotent and a batch costs a write of its updates only.  Every
``snapshot_every`` batches the sink also writes the whole current table to
``snapshots/batch=<id>``.  The current table is the latest row per key over the newest
committed snapshot and the update folders after it, so reads stay bounded however long the
stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


class UpdateLogTable:
    def __init__(self, path: str, keys: list[str], snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def _fs(self, spark: SparkSession):
        jvm = spark._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root.getFileSystem(spark._jsc.hadoopConfiguration()), jvm

    def _snapshots(self, spark: SparkSession, below: int | None = None) -> list[int]:
        fs, jvm = self._fs(spark)
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/snapshots")
        if not fs.exists(folder):
            return []
        found = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                batch = int(name[len("batch="):])
                if below is None or batch < below:
                    found.append(batch)
        return sorted(found)

    def _latest(self, log: DataFrame) -> DataFrame:
        values = [c for c in log.columns if c not in self.keys + ["batch"]]
        latest = F.max_by(F.struct(*values, F.col("batch")), F.col("batch")).alias("_row")
        return log.groupBy(*self.keys).agg(latest).select(*self.keys, "_row.*")

    def current(self, spark: SparkSession, upto: int | None = None,
                snapshots_below: int | None = None) -> DataFrame | None:
        """The table as of batch ``upto`` (all batches when None), with a ``batch`` column,
        built from the newest snapshot older than ``snapshots_below`` (default: after upto)."""
        below = snapshots_below if snapshots_below is not None else (
            None if upto is None else upto + 1)
        snaps = self._snapshots(spark, below)
        parts = []
        start = -1
        if snaps:
            start = snaps[-1]
            parts.append(spark.read.parquet(f"{self.path}/snapshots/batch={start}")
                         .withColumn("batch", F.lit(start).cast("bigint")))
        fs, jvm = self._fs(spark)
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/updates")):
            updates = spark.read.parquet(f"{self.path}/updates").where(F.col("batch") > start)
            if upto is not None:
                updates = updates.where(F.col("batch") <= upto)
            parts.append(updates.select(*(parts[0].columns if parts else updates.columns)))
        if not parts:
            return None
        log = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return self._latest(log)

    def write_batch(self, spark: SparkSession, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/updates/batch={batch_id}")
        if self.snapshot_every and batch_id > 0 and batch_id % self.snapshot_every == 0:
            # Built without this batch's own snapshot, so a replay never reads what it replaces.
            whole = self.current(spark, upto=batch_id, snapshots_below=batch_id)
            whole.drop("batch").write.mode("overwrite").parquet(
                f"{self.path}/snapshots/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        table = self.current(spark)
        return table.drop("batch")

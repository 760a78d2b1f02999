"""A stored table updated in place by writing whole committed versions.

Layout under the table folder: ``v=<version>/data`` (Parquet rows) and ``v=<version>/batches``
(the ids of every batch merged so far).  A version counts once its ``batches`` folder holds
Spark's ``_SUCCESS`` marker, which is written after the rows, so a job lost halfway leaves no
visible half-version and the next attempt rewrites it.  Readers take the greatest committed
version.  Merges record the batch id, which makes merging the same batch twice a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

VERSION_PREFIX = "v="


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def versions(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "batches/_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _dir(self, version: int) -> str:
        return f"{self.path}/{VERSION_PREFIX}{version:012d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._dir(version) + "/data")

    def batches(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self._dir(version) + "/batches")

    def has_batch(self, batch_id: str, version: int | None = None) -> bool:
        applied = self.batches(version)
        if applied is None:
            return False
        return applied.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def commit(self, rows: DataFrame, version: int, batch_ids: DataFrame) -> int:
        """Write ``rows`` and the batch ledger as ``version``, replacing an uncommitted
        attempt of the same version."""
        target = self._dir(version)
        rows.write.mode("overwrite").parquet(target + "/data")
        batch_ids.select("batch_id").distinct().write.mode("overwrite").parquet(target + "/batches")
        return version


def batch_fingerprint(df: DataFrame) -> str:
    """Order-independent content id of a batch: row count and a sum of row hashes."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{row['h']}"


PART_PREFIX = "part="


class AppendTable:
    """A stored table that only grows: each merge commits its new rows as ``part=<n>``.

    A part becomes visible when Spark's committer finishes it (its ``_SUCCESS`` marker); an
    attempt lost halfway leaves no rows and the next attempt rewrites the same part.  The ids
    of merged batches are kept in ``_batches`` (ignored by table reads), so a batch merged
    twice adds nothing.  A merge writes its own rows only, never the rows already stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), jvm

    def parts(self) -> list[int]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith(PART_PREFIX) and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(PART_PREFIX):]))
        return sorted(found)

    def read(self) -> DataFrame | None:
        parts = self.parts()
        if not parts:
            return None
        paths = [f"{self.path}/{PART_PREFIX}{p}" for p in parts]
        return self.spark.read.parquet(*paths)

    def has_batch(self, batch_id: str) -> bool:
        fs, jvm = self._fs()
        ledger = f"{self.path}/_batches"
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(ledger)):
            return False
        return self.spark.read.parquet(ledger).where(F.col("batch_id") == batch_id) \
            .limit(1).count() > 0

    def append(self, rows: DataFrame, batch_id: str) -> int:
        part = (self.parts() or [0])[-1] + 1
        rows.write.mode("overwrite").parquet(f"{self.path}/{PART_PREFIX}{part}")
        self.spark.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(part).alias("part")) \
            .write.mode("append").parquet(f"{self.path}/_batches")
        return part

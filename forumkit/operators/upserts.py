"""Merges of a new batch into a stored table, each safe to repeat.

* comments table: insert ids not stored yet, once; stored ids stay (copies are identical).
  The table only grows, so a merge appends the new rows as a part of their own and reads
  just the stored id column: its cost follows the batch, not the table.
* current users: a batch row replaces the stored row when it is a newer version by the
  version order; new ids are inserted.
* activity table: first, last and count are combined; the batch id is recorded so that the
  same batch merged again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.operators.activity import merge_activity, user_activity
from forumkit.operators.users import latest_user_versions
from forumkit.sinks.snapshots import AppendTable, SnapshotTable, batch_fingerprint


def merge_new_comments(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows plus batch rows whose id is not stored, one row per new id."""
    fresh = batch.dropDuplicates(["id"]).join(stored.select("id"), "id", "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def merge_user_versions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Per id the winning version among the stored row and the batch rows."""
    return latest_user_versions(stored.unionByName(batch.select(*stored.columns)))


def _batch_table(spark: SparkSession, batch_id: str) -> DataFrame:
    return spark.range(1).select(F.lit(batch_id).alias("batch_id"))


def upsert(spark: SparkSession, table: SnapshotTable, batch: DataFrame, merge,
           initial=None, batch_id: str | None = None) -> int:
    """Merge ``batch`` into ``table`` with ``merge(stored, batch)`` and commit a new version.

    ``initial(batch)`` builds the first version when the table is empty.  Returns the version
    holding the result; a batch already merged returns the current version unchanged.
    """
    batch_id = batch_id or batch_fingerprint(batch)
    current = table.latest_version()
    if current is not None and table.has_batch(batch_id, current):
        return current
    if current is None:
        rows = initial(batch) if initial else batch
        ledger = _batch_table(spark, batch_id)
        return table.commit(rows, 1, ledger)
    # The new version goes to its own folder, so the write never replaces the files it reads.
    rows = merge(table.read(current), batch)
    ledger = table.batches(current).unionByName(_batch_table(spark, batch_id))
    return table.commit(rows, current + 1, ledger)


def upsert_comments(spark, table: AppendTable, batch: DataFrame, batch_id=None) -> int | None:
    """Append the batch's comments whose id is not stored yet, one row per id.  Returns the
    new part, or None when the batch was merged before."""
    batch_id = batch_id or batch_fingerprint(batch)
    if table.has_batch(batch_id):
        return None
    stored = table.read()
    fresh = batch.dropDuplicates(["id"])
    if stored is not None:
        fresh = fresh.join(stored.select("id"), "id", "left_anti").select(*batch.columns)
    return table.append(fresh, batch_id)


def upsert_users(spark, table: SnapshotTable, batch: DataFrame, batch_id=None) -> int:
    return upsert(spark, table, batch, merge_user_versions, initial=latest_user_versions,
                  batch_id=batch_id)


def upsert_activity(spark, table: SnapshotTable, comments_batch: DataFrame, batch_id=None) -> int:
    """Merge the activity of a batch of raw comments into the stored activity table."""
    batch_id = batch_id or batch_fingerprint(comments_batch)
    return upsert(spark, table, comments_batch,
                  lambda stored, b: merge_activity(stored, user_activity(b)),
                  initial=user_activity, batch_id=batch_id)

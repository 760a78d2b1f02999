"""Joins of tables stored bucketed and sorted on the join key, planned with no shuffle.

Both sides are written once with the same bucket count on their key (``write_bucketed``); the
join then reads bucket i of each side in the same task, so the plan holds no Exchange.  Tables
are external tables in the session catalog at explicit paths, because a path alone does not
carry the bucketing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.operators.lookup import estimated_bytes


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int,
                   mode: str = "errorifexists", hot: list | None = None) -> str:
    """Store ``df`` at ``path`` as table ``table`` bucketed and sorted by ``key``.

    One shuffle gives each task one bucket, so every bucket is one sorted file. Rows of the keys in
    ``hot`` (see ``hot_keys``) are dealt over ``buckets`` further tasks instead, which write files
    of their own into the same buckets; readers of other keys skip those by their statistics.
    """
    place = F.pmod(F.hash(key), F.lit(buckets))
    if hot:
        place = F.when(F.col(key).isin(hot), F.pmod(F.xxhash64(*df.columns), F.lit(buckets)) + buckets).otherwise(place)
    (df.repartitionById(2 * buckets if hot else buckets, place.cast("int")).write.mode(mode).format("parquet")
     .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))
    return table


# Rows that one bucket should hold, and so one task of a later join.
BUCKET_ROWS = 1_000_000


def bucket_count(df: DataFrame) -> int:
    """Buckets for a table of this size, 16 at least."""
    return max(16, -(-df.count() // BUCKET_ROWS))


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# Bytes of the small side that may be replicated for the hot keys of the big side.
MAX_REPLICATED_BYTES = 256 * 1024 * 1024
# Parts of a hot key when its small side is too large to replicate whole.
HOT_PARTS = 64


def hot_keys(df: DataFrame, key: str, buckets: int) -> list:
    """Keys holding more rows than an average bucket; fewer than ``buckets`` can qualify."""
    keyed = df.where(F.col(key).isNotNull()).select(key)
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") * buckets > total).select(key).collect()]


def bucketed_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  how: str = "inner", hot: list | None = None) -> DataFrame:
    """Join of two bucketed tables on their bucket keys; ``right`` is the large side and the
    two sides have distinct column names.

    Keys listed in ``hot`` (see ``hot_keys``) are split off: their right rows are streamed in
    parallel against a replicated copy of the matching left rows, so one key cannot make one
    bucket a straggler. Left rows beyond ``MAX_REPLICATED_BYTES`` are shuffled to parts of the hot
    keys instead. All other keys are merged bucket by bucket with no Exchange. ``how`` is
    ``inner`` or ``full``.
    """
    if not hot:
        return left.hint("merge").join(right, left[left_key] == right[right_key], how)
    # A null key is never hot; it must stay for outer joins.
    left_cold = left.where(F.col(left_key).isNull() | ~F.col(left_key).isin(hot))
    right_cold = right.where(F.col(right_key).isNull() | ~F.col(right_key).isin(hot))
    cold = left_cold.hint("merge").join(right_cold, left_cold[left_key] == right_cold[right_key], how)
    # Hot keys come from the right side, so every left row of a hot key has a match.
    left_hot, right_hot = left.where(F.col(left_key).isin(hot)), right.where(F.col(right_key).isin(hot))
    same = F.col(left_key) == F.col(right_key)
    if estimated_bytes(left_hot) <= MAX_REPLICATED_BYTES:
        left_hot = F.broadcast(left_hot)
    else:
        left_hot = left_hot.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))))
        right_hot = right_hot.withColumn("_right_part", F.pmod(F.xxhash64(*right.columns), F.lit(HOT_PARTS)))
        same = same & (F.col("_part") == F.col("_right_part"))
    hot_part = right_hot.join(left_hot, same, "inner" if how == "inner" else "left")
    return cold.unionByName(hot_part.select(*cold.columns))


def keyed_merge_join(spark: SparkSession, left_table: str, right_table: str,
                     how: str = "inner", hot: list | None = None) -> DataFrame:
    """Join two keyed text tables (``key, value``) on key text; the key is not output.
    Keys in ``hot`` are split off."""
    left = spark.table(left_table).select(F.col("key").alias("_lkey"), F.col("value").alias("left_value"))
    right = spark.table(right_table).select(F.col("key").alias("_rkey"), F.col("value").alias("right_value"))
    return bucketed_join(left, right, "_lkey", "_rkey", how, hot).select("left_value", "right_value")


def store_keyed_table(keyed: DataFrame, table: str, path: str, buckets: int,
                      mode: str = "errorifexists") -> list:
    """Store ``key, value`` rows as a table laid out by key; returns its hot keys."""
    hot = hot_keys(keyed, "key", buckets)
    write_bucketed(keyed.select("key", "value"), table, path, "key", buckets, mode, hot)
    return hot

"""How tightly users are knit into the comment network."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from forumkit.session import run_dir

#: Links that one row of neighbours holds at most, or nearly so.
ROW_LINKS = 10_000
#: Lowered users that are sent to every task instead of sorting all links.
SENT_USERS = 200_000
#: ``reached`` counts a user's neighbours by core, from 1 up; the last count takes all at or above the user's own.
STATE = "user_id long, linked_users long, before long, core long, reached array<long>"


def lowering() -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that moves neighbours to their new cores in ``reached`` and then lowers each user's core to the
    greatest k that k neighbours still reach. It is sent to the tasks whole, so they need not import this module."""
    def lower_cores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            core, reached = rows["core"].to_numpy(), rows["reached"].flatten().to_numpy().copy()
            begins = np.cumsum(core) - core
            moved = rows["moves"].value_lengths().fill_null(0).to_numpy()
            user = np.repeat(np.arange(len(core)), moved)
            before, after, n = (column.to_numpy() for column in rows["moves"].flatten().flatten())
            np.add.at(reached, begins[user] + np.minimum(after, core[user]) - 1, n)
            known = before > 0
            np.subtract.at(reached, (begins[user] + np.minimum(before, core[user]) - 1)[known], n[known])

            level = np.arange(len(reached)) - np.repeat(begins, core) + 1
            upto = np.cumsum(reached)
            at_least = np.repeat(upto[begins + core - 1], core) - upto + reached
            lower = np.maximum.reduceat(np.minimum(level, at_least), begins)
            top = begins + lower - 1
            reached[top] = at_least[top]
            kept = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lower)), pa.int32()),
                                            pa.array(reached[level <= np.repeat(lower, core)]))
            yield pa.record_batch([rows["user_id"], rows["linked_users"], rows["core"], pa.array(lower), kept],
                                  ["user_id", "linked_users", "before", "core", "reached"])

    return lower_cores


def network_cores(links: DataFrame) -> DataFrame:
    """``user_id, linked_users, core`` from links ``source, target`` in any direction.

    A user's core is the greatest k for which they belong to a group where everyone is linked with k others
    of the group. It begins as their number of links. Each round lowers it to the greatest k that k of their
    neighbours still reach, until nothing changes. Users keep count of their neighbours' cores, so only those
    whose core was lowered tell their neighbours, and a round sends few links once most users have settled.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "network_cores")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = links.select(F.col("source").alias("user_id"), F.col("target").alias("other"))
    both = pairs.union(pairs.select("other", "user_id")).where(F.col("user_id") != F.col("other"))
    both = stored(both.distinct(), "links")
    users = stored(both.groupBy("user_id").agg(F.count(F.lit(1)).alias("linked_users")), "users")
    piece = F.pmod(F.xxhash64("other"), F.ceil(F.col("linked_users") / ROW_LINKS))
    near = stored(both.join(users, "user_id").groupBy("user_id", piece.alias("piece"))
                  .agg(F.collect_list("other").alias("others")).drop("piece"), "neighbours")

    # A group of k + 1 users with k links each has k * (k + 1) ends of links, which bounds every core.
    most = int(both.count() ** 0.5)
    core = F.least("linked_users", F.lit(most)).cast("long")
    cores = users.select("user_id", "linked_users", F.lit(0).cast("long").alias("before"), core.alias("core"),
                         F.array_repeat(F.lit(0).cast("long"), core.cast("int")).alias("reached"))
    for turn in count(1):
        lowered = cores.where("before != core").select("user_id", "before", "core")
        changed = lowered.count()
        if not changed:
            return cores.select("user_id", "linked_users", F.col("core").cast("int").alias("core"))
        told = (near.join(F.broadcast(lowered) if changed <= SENT_USERS else lowered, "user_id")
                .select(F.explode("others").alias("user_id"), "before", "core")
                .groupBy("user_id", "before", "core").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("user_id").agg(F.collect_list(F.struct("before", "core", "n")).alias("moves")))
        cores = stored(cores.join(told, "user_id", "left").mapInArrow(lowering(), STATE), f"round-{turn}")

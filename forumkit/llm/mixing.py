"""Mixing sources to target weights by weighted fair queueing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumkit.llm.running import running_total
from forumkit.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Rows that one task sums at a time.
BUCKET_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place_in_queue() -> Column:
    """A document's place in its source's shuffled queue; equal rows share one."""
    return F.xxhash64("doc_id", "text")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], epochs: float,
                   max_repeats: int) -> DataFrame:
    """Words wanted from each source: source, source_size, target.

    ``sizes`` has one row per source (source, source_size). Sources sorted by code point, null
    last, take ``weights`` in turn and share ``epochs`` times all words. No target exceeds
    ``max_repeats`` times its source; what a source cannot take goes to the others by weight.
    Sources that reach this limit soonest come first in a running sum. Taking the first of them
    as full gives a level for the others; the right number of full ones gives the highest level.
    The windows hold one row per source.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    most = F.col("source_size") * F.lit(float(max_repeats))
    full_at = Window.orderBy("_full_at", "_rank")
    rows = (sizes.withColumn("_rank", rank)
            .withColumn("_weight", F.element_at(cycle, (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int")))
            .withColumn("_full_at", most / F.col("_weight")))
    before = full_at.rowsBetween(Window.unboundedPreceding, -1)
    after = full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(epochs))
              - F.coalesce(F.sum(most).over(before), F.lit(0.0))) / F.sum("_weight").over(after))
    rows = rows.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    return rows.select(
        "source", F.col("source_size").cast("long").alias("source_size"),
        F.least(most, F.col("_level") * F.col("_weight")).alias("target"))


def mix_plan(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), epochs: float = 1.5,
             max_repeats: int = 2) -> DataFrame:
    """What the mix takes of each source: source, source_size, target, passes, last_place.

    Every source queues its documents in shuffled order, ``max_repeats`` times over. A queued
    document's virtual finish time is the words queued up to it divided by the source's target.
    All queues are merged by finish time and cut where the running total reaches the budget.
    The cut falls at one place of each queue, so a source's share is told by the full passes
    taken and the last place taken in the pass after them.
    """
    spark = documents.sparkSession
    sized = reliable_checkpoint(spark, documents.select(
        "source", place_in_queue().alias("place"), word_count(F.col("text")).alias("size")))
    targets = reliable_checkpoint(spark, source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs, max_repeats)
        .withColumn("queue", F.xxhash64(F.col("source").isNull(), "source")))
    buckets = max(1, sized.count() * max_repeats // BUCKET_ROWS)

    queued = (sized.withColumn("queue", F.xxhash64(F.col("source").isNull(), "source"))
              .groupBy("queue", "place").agg(F.sum("size").alias("size")))
    span = F.lit(2.0 ** 64 / buckets)
    shuffled = running_total(queued, ["queue"], F.floor((F.col("place") + F.lit(2.0 ** 63)) / span),
                             [F.col("place")], F.col("size"), "upto")
    finish = ((F.col("upto") + F.col("pass") * F.col("source_size")) / F.col("target"))
    times = (shuffled.join(targets.where("target > 0"), "queue")
             .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .select("queue", "place", "pass", "size", finish.alias("finish"))
             .withColumn("all", F.lit(0)))
    merged = running_total(times, ["all"], F.floor(F.col("finish") * buckets),
                           [F.col("finish"), F.col("queue"), F.col("place")], F.col("size"), "total")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = (merged.where(F.col("total") <= F.lit(budget + 0.5))
             .groupBy("queue").agg(F.max(F.struct("pass", "place")).alias("last")))
    return targets.join(taken, "queue", "left").select(
        "source", "source_size", "target", F.coalesce("last.pass", F.lit(0)).alias("passes"),
        F.col("last.place").alias("last_place"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (3, 1, 2), epochs: float = 1.5,
                max_repeats: int = 2) -> DataFrame:
    """Every document with the number of times the mix takes it.

    The result has the columns of ``documents`` in ``doc`` and besides it size, source_size,
    target and copies. Documents without words have size 0 and are never taken. Equal rows
    share one place in the queue, so they are taken together. Null sources form a source of
    their own; an empty table gives an empty result; further columns stay inside ``doc``.
    """
    plan = mix_plan(documents, weights, epochs, max_repeats).select(
        F.struct("*").alias("plan"))
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
                            word_count(F.col("text")).alias("size"), place_in_queue().alias("place"))
    copies = F.col("plan.passes") + F.when(F.col("place") <= F.col("plan.last_place"), 1).otherwise(0)
    return (rows.join(plan, F.col("doc.source").eqNullSafe(F.col("plan.source")))
            .select("doc", "size", "plan.source_size", "plan.target",
                    F.when(F.col("size") > 0, copies).otherwise(0).cast("int").alias("copies")))

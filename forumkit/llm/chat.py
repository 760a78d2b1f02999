"""Chat formatting: collapse logged snapshots of conversations and render what remains."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_SUM = "decimal(30,0)"


def _turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns as they are rendered, with the columns the hashes cover."""
    return (conversations.where(F.col("conv_id").isNotNull())
            .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
            .distinct())


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """For each turn, its place and two sums of hashes that identify all turns up to it.

    A turn's hash covers its place, role and text, so a sum of the first k hashes names
    the first k turns and each further turn adds one term.
    """
    order = [F.col("turn").asc_nulls_last(), "role", "_text"]
    placed = (turns.select("conv_id", "turn", "role", F.xxhash64("text").alias("_text"),
                           F.xxhash64(F.lit("second"), "text").alias("_text2"))
              .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order))))
    upto = (Window.partitionBy("conv_id").orderBy("place")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    everything = Window.partitionBy("conv_id")

    def rolling(*cols) -> Column:
        return F.sum(F.xxhash64("place", "role", *cols).cast("decimal(20,0)")).over(upto).cast(HASH_SUM)

    return placed.select("conv_id", "place", F.count("*").over(everything).alias("turns"),
                         rolling("_text").alias("hash"), rolling("_text2", "_text").alias("hash2"))


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation that no longer one begins with: conv_id, turns, copies.

    A chat log stores a conversation again after every turn. Prefix hashes find the stored
    states that a longer conversation starts with, and an anti-join drops them. Of equal
    conversations the smallest conv_id stays and ``copies`` counts them.
    """
    hashes = _rolling_hashes(_turns(conversations))
    key = ["place", "hash", "hash2"]
    whole = (hashes.where("place = turns").groupBy(*key)
             .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")))
    prefixes = hashes.where("place < turns").select(*key).distinct()
    return whole.join(prefixes, key, "left_anti").select(
        "conv_id", F.col("place").alias("turns"), "copies")


def escape_markers(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|`` and so on, so that no text can pose
    as a turn marker; taking one out again restores the text."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """Render each maximal conversation as one training text: conv_id, turns, copies, text.

    Every turn becomes ``<|im_start|>role``, its text and ``<|im_end|>`` on lines of their
    own. Turns stand in order of ``turn`` (null last), then role and text hash; repeated rows
    count once. A null role reads ``unknown``, a null text is empty. Rows without a conv_id
    belong to no conversation and are left out. Other columns are ignored, and an empty table
    gives an empty result. A conversation becomes one row, so it must fit into one.
    """
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "role",
                    F.xxhash64("text").alias("hash"),
                    F.concat(F.lit("<|im_start|>"), escape_markers(F.col("role")), F.lit("\n"),
                             escape_markers(F.col("text")), F.lit("<|im_end|>\n")).alias("said"))
    rendered = (_turns(conversations).join(maximal_conversations(conversations), "conv_id")
                .groupBy("conv_id", "turns", "copies")
                .agg(F.array_sort(F.collect_list(turn)).alias("said")))
    return rendered.select("conv_id", "turns", "copies",
                           F.array_join(F.col("said.said"), "").alias("text"))

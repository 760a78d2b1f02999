"""Phrase search: which posts hold given words one after the other, from a stored index of word positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumkit.operators.discussions import post_words, word_runs, words_in


def position_index(posts: DataFrame) -> DataFrame:
    """``word, post_id, positions``: where each word stands in each post, from 0, in order.

    A post's words are gathered within its row, so no task has to sort the single words of all its posts. Rows
    are sorted by word, so that a search reads only the files and row groups of its own words. A common word
    fills several files.
    """
    placed = F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("position")))
    lines = (post_words(posts).select("post_id", F.sort_array(placed).alias("placed"))
             .select("post_id", F.col("placed.word").alias("words"), F.col("placed.position").alias("places")))
    found = word_runs("words", lambda i, j: F.slice("places", i + 1, j - i + 1).alias("positions"))
    return (lines.select("post_id", F.inline(found)).select("word", "post_id", "positions")
            .repartitionByRange("word", "post_id").sortWithinPartitions("word", "post_id"))


def find_phrases(index: DataFrame, phrases: list[str]) -> DataFrame:
    """``phrase, post_id, occurrences``: how often the words of each phrase follow one another in each post.

    Phrases are cut into words as posts are. Occurrences may overlap, a phrase given twice counts once, and
    one without words finds nothing.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", words_in(F.lower("phrase")).alias("words"))
    wanted = asked.select("phrase", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    words = [r["word"] for r in wanted.select("word").distinct().collect()]
    # Where the phrase would begin by each of its words; it stands where all of them agree.
    starts = F.transform("positions", lambda p: p - F.col("offset"))
    together = (index.where(F.col("word").isin(words)).join(F.broadcast(wanted), "word")
                .groupBy("phrase", "length", "post_id").agg(F.collect_list(starts).alias("starts"))
                .where(F.size("starts") == F.col("length")))
    common = F.aggregate("starts", F.get("starts", F.lit(0)), F.array_intersect)
    return (together.select("phrase", "post_id", F.size(common).cast("bigint").alias("occurrences"))
            .where(F.col("occurrences") > 0))

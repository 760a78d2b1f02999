"""Tags that often stand together on questions, in sets of any size."""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, functions as F

from forumkit.operators.discussions import current_posts, tag_names
from forumkit.session import reliable_checkpoint


def frequent_tag_sets(posts: DataFrame, share: float = 0.01, least: int = 2) -> DataFrame:
    """``tags, questions``: sets of two or more tags that stand together on at least ``least`` questions and on
    ``share`` of those with a tag.

    Sets grow by one tag at a time. A set can only be frequent if it is so without its last tag, so each
    round extends, on every question, just the sets that the round before kept.
    """
    spark = posts.sparkSession
    questions = current_posts(posts, "post_type_id", "tags").where((F.col("post_type_id") == 1) & F.col("tags").isNotNull())
    tagged = reliable_checkpoint(spark, questions.select("id", F.explode(tag_names("tags")).alias("tag")))
    needed = max(least, ceil(share * tagged.select("id").distinct().count() - 1e-9))

    def often(sets: DataFrame, by: str) -> DataFrame:
        return sets.groupBy(by).agg(F.count(F.lit(1)).alias("questions")).where(F.col("questions") >= needed)

    single = reliable_checkpoint(spark, tagged.join(often(tagged, "tag").select("tag"), "tag", "left_semi"))
    sets, levels = single.select("id", F.concat(F.lit("<"), "tag", F.lit(">")).alias("tags"), F.col("tag").alias("last")), []
    while True:
        longer = reliable_checkpoint(spark, sets.join(single, "id").where(F.col("tag") > F.col("last")).select(
            "id", F.concat("tags", F.lit("<"), "tag", F.lit(">")).alias("tags"), F.col("tag").alias("last")))
        kept = reliable_checkpoint(spark, often(longer, "tags"))
        levels.append(kept)
        if kept.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        sets = longer.join(kept.select("tags"), "tags", "left_semi")

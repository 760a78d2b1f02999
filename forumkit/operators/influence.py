"""Influence of users in the network of comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumkit.operators.discussions import current_posts
from forumkit.session import reliable_checkpoint


def comment_links(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """How often each user commented on posts of each other user: ``source, target, n``."""
    owners = current_posts(posts, "owner_user_id").where(F.col("owner_user_id").isNotNull())
    written = comments.where(F.col("user_id").isNotNull()).select("id", "post_id", "user_id").distinct()
    return (written.groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
            .join(owners.select(F.col("id").alias("post_id"), "owner_user_id"), "post_id")
            .where(F.col("user_id") != F.col("owner_user_id"))
            .groupBy(F.col("user_id").alias("source"), F.col("owner_user_id").alias("target"))
            .agg(F.sum("n").alias("n")))


def user_influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Each user's share of all influence: ``user_id, influence``, adding up to 1.

    Users pass ``damping`` of their influence on along their links, by how often they commented;
    those without a link pass it to everyone. The rest is shared equally. Rounds go on until no
    value changes by more than ``tolerance`` of itself.
    """
    spark = links.sparkSession
    totals = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = reliable_checkpoint(spark, links.join(totals, "source").select(
        "source", "target", (F.col("n") / F.col("total")).alias("share")))
    users = shares.select(F.col("source").alias("user_id")).union(shares.select("target")).distinct()
    passes_on = shares.select(F.col("source").alias("user_id")).distinct().withColumn("linked", F.lit(True))
    users = reliable_checkpoint(spark, users.join(passes_on, "user_id", "left"))
    n = users.count()
    ranks = users.withColumn("influence", F.lit(1.0 / max(n, 1)))
    change = 1.0
    while n and change > tolerance:
        idle = ranks.where(F.col("linked").isNull()).agg(F.sum("influence")).first()[0] or 0.0
        base = (1 - damping + damping * idle) / n
        passed = (shares.join(ranks, shares["source"] == ranks["user_id"])
                  .groupBy(F.col("target").alias("user_id")).agg(F.sum(F.col("share") * F.col("influence")).alias("got")))
        rounds = reliable_checkpoint(spark, ranks.join(passed, "user_id", "left").select(
            "user_id", "linked", F.col("influence").alias("before"),
            (F.lit(base) + F.lit(damping) * F.coalesce("got", F.lit(0.0))).alias("influence")))
        change = rounds.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0]
        ranks = rounds.drop("before")
    return ranks.select("user_id", "influence")

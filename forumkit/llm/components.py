"""Connected components of graphs larger than one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumkit.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node, component.

    ``links`` has columns a and b. Each round ties every node's larger neighbours to its smallest
    one, then does the same with its smaller neighbours, until nothing changes. That takes a
    number of rounds that grows with the logarithm of the longest path. A node with very many
    links is reduced to a minimum before anything is sent.
    """
    spark = links.sparkSession

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    def tie(pairs: DataFrame) -> DataFrame:
        return pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    pairs = reliable_checkpoint(spark, tie(links))
    before, now = None, state(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tie(both.join(smallest(both), "a").where("b > a")
                    .select(F.col("b").alias("a"), F.least("a", "least").alias("b")))
        low = smallest(large)
        small = tie(large.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                    .unionByName(low.select("a", F.col("least").alias("b"))))
        pairs = reliable_checkpoint(spark, small)
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

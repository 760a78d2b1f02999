"""A hot author holding a third of all comments is split across tasks by every join mode."""

import pytest
from pyspark.sql import functions as F

from forumkit.operators import joins as jo
from forumkit.plans._common import comments, users

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def hot_comments(spark, sf001):
    # Made up for the test: every third comment is reassigned to user 1, so one author holds
    # a third of all rows.  The scan is spread over several map tasks, as a large input is:
    # a hot partition is split along map outputs.
    c = comments(spark, sf001).repartition(8).where(F.col("user_id").isNotNull())
    return c.withColumn("user_id", F.when(F.col("id") % 3 == 0, F.lit(1).cast("bigint"))
                        .otherwise(F.col("user_id")))


@pytest.mark.parametrize("mode", ["inner", "leftouter", "rightouter", "fullouter", "anti"])
def test_hot_author_partition_is_split(skew_session, sf001, mode):
    spark = skew_session
    df = jo.user_comment_join(users(spark, sf001), hot_comments(spark, sf001), mode)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in text and "AQEShuffleRead skewed" in text

"""Invariants across jobs: physical join layouts agree, and stored work lands in the shared
checkpoint folder."""

import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from forumkit.operators import bucketed as bk
from forumkit.operators import joins as jo
from forumkit.operators.lookup import author_lookup
from forumkit.operators.users import latest_user_versions
from forumkit.plans._common import comments, users
from forumkit.schemas import COMMENT_COLUMNS, USER_COLUMNS
from forumkit.session import run_dir, shared_dir

ORDER = ["u_" + c for c in USER_COLUMNS] + ["c_" + c for c in COMMENT_COLUMNS]


def rows(df):
    return Counter(map(tuple, df.select(*ORDER).collect()))


def test_three_inner_joins_agree_when_ids_are_unique(spark, sf001, scratch):
    u = latest_user_versions(users(spark, sf001))
    c = comments(spark, sf001)
    shuffle_join = jo.user_comment_join(u, c, "inner")
    lookup = author_lookup(spark, c, u)
    u_name, c_name = bk.unique_table_name("inv_users"), bk.unique_table_name("inv_comments")
    bk.write_bucketed(jo.prefixed(u, "u_"), u_name, os.path.join(scratch, u_name), "u_id", 16)
    bk.write_bucketed(jo.prefixed(c.where(F.col("user_id").isNotNull()), "c_"), c_name,
                      os.path.join(scratch, c_name), "c_user_id", 16)
    hot = bk.hot_keys(spark.table(c_name), "c_user_id", 16)
    bucketed = bk.bucketed_join(spark.table(u_name), spark.table(c_name), "u_id", "c_user_id",
                                "inner", hot)
    assert rows(shuffle_join) == rows(lookup) == rows(bucketed)


def test_run_folders_live_under_the_checkpoint_folder(spark):
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first.startswith(base) and first != second


def test_scale_settings_follow_input_size():
    from forumkit.session import scale_settings
    small, big = scale_settings(10), scale_settings(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_stated_laws(spark, dataset):
    from forumkit.functions import dump_instant
    from forumkit.plans import comments as cp
    from forumkit.plans import users as up
    from tests.conftest import data_root
    d = os.path.join(data_root(), dataset)
    activity = cp.comment_activity(spark, d)
    assert activity.where(F.col("min_date") > F.col("max_date")).count() == 0
    assert activity.where(F.col("comment_count") < 1).count() == 0
    qualifying = comments(spark, d).where(F.col("user_id").isNotNull()
                                          & dump_instant("creation_date").isNotNull()).count()
    assert activity.agg(F.sum("comment_count")).first()[0] == qualifying
    n_users = users(spark, d).count()
    assert up.users_per_state(spark, d).agg(F.sum("user_count")).first()[0] == n_users
    assert up.users_per_state_corrected_codes(spark, d).agg(F.sum("user_count")).first()[0] == n_users
    distinct_ids = users(spark, d).select("id").distinct().count()
    assert up.latest_user_versions(spark, d).count() == distinct_ids
    assert cp.comment_dedup(spark, d).count() == comments(spark, d).select("id").distinct().count()

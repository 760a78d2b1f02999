"""Merging batches into stored tables: results equal the whole-table jobs, and merging the same
batch twice changes nothing."""

import os
from collections import Counter

from pyspark.sql import functions as F

from forumkit.operators.activity import user_activity
from forumkit.operators.comments import dedup_comments
from forumkit.operators.upserts import upsert_activity, upsert_comments, upsert_users
from forumkit.operators.users import latest_user_versions
from forumkit.plans._common import comments, users
from forumkit.sinks.snapshots import AppendTable, SnapshotTable


def same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


def test_activity_upsert_is_idempotent(spark, sf001, scratch):
    c = comments(spark, sf001)
    a, b = c.where(F.col("id") < 6000), c.where(F.col("id") >= 6000)
    table = SnapshotTable(spark, os.path.join(scratch, "activity"))
    upsert_activity(spark, table, a)
    v = upsert_activity(spark, table, b)
    assert upsert_activity(spark, table, b) == v
    assert same(table.read(), user_activity(c))


def test_comment_upsert_inserts_new_ids_once(spark, sf001, scratch):
    c = comments(spark, sf001)
    a, b = c.where(F.col("id") <= 7000), c.where(F.col("id") >= 5000)
    table = AppendTable(spark, os.path.join(scratch, "comments"))
    upsert_comments(spark, table, a)
    upsert_comments(spark, table, b)
    assert upsert_comments(spark, table, b) is None
    upsert_comments(spark, table, b, batch_id="again")
    assert table.parts() == [1, 2, 3]
    assert same(table.read(), dedup_comments(c))


def test_user_upsert_applies_newer_versions(spark, sf001, scratch):
    usr = users(spark, sf001)
    late = F.coalesce(F.col("last_access_date").startswith("2018"), F.lit(False))
    table = SnapshotTable(spark, os.path.join(scratch, "users"))
    upsert_users(spark, table, usr.where(~late))
    upsert_users(spark, table, usr.where(late))
    upsert_users(spark, table, usr.where(late), batch_id="replay")
    assert same(table.read(), latest_user_versions(usr))

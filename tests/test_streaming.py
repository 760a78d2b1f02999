"""Streams fed in two parts against one checkpoint equal the batch jobs: a restart loses and
repeats nothing."""

import glob
import os
from collections import Counter
import shutil

import pytest
from pyspark.sql import functions as F

from forumkit import streaming as st
from forumkit.operators.activity import user_activity
from forumkit.operators.hot_words import exact_select
from forumkit.operators.lengths import avg_length_by_hour
from forumkit.plans._common import comments, hot_words


def split_files(df, order_col, folder, parts=4):
    df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col) \
        .write.mode("overwrite").parquet(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*.parquet")))


def same(a, b):
    return Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


@pytest.fixture()
def comment_source(spark, sf001, scratch):
    files = split_files(comments(spark, sf001), "id", os.path.join(scratch, "all"))
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    return files, source


def feed(files, source):
    for f in files:
        shutil.copy(f, source)


def test_activity_stream_survives_restart(spark, sf001, scratch, comment_source):
    files, source = comment_source
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    feed(files[:2], source)
    st.comment_activity_stream(spark, st.read_comment_stream(spark, source, 1), table, cp)
    feed(files[2:], source)
    result = st.comment_activity_stream(spark, st.read_comment_stream(spark, source, 1), table, cp)
    assert len(glob.glob(os.path.join(table, "updates", "batch=*"))) >= 4
    assert same(result, user_activity(comments(spark, sf001)))


def test_activity_stream_snapshots_keep_reads_bounded(spark, sf001, scratch, comment_source):
    files, source = comment_source
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    feed(files[:3], source)
    st.comment_activity_stream(spark, st.read_comment_stream(spark, source, 1), table, cp, 2)
    feed(files[3:], source)
    result = st.comment_activity_stream(spark, st.read_comment_stream(spark, source, 1), table,
                                        cp, 2)
    assert glob.glob(os.path.join(table, "snapshots", "batch=2", "_SUCCESS"))
    assert same(result, user_activity(comments(spark, sf001)))


def test_hourly_length_stream(spark, sf001, scratch, comment_source):
    files, source = comment_source
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    feed(files[:1], source)
    st.hourly_length_stream(spark, st.read_comment_stream(spark, source, 1), table, cp)
    feed(files[1:], source)
    result = st.hourly_length_stream(spark, st.read_comment_stream(spark, source, 2), table, cp)
    assert same(result, avg_length_by_hour(comments(spark, sf001)))


def test_append_streams_write_each_row_once(spark, sf001, scratch, comment_source):
    files, source = comment_source
    feed(files[:2], source)
    words = hot_words(spark, sf001)
    out, cp = os.path.join(scratch, "hot"), os.path.join(scratch, "hot_cp")
    ids_out, ids_cp = os.path.join(scratch, "ids"), os.path.join(scratch, "ids_cp")
    st.hot_word_comment_stream(spark, st.read_comment_stream(spark, source, 1), words, out, cp)
    st.distinct_commenter_stream(spark, st.read_comment_stream(spark, source, 1), ids_out, ids_cp)
    feed(files[2:], source)
    hot = st.hot_word_comment_stream(spark, st.read_comment_stream(spark, source, 1), words, out, cp)
    ids = st.distinct_commenter_stream(spark, st.read_comment_stream(spark, source, 1), ids_out, ids_cp)
    all_comments = comments(spark, sf001)
    assert same(hot, exact_select(spark, all_comments, words))
    assert ids.count() == ids.distinct().count()
    assert same(ids, all_comments.where(F.col("user_id").isNotNull()).select("user_id").distinct())

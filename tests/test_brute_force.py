"""Jobs without a SQL statement, checked against plain Python over the same rows."""

import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from forumkit.plans import comments as c
from forumkit.plans import hot_words as h
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?")


def table(data_dir, name, columns=None):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet"), columns=columns).to_pylist()


def valid_hour(text):
    import datetime as dt
    if text is None or not DATE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text[:19], "%Y-%m-%dT%H:%M:%S").hour
    except ValueError:
        return None


def utf16(text):
    return len(text.encode("utf-16-be")) // 2


@pytest.fixture(params=DATASETS)
def data_dir(request):
    d = os.path.join(data_root(), request.param)
    if not os.path.isdir(d):
        pytest.skip("no data")
    return d


def test_approx_distinct_commenters_within_five_percent(spark, data_dir):
    exact = len({r["user_id"] for r in table(data_dir, "forum_comments", ["user_id"]) if r["user_id"] is not None})
    approx = c.approx_distinct_commenters(spark, data_dir).first()["approx_commenters"]
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_median_rank_bound(spark, data_dir):
    lengths = defaultdict(list)
    for r in table(data_dir, "forum_comments", ["text", "creation_date"]):
        hour = valid_hour(r["creation_date"])
        if hour is not None and r["text"] is not None:
            lengths[hour].append(utf16(r["text"]))
    got = {r["hour"]: r["approx_median"] for r in c.approx_median_length_by_hour(spark, data_dir).collect()}
    assert set(got) == set(lengths)
    for hour, values in lengths.items():
        values.sort()
        n, m = len(values), got[hour]
        assert m in values
        lo, hi = values.index(m), n - 1 - values[::-1].index(m)
        assert min(abs(k - n / 2) for k in (lo, hi)) <= 0.01 * n or lo <= n / 2 <= hi


def test_bloom_filter_contains_every_hot_word(spark, data_dir):
    from pyspark.sql import functions as F
    from forumkit.functions import hot_word_key
    from forumkit.operators.hot_words import bloom_select
    words = h.hot_words(spark, data_dir).where(hot_word_key("word").isNotNull()).select(
        F.monotonically_increasing_id().alias("id"), F.col("word").alias("text"))
    assert bloom_select(words, h.hot_word_bloom_build(spark, data_dir)).count() == words.count() > 0


def test_bloom_job_has_no_false_negatives_and_bounded_false_positives(spark, data_dir):
    from collections import Counter as C
    from pyspark.sql import functions as F
    from forumkit.functions.text import cleaned_hot_word_tokens
    from forumkit.plans._common import comments
    chosen = C(map(tuple, h.hot_word_comments(spark, data_dir).collect()))
    exact = C(map(tuple, h.hot_word_comments_exact(spark, data_dir).collect()))
    assert not (exact - chosen)
    extra = sum((chosen - exact).values())
    exact_df = h.hot_word_comments_exact(spark, data_dir)
    others = comments(spark, data_dir).where(F.col("text").isNotNull()).exceptAll(exact_df)
    probes = others.select(F.size(F.array_remove(F.array_distinct(
        cleaned_hot_word_tokens("text")), "")).alias("k")).agg(F.sum("k")).first()[0]
    assert extra <= 0.012 * probes + 10

"""Operators on the hand-made tables, with the results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forumkit.functions import CORRECTED_STATE_CODES
from forumkit.operators import activity as act
from forumkit.operators import hot_words as hw
from forumkit.operators import joins as jo
from forumkit.operators import lengths as ln
from forumkit.operators import ordering as od
from forumkit.operators import users as uo
from forumkit.operators.lookup import author_lookup
from forumkit.sources.readings import parse_reading_lines
from forumkit.sources.xml_dump import scan_xml_rows
from tests.fixtures import POST_LINES, READING_LINES, comments_df, lines_df, users_df


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_scan_keeps_only_record_lines(spark):
    rows = scan_xml_rows(lines_df(spark, POST_LINES)).collect()
    assert len(rows) == 6
    assert rows[0]["attrs"]["Id"] == "1"


def test_location_and_state_counts(spark):
    users = users_df(spark)
    assert as_dict(uo.users_per_location(users), "location", "user_count") == {
        "Austin, TX": 2, "Rio de Janeiro": 1, "Pierre, SD": 1, "Fresno, CA, USA": 1}
    assert as_dict(uo.users_per_state(users), "state", "user_count") == {
        "TX": 2, "DE": 1, "Unknown": 2, "NullOrEmpty": 2}
    assert as_dict(uo.users_per_state(users, CORRECTED_STATE_CODES), "state", "user_count") == {
        "TX": 2, "DE": 1, "SD": 1, "Unknown": 1, "NullOrEmpty": 2}


def test_observed_state_counters_match_grouped_counts(spark):
    observed, obs = uo.observe_state_counters(users_df(spark))
    observed.write.format("noop").mode("overwrite").save()
    counts = {k: v for k, v in obs.get.items() if v}
    assert counts == {"TX": 2, "DE": 1, "Unknown": 2, "NullOrEmpty": 2}


def test_top_k_reputations_collapse_ties_and_sort_ascending(spark):
    got = [r[0] for r in uo.top_k_reputations(users_df(spark), 3).collect()]
    assert got == [42, 500, 9000]


def test_top_reputation_users_dense_rank(spark):
    got = {(r["id"], r["value_rank"]) for r in uo.top_reputation_users(users_df(spark), 2).collect()}
    assert got == {(10, 1), (1, 2), (2, 2)}


def test_latest_version_prefers_valid_later_access_then_views(spark):
    base = list(users_df(spark).collect()[0])
    rows = [tuple(base),
            tuple(base[:1] + ["600"] + base[2:4] + ["2016-03-02T10:00:00.000"] + base[5:]),
            tuple(base[:1] + ["700"] + base[2:4] + ["never"] + base[5:8] + [99] + base[9:]),
            tuple(base)]
    got = uo.latest_user_versions(users_df(spark, rows)).collect()
    assert len(got) == 1 and got[0]["reputation"] == "600"


def test_user_activity_and_sort(spark):
    activity = act.user_activity(comments_df(spark))
    got = {r["user_id"]: (r["min_date"], r["max_date"], r["comment_count"]) for r in activity.collect()}
    assert got[1] == (dt.datetime(2015, 1, 1, 9), dt.datetime(2015, 2, 1, 9, 30, 0, 500000), 2)
    assert got[2][2] == 1 and got[99][0] == got[99][1]
    assert [r["user_id"] for r in act.sort_by_comment_count(activity).collect()] == [2, 99, 1]


def test_activity_report_line_format(spark):
    lines = sorted(r[0] for r in act.activity_report_lines(act.user_activity(comments_df(spark))).collect())
    assert lines[0] == ("1\tMinDate: Thu Jan 01 09:00:00 UTC 2015\tMaxDate: Sun Feb 01 09:30:00 UTC "
                        "2015\tCommentCounts: 2")


def test_length_statistics(spark):
    comments = comments_df(spark)
    avg = {r["hour"]: (r["avg_length"], r["avg_length_floor"]) for r in ln.avg_length_by_hour(comments).collect()}
    assert avg == {9: (10.75, 10), 23: (5.0, 5)}
    hist = sorted(tuple(r) for r in ln.length_histogram_by_hour(comments).collect())
    assert hist == [(9, 9, 2), (9, 10, 1), (9, 15, 1), (23, 5, 1)]
    stats = {r["hour"]: (r["median"], r["stddev"]) for r in ln.length_median_stddev_by_hour(comments).collect()}
    assert stats[9][0] == 9.5 and abs(stats[9][1] - 2.8722813232690143) < 1e-12
    assert stats[23] == (5.0, None)


def test_histogram_statistics_equal_direct_statistics(spark, sf001):
    from forumkit.plans._common import comments
    c = comments(spark, sf001)
    direct = sorted(tuple(r) for r in ln.length_median_stddev_by_hour(c).collect())
    split = c.where(F.col("id") % 2 == 0), c.where(F.col("id") % 2 == 1)
    merged = ln.merge_histograms(*[ln.length_histogram_by_hour(x) for x in split])
    assert sorted(tuple(r) for r in ln.median_stddev_from_histogram(merged).collect()) == direct


def test_top_commenters_include_ties(spark):
    rows = [(i, 1, 0, "t", "2015-01-01T00:00:00.000", u, None)
            for i, u in enumerate([1, 1, 1, 2, 2, 3, 3, 4, 5, 6])]
    got = {(r["user_id"], r["comment_count"], r["count_rank"])
           for r in act.top_commenters(act.user_activity(comments_df(spark, rows)), 2).collect()}
    assert got == {(1, 3, 1), (2, 2, 2), (3, 2, 2)}


def test_join_modes_row_counts(spark):
    users, comments = users_df(spark), comments_df(spark)
    counts = {m: jo.user_comment_join(users, comments, m).count() for m in jo.JOIN_MODES}
    assert counts == {"inner": 4, "leftouter": 9, "rightouter": 5, "fullouter": 10, "anti": 6}
    assert jo.user_comment_join(users, comments, "FullOuter").count() == 10
    with pytest.raises(ValueError):
        jo.user_comment_join(users, comments, "sideways")


def test_full_join_is_inner_plus_symmetric_anti(spark, sf001):
    from forumkit.plans._common import comments, users
    u, c = users(spark, sf001), comments(spark, sf001)
    full = jo.user_comment_join(u, c, "fullouter")
    parts = jo.user_comment_join(u, c, "inner").unionByName(jo.user_comment_join(u, c, "anti"))
    assert full.exceptAll(parts).count() == 0 and parts.exceptAll(full).count() == 0


def test_author_lookup_keeps_comment_side(spark):
    users, comments = users_df(spark), comments_df(spark)
    assert author_lookup(spark, comments, users).count() == 4
    left = author_lookup(spark, comments, users, keep_unknown=True)
    assert left.count() == 5
    assert left.columns[0] == "c_id" and left.columns[7] == "u_id"
    assert author_lookup(spark, comments, users, budget_bytes=0).count() == 4


def test_bloom_and_exact_hot_words(spark):
    comments = comments_df(spark)
    words = spark.createDataFrame([("spark",), ("dont",), ("",), ("C++",)], "word string")
    exact = sorted(r["id"] for r in hw.exact_select(spark, comments, words).collect())
    assert exact == [1, 4]
    assert sorted(r["id"] for r in hw.exact_select(spark, comments, words, max_literal_words=0).collect()) == exact
    bloom = hw.bloom_build(words)
    assert set(exact) <= {r["id"] for r in hw.bloom_select(comments, bloom).collect()}
    assert hw.bloom_select(comments, hw.bloom_build(words.where("word = ''"))).count() == 0


def test_long_word_lists_keep_their_error_rate(spark):
    # Made-up words: half of them are hot, and each comment holds one word.
    letters = F.translate(F.md5(F.col("id").cast("string")), "0123456789", "ghijklmnop")
    words = spark.range(60_000).select("id", letters.alias("word"))
    comments = words.select(F.col("id") + 1, F.concat_ws(" ", F.lit("4!"), "word").alias("text")).toDF("id", "text")
    bloom = hw.bloom_build(words.where("id % 2 = 0").drop("id"), fpp=0.01)
    attached = {r["id"] - 1 for r in hw.bloom_select(comments, bloom).collect()}
    joined = {r["id"] - 1 for r in hw.bloom_select(comments, bloom, max_attached_slots=0).collect()}
    assert attached == joined >= set(range(0, 60_000, 2))
    assert 0.005 < (len(attached) - 30_000) / 30_000 < 0.012
    assert [hw.false_positive_rate(n / hw.filter_slots(n, rate)) <= rate for n in (1, 10**9) for rate in (0.1, 1e-5)] == [True] * 4


def test_hot_words_with_spaces_match_cleaned_tokens(spark):
    # Made-up comments: "a-b" cleans to "a b"; "a--b" cleans to "a  b".
    comments = comments_df(spark, [(1, 1, 0, "x a-b y", "2015-01-01T00:00:00.000", 1, None),
                                   (2, 1, 0, "a--b", "2015-01-01T00:00:00.000", 1, None),
                                   (3, 1, 0, "ab", "2015-01-01T00:00:00.000", 1, None)])
    words = spark.createDataFrame([("a b",), ("ab",)], "word string")
    assert sorted(r["id"] for r in hw.exact_select(spark, comments, words).collect()) == [1, 3]
    bloom = hw.bloom_build(words)
    assert {1, 3} <= {r["id"] for r in hw.bloom_select(comments, bloom).collect()}


def test_bloom_has_no_false_negatives_and_bounded_false_positives(spark, sf001):
    from forumkit.functions.text import cleaned_hot_word_tokens
    from forumkit.plans._common import comments, hot_words
    c, w = comments(spark, sf001), hot_words(spark, sf001)
    exact = hw.exact_select(spark, c, w)
    chosen = hw.bloom_select(c, hw.bloom_build(w))
    assert exact.exceptAll(chosen).count() == 0
    extra = chosen.exceptAll(exact).count()
    non_matching = c.where(F.col("text").isNotNull()).exceptAll(exact)
    probes = non_matching.select(F.size(F.array_remove(F.array_distinct(cleaned_hot_word_tokens("text")), "")).alias("k")) \
        .agg(F.sum("k")).first()[0]
    assert extra <= 0.012 * probes + 10


def test_readings_parse_and_monthly_order(spark):
    readings = parse_reading_lines(lines_df(spark, READING_LINES))
    assert readings.count() == 7
    got = {r["year_month"]: r["temperatures"] for r in od.monthly_temperature_order(readings).collect()}
    assert got == {"200111": [9, 40], "201201": [-3, 5, 5, 45], "20121": [4]}
    desc = {r["year_month"]: r["temperatures"] for r in od.monthly_temperature_order(readings, False).collect()}
    assert desc["201201"] == [45, 5, 5, -3]
    rows = [(r["year_month"], r["temperature"]) for r in od.monthly_temperature_rows(readings).collect()]
    assert rows[:3] == [("200111", 9), ("200111", 40), ("201201", -3)]
    rng = {r["year_month"]: (r["min_temperature"], r["max_temperature"], r["n"])
           for r in od.monthly_temperature_range(readings).collect()}
    assert rng["201201"] == (-3, 45, 4)


def test_year_buckets_and_range_sort(spark):
    users = users_df(spark)
    users = users.unionByName(users.where(F.col("id") == 3))
    buckets = {}
    for r in od.bucket_layout(od.year_buckets(users), 2).collect():
        buckets.setdefault(r["bucket"], []).append(r["id"])
    assert {k: sorted(v) for k, v in buckets.items()} == {0: [1, 3], 1: [2], 2: [4], 3: [6]}
    order = [r["id"] for r in od.range_sorted(users_df(spark), 3).collect()]
    assert order == [3, 6, 1, 2, 4, 5]


def test_answer_latency_ignores_the_session_time_zone(spark):
    from forumkit.operators.posts import answer_latency, typed_posts
    # Made-up posts: an answer two hours after a question asked across a daylight-saving switch.
    lines = lines_df(spark, [
        '  <row Id="1" PostTypeId="1" CreationDate="2015-03-08T01:30:00.000" />',
        '  <row Id="2" PostTypeId="2" ParentId="1" CreationDate="2015-03-08T03:30:00.000" />',
        '  <row Id="3" PostTypeId="1" CreationDate="2015-03-09T00:00:00.000" />'])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {r["question_id"]: (r["answer_count"], r["latency_seconds"])
               for r in answer_latency(typed_posts(lines)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {1: (1, 7200.0), 3: (0, None)}


def test_bucketed_joins_on_fixtures_match_shuffle_joins(spark, scratch):
    from forumkit.operators import bucketed as bk
    users, comments = users_df(spark), comments_df(spark).where(F.col("user_id").isNotNull())
    u_name, c_name = bk.unique_table_name("fx_users"), bk.unique_table_name("fx_comments")
    bk.write_bucketed(jo.prefixed(users, "u_"), u_name, f"{scratch}/{u_name}", "u_id", 4)
    bk.write_bucketed(jo.prefixed(comments, "c_"), c_name, f"{scratch}/{c_name}", "c_user_id", 4)
    for how, expected in (("inner", 4), ("full", 10)):
        hot = bk.hot_keys(spark.table(c_name), "c_user_id", 4)
        joined = bk.bucketed_join(spark.table(u_name), spark.table(c_name), "u_id", "c_user_id", how, hot)
        assert joined.count() == expected


@pytest.mark.parametrize("budget", [1 << 20, 0])
def test_hot_key_is_written_by_several_tasks_and_joins_completely(spark, scratch, monkeypatch, budget):
    from forumkit.operators import bucketed as bk
    monkeypatch.setattr(bk, "MAX_REPLICATED_BYTES", budget)
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "k long, l string")
    right = spark.createDataFrame([(1 if i < 90 else i, i) for i in range(100)] + [(2, 200), (None, 300)], "j long, r long")
    names = [bk.unique_table_name("hot") for _ in range(2)]
    hot = bk.hot_keys(right, "j", 4)
    assert hot == [1]
    bk.write_bucketed(left, names[0], f"{scratch}/{names[0]}", "k", 4)
    bk.write_bucketed(right, names[1], f"{scratch}/{names[1]}", "j", 4, hot=hot)
    stored = spark.table(names[1])
    assert stored.where("j = 1").select(F.input_file_name()).distinct().count() == 4
    for how in ("inner", "full"):
        got = bk.bucketed_join(spark.table(names[0]), stored, "k", "j", how, hot).collect()
        want = left.join(right, left["k"] == right["j"], how).collect()
        assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) == {"inner": 181, "full": 194}[how]

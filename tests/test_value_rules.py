"""Rules for odd values: line breaks after numbers and dates, missing hours, null keys, long lists."""

from pyspark.sql import functions as F

from forumkit import schemas
from forumkit.functions import dump_instant, render_report_date, strict_int
from forumkit.operators import bucketed, hot_words
from forumkit.plans import users as user_plans
from tests.fixtures import USERS, comments_df


def test_a_line_break_makes_numbers_and_dates_invalid(spark):
    rows = [("25", True), ("25\r", False), ("25\n", False), ("2015-01-01T10:00:00", True), ("2015-01-01T10:00:00\n", False)]
    df = spark.createDataFrame(rows, "value string, valid boolean")
    got = df.select("valid", F.coalesce(strict_int("value").cast("string"), dump_instant("value").cast("string"))).collect()
    assert all((value is not None) == valid for valid, value in got)


def test_report_prints_a_time_that_the_session_zone_lacks(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.sql("SELECT timestamp_ntz'2015-03-29 02:30:00.5' AS t")
        assert df.select(render_report_date("t")).first()[0] == "Sun Mar 29 02:30:00 UTC 2015"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_location_with_a_line_break_is_counted(spark, scratch):
    rows = [(*u[:6], "Berlin\nGermany", *u[7:]) for u in USERS[:2]]
    spark.createDataFrame(rows, schemas.USERS).write.parquet(f"{scratch}/forum_users.parquet")
    assert [tuple(r) for r in user_plans.users_per_location(spark, scratch).collect()] == [("Berlin\nGermany", 2)]


def test_full_join_keeps_null_keys_beside_a_hot_key(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b")], "l long, x string")
    right = spark.createDataFrame([(1, "c"), (None, "d")], "r long, y string")
    want = {(1, "a", 1, "c"), (None, "b", None, None), (None, None, None, "d")}
    for hot in (None, [1]):
        assert {tuple(r) for r in bucketed.bucketed_join(left, right, "l", "r", "full", hot).collect()} == want


def test_frequencies_with_a_long_word_list(spark):
    short = spark.createDataFrame([("spark",), ("yes",)], "word string")
    longer = short.union(spark.range(2500).select(F.concat(F.lit("word"), "id")))
    got = [sorted(map(tuple, hot_words.hot_word_frequencies(spark, comments_df(spark), w).collect()))
           for w in (short, longer)]
    assert got[0] == got[1] and len(got[0]) == 2

"""Jobs that look back in users' time lines, against plain loops. All users and times are made up."""

import glob
import os
import random
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from forumkit import streaming as st
from forumkit.operators import timeline as tl
from forumkit.plans import timeline
from forumkit.plans._common import comments, users
from tests.test_skew import skew_session

START = datetime(2015, 3, 1)


def line(rng: random.Random, n: int) -> list[tuple]:
    """Actions of two users, one of whom has nearly all, with ties and long silences."""
    at, rows = START, []
    for i in range(n):
        at += timedelta(minutes=rng.choice([0, 0, 1, 29, 30, 31, 400, 9000]), milliseconds=rng.choice([0, 0, 1, -1]))
        rows.append((1 if i % 50 else 2, at, i))
    return rows


def test_last_before_equals_a_loop(spark):
    rng = random.Random(2)
    rows = [(user, at, i, rng.choice([None, None, i])) for user, at, i in line(rng, 600)]
    got = tl.last_before(spark.createDataFrame(rows, "user_id int, at timestamp_ntz, i int, v int"), F.col("v"), "out", ("at", "i"))
    last, expected = {}, {}
    for user, at, i, v in sorted(rows, key=lambda r: (r[1], r[2])):
        expected[i] = last.get(user)
        last[user] = last.get(user) if v is None else v
    assert {r["i"]: r["out"] for r in got.collect()} == expected


def test_visits_end_after_half_an_hour(spark):
    rows = [(user, at, i % 3 > 0, i % 3 == 0) for user, at, i in line(random.Random(4), 600)]
    expected = []
    for user, at, comment, post in sorted(rows):
        if not expected or expected[-1][0] != user or at - expected[-1][2] >= timedelta(minutes=30):
            expected.append([user, at, at, 0, 0])
        expected[-1][2] = at
        expected[-1][3] += comment
        expected[-1][4] += post
    table = spark.createDataFrame([(u, a, int(c), int(p)) for u, a, c, p in rows], "user_id int, at timestamp_ntz, comments int, posts int")
    assert sorted(map(list, tl.user_visits(table).collect())) == expected


def test_visits_move_actions_only_twice(spark):
    """Once to add up a user's half hours, wherever a busy user's actions lie, and once to line them up."""
    rows = [(1, START + timedelta(seconds=i), 1, 0) for i in range(4000)] + [(1, None, 1, 0), (None, START, 0, 1)]
    rows += [(2, datetime(1969, 12, 31, 23, 45) + timedelta(minutes=m), 0, 1) for m in (0, 29, 59, 59)]
    table = spark.createDataFrame(rows, "user_id int, at timestamp_ntz, comments int, posts int")
    visits = tl.user_visits(table)
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 2 and "hashpartitioning(user_id#" in plan and "Join" not in plan
    assert sorted((r["user_id"], r["visit_end"] - r["visit_start"], r["comments"], r["posts"]) for r in visits.collect()) == [
        (1, timedelta(seconds=3999), 4000, 0), (2, timedelta(0), 0, 2), (2, timedelta(minutes=29), 0, 2)]


def profile(user, day, name, views=0):
    return (user, None, None, name, day and f"2015-01-{day:02d}T00:00:00.000", None, None, None, views, 0, 0, None)


def test_history_with_late_batches(spark, scratch):
    def table(rows):
        return spark.createDataFrame(rows, users(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).schema)
    new = [profile(1, 9, "a"), profile(1, 20, "a"), profile(1, 25, None), profile(2, 3, "x", 1), profile(2, 3, "y", 2)]
    late = [profile(1, 12, "b"), profile(1, 2, "a"), profile(1, None, "lost"), profile(None, 1, "lost")]
    history = [(1, 2, 12, "a"), (1, 12, 20, "b"), (1, 20, 25, "a"), (1, 25, None, None), (2, 3, None, "y")]
    for i, batches in enumerate([[new, late], [late, new, late], [[r] for r in late + new]]):
        got = timeline.user_profile_history(spark, [table(b) for b in batches], f"{scratch}/{i}").collect()
        days = [(r["user_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["display_name"]) for r in got]
        assert sorted(days, key=lambda r: r[:2]) == history


def test_hot_author_is_split_by_hours(skew_session, sf001):
    said = comments(skew_session, sf001).withColumn("user_id", F.lit(1).cast("bigint"))
    cut = tl.comments_with_profile(said, users(skew_session, sf001))
    assert cut.count() == said.select("id").distinct().count()
    keys = [x for x in cut._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning(user_id" in x]
    assert any("_hour" in k for k in keys)


@pytest.mark.parametrize("ahead", ["questions", "answers"])
def test_answers_meet_questions_across_restarts(spark, scratch, ahead):
    rng = random.Random(7)
    day = timedelta(days=1)
    asked = [(i, None, START + i * day / 4) for i in range(800)] + [(9, None, START + 9 * day / 4)]
    answered = [(1000 + i, q, asked[q][2] + rng.choice([-day, 0 * day, day / 9, 30 * day, 90 * day, 90 * day + day / 86400, 99 * day]))
                for i, q in enumerate(rng.choices(range(800), k=900))] + [(3000, None, START), (3001, -5, START)]
    expected = sorted((q, a, t, at) for a, parent, at in answered for q, _, t in asked if q == parent and t <= at <= t + 90 * day)

    def arrive(rows, kind, first, last):
        """A file with the posts of these weeks."""
        now = [r for r in rows if first * 7 * day <= r[2] - START + day < last * 7 * day]
        spark.createDataFrame(now, "id long, parent_id long, creation_date timestamp_ntz").coalesce(1).write.parquet(
            f"{scratch}/new/{kind}/{first}")
        os.makedirs(f"{scratch}/{kind}", exist_ok=True)
        shutil.copy(glob.glob(f"{scratch}/new/{kind}/{first}/part*")[0], f"{scratch}/{kind}/{first}.parquet")

    done = {"questions": 0, "answers": 0}
    for week in (1, 12, 24, 45):
        for kind, rows in (("questions", asked), ("answers", answered)):
            upto = week + (kind == ahead and week < 45)
            arrive(rows, kind, done[kind], upto)
            done[kind] = upto
        got = st.question_answer_stream(spark, *(st.read_post_stream(spark, f"{scratch}/{k}") for k in done),
                                        f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted(map(tuple, got.collect())) == expected

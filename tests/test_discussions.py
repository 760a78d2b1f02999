"""Search index, influence, shared comments, hot word limits and broken dump records against results
worked out by hand. All rows are made up for the tests."""

import math
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forumkit import schemas
from forumkit.operators import hot_words as hw
from forumkit.operators.comments import anonymized_comments
from forumkit.operators.influence import user_influence
from forumkit.operators.integrity import dangling_rows
from forumkit.plans.hot_words import hot_word_comments_stored_filter
from forumkit.plans.streams import comment_activity_stream
from forumkit.sources.xml_dump import read_xml_dump_text, scan_xml_rows


def test_influence_solves_its_equation(spark):
    links = [(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 1, 1), (-1, 1, 5), (-1, 4, 5)]
    got = {r["user_id"]: r["influence"] for r in
           user_influence(spark.createDataFrame(links, "source long, target long, n long")).collect()}
    assert set(got) == {-1, 1, 2, 3, 4} and abs(sum(got.values()) - 1) < 1e-9
    total = {u: sum(n for s, _, n in links if s == u) for u in got}
    idle = sum(r for u, r in got.items() if not total[u])
    for v, r in got.items():
        passed = sum(got[s] * n / total[s] for s, t, n in links if t == v)
        assert r == pytest.approx(0.15 / 5 + 0.85 * (passed + idle / 5), rel=1e-3)
    assert user_influence(spark.createDataFrame([], "source long, target long, n long")).count() == 0


def test_shared_comments_hold_pseudonyms(spark):
    rows = [(i, 1, 0, "t", "2015-01-0%dT10:00:00" % (1 + i % 3), i % 4 or None, "Ann") for i in range(40)]
    comments = spark.createDataFrame(rows + rows[:3], schemas.COMMENTS)
    one, again, other = (anonymized_comments(comments, s).collect() for s in ("a", "a", "b"))
    assert one == again and len(one) == 40 and one[0].asDict().keys() == {
        "post_id", "score", "text", "comment_date", "author"}
    authors = {r["author"] for r in one} - {None}
    assert len(authors) == 3 and not authors & {r["author"] for r in other}


def test_word_lists_of_any_length(spark):
    comments = spark.createDataFrame(
        [(1, 1, 0, "a wordbb b", None, 1, None), (1, 1, 0, "a wordbb b", None, 1, None), (2, 1, 0, "none", None, 1, None)],
        schemas.COMMENTS)
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    words = spark.range(hw.MAX_LITERAL_WORDS + 1).select(F.concat(F.lit("word"), letters).alias("word"))
    assert [r["id"] for r in hw.exact_select(spark, comments, words).collect()] == [1, 1]


def test_missing_filter_is_an_error(spark, sf0001, scratch):
    with pytest.raises(AnalysisException):
        hot_word_comments_stored_filter(spark, sf0001, os.path.join(scratch, "none"))


def test_stream_goes_on_from_its_state_folder(spark, sf0001, scratch):
    first = comment_activity_stream(spark, sf0001, state=scratch, max_files=1).collect()
    again = comment_activity_stream(spark, sf0001, state=scratch, max_files=1).collect()
    assert sorted(first) == sorted(again)
    assert os.listdir(os.path.join(scratch, "checkpoint", "commits")).count("0") == 1


@pytest.mark.parametrize("slice_lines", [4096, 1, 2, 3])
def test_cut_off_record_harms_no_other(spark, scratch, monkeypatch, slice_lines):
    monkeypatch.setattr("forumkit.sources.xml_dump.SLICE_LINES", slice_lines)
    lines = ['<posts>', '  <row Id="1" />', '  <row Id="2" Body="cut', 'off', '  <row Id="3" Body="a', '', 'b" />',
             'stray "', '<row Id="4" Body="c', 'd" />', ' \t<row Id="5" />', '</posts>', 'x']
    path = os.path.join(scratch, "posts.xml")
    with open(path, "w") as f:
        f.write("\n".join(lines))
    back = read_xml_dump_text(spark, path)
    assert [r["line"] for r in back.orderBy("start_block", "start_pos").collect()] == [
        lines[0], lines[1], "\n".join(lines[2:4]), "\n".join(lines[4:7]), lines[7], "\n".join(lines[8:10]), *lines[10:]]
    ids = [r["attrs"]["Id"] for r in scan_xml_rows(back).collect()]
    assert sorted(ids) == list("12345")


def join_plan(spark, make) -> str:
    """The plan of a result whose sides are too large to send to every task."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        return make()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)


def test_referring_rows_are_not_sorted(spark):
    rows = spark.createDataFrame([(1, 7), (2, 8), (3, None)], "id long, user_id long")
    people = spark.createDataFrame([(7,), (7,), (None,)], "id long")
    plan = join_plan(spark, lambda: dangling_rows({"rows.user_id": (rows, "user_id", people)}))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert [r["value"] for r in dangling_rows({"rows.user_id": (rows, "user_id", people)}).collect()] == [8]

"""Small hand-made export tables.  All names, places and texts are made up for the tests."""

from forumkit import schemas

USERS = [
    # id, reputation, creation_date, display_name, last_access_date, website_url, location,
    # about_me, views, up_votes, down_votes, account_id
    (1, "500", "2010-01-01T00:00:00.000", "Ann", "2016-03-01T10:00:00.000", None, "Austin, TX", None, 5, 0, 0, 11),
    (2, "500", "2010-01-02T00:00:00.000", "Bo", "2017-06-15T08:30:00.250", None, "Austin, TX", None, 6, 0, 0, 12),
    (3, "42", "2010-01-03T00:00:00.000", "Cy", "2012-01-01T00:00:00.000", None, "Rio de Janeiro", None, 7, 0, 0, 13),
    (4, "7", "2010-01-04T00:00:00.000", "Di", "2018-12-31T23:59:59.999", None, "Pierre, SD", None, 8, 0, 0, 14),
    (5, "n/a", "2010-01-05T00:00:00.000", "Ed", "never", None, "Fresno, CA, USA", None, 9, 0, 0, 15),
    (6, "1", "2010-01-06T00:00:00.000", "Flo", "2015-07-04T12:00:00.000", None, "", None, 10, 0, 0, 16),
    (10, "9000", "2010-01-07T00:00:00.000", "Gus", None, None, None, None, 11, 0, 0, None),
]

COMMENTS = [
    # id, post_id, score, text, creation_date, user_id, user_display_name
    (1, 100, 0, "use spark", "2015-01-01T09:00:00.000", 1, None),
    (2, 100, 0, "spark, yes", "2015-02-01T09:30:00.500", 1, None),
    (3, 101, 0, "a &amp; b", "2015-03-01T09:45:00.000", 2, None),
    (4, 101, 0, "don't use Spark", "2015-03-02T09:59:59.999", None, "gone"),
    (5, 102, 0, "ok \U0001F600", "2015-04-01T23:00:00.000", 99, None),
    (6, 102, 0, "lost", "bad", 1, None),
]

POST_LINES = [
    "﻿<?xml version=\"1.0\" encoding=\"utf-8\"?>",
    "<posts>",
    '  <row Id="1" PostTypeId="1" Body="&lt;a href=&quot;http://en.wikipedia.org/wiki/Trie&quot;&gt;" />',
    '  <row Id="2" PostTypeId="2" Body="&lt;a href=&quot;http://en.wikipedia.org/wiki/Trie#Uses&quot;&gt; &lt;a href=&quot;http://en.wikipedia.org/wiki/Heap&quot;&gt;" />',
    '  <row Id="3" PostTypeId="2" Body="&lt;a href=&quot;http://en.wikipedia.org/wiki/AT&amp;amp;T&quot;&gt;" />',
    '  <row Id="4" PostTypeId="2" Body="&lt;a href=&quot;https://en.wikipedia.org/wiki/Trie&quot;&gt;" />',
    '  <row Id="5" PostTypeId="2" Body="no link" />',
    '  <row Id="10" Body="&lt;a href=&quot;HTTP://EN.WIKIPEDIA.ORG/wiki/TRIE&quot;&gt;" />',
    "</posts>",
]

PREFIX = "http://en.wikipedia.org"

READING_LINES = ["year,month,day,temperature", "2012,01,01,5", "2012,01,02,45", "2012,01,03,-3",
                 "2012,01,04,5", "2001,11,01,40", "2001,11,02,9", "", "2012,01,05", "2012,01,06,12.5",
                 "2012,01,07,NA", "2012,1,07,4"]


def users_df(spark, rows=USERS):
    return spark.createDataFrame(rows, schemas.USERS)


def comments_df(spark, rows=COMMENTS):
    return spark.createDataFrame(rows, schemas.COMMENTS)


def lines_df(spark, lines, col="line"):
    return spark.createDataFrame([(i, s) for i, s in enumerate(lines)], f"line_no bigint, {col} string")

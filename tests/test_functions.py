"""Column expressions on odd values."""

import datetime as dt

from pyspark.sql import functions as F

from forumkit.functions import (CORRECTED_STATE_CODES, attr_map, attr_names, attr_value,
                                attr_values, dump_instant, hot_word_key, hot_word_tokens,
                                html_unescape, is_row_line, state_label, strict_int, utf16_length)
from forumkit.functions.text import IN_TOKEN_SPACE, cleaned_hot_word_tokens


def one_col(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


# The values below are made up for the tests; many are malformed on purpose.

def test_dump_instant_accepts_only_real_dump_dates(spark):
    values = ["2015-01-01T09:00:00.000", "2015-01-01T09:00:00", "2015-01-01T09:00:00.5",
              "2015-01-01T09:00:00.12", "2016-02-29T23:59:59.999", "2015-02-30T00:00:00.000",
              "2015-13-01T00:00:00.000", "2015-01-01T24:00:00.000", "2015-01-01 09:00:00.000",
              "2015-01-01T09:00:00.1234", "never", "", None, " 2015-01-01T09:00:00.000"]
    got = one_col(spark, values, dump_instant)
    assert got[:5] == [dt.datetime(2015, 1, 1, 9), dt.datetime(2015, 1, 1, 9),
                       dt.datetime(2015, 1, 1, 9, 0, 0, 500000),
                       dt.datetime(2015, 1, 1, 9, 0, 0, 120000),
                       dt.datetime(2016, 2, 29, 23, 59, 59, 999000)]
    assert got[5:] == [None] * 9


def test_strict_int(spark):
    values = ["500", "+5", "-3", "007", "12.5", "1e3", "2147483647", "2147483648", " 5", "", "n/a", None]
    assert one_col(spark, values, strict_int) == [500, 5, -3, 7, None, None, 2147483647, None,
                                                  None, None, None, None]


def test_utf16_length_counts_code_units_of_stored_text(spark):
    values = ["a &amp; b", "ok \U0001F600", "", "日本", "é", None]
    assert one_col(spark, values, utf16_length) == [9, 5, 0, 2, 1, None]


def test_state_label_follows_tokens(spark):
    values = ["Austin, TX", "Rio de Janeiro", "Pierre, SD", "Fresno, CA, USA", "", None,
              "Boston or Dallas TX", "seattle, wa", "a  TX", "Austin TX", "ıl", "TX,", "\U0001F30D somewhere"]
    assert one_col(spark, values, state_label) == [
        "TX", "DE", "Unknown", "Unknown", "NullOrEmpty", "NullOrEmpty", "OR", "WA", "TX", "TX",
        "IL", "Unknown", "Unknown"]
    corrected = one_col(spark, ["Pierre, SD", "Washington DC", "SF Bay"],
                        lambda c: state_label(c, CORRECTED_STATE_CODES))
    assert corrected == ["SD", "DC", "Unknown"]


def test_hot_word_tokens_clean_inside_tokens(spark):
    plain = one_col(spark, ["don't use Spark", "spark, yes", None], hot_word_tokens)
    assert plain == [["dont", "use", "Spark"], ["spark,", "yes"], None]
    got = one_col(spark, ["don't use Spark", "spark, yes", "  a-b\tc", None], cleaned_hot_word_tokens)
    assert got[0] == ["dont", "use", "Spark"]
    assert got[1] == ["spark" + IN_TOKEN_SPACE, "yes"]
    assert got[2] == ["", "a" + IN_TOKEN_SPACE + "b", "c"]
    assert got[3] is None
    keys = one_col(spark, ["spark", "C++", "", "node.js", "a b", "naïve"], hot_word_key)
    assert keys == ["spark", None, None, None, "a" + IN_TOKEN_SPACE + "b", None]


def test_html_unescape_decodes_once(spark):
    got = one_col(spark, ["&lt;a href=&quot;x&quot;&gt;", "at&amp;amp;t", "&#xA;&eacute;", None], html_unescape)
    assert got == ['<a href="x">', "at&amp;t", "\né", None]


def test_xml_attributes_last_value_wins_and_empty_kept(spark):
    lines = ['  <row Id="1" Score="2" Score="5" Body="" />', "<row\tId=\"2\"/>", "  <row",
             "<!-- comment -->", '  <row Id="3" Title="a=b" />\r']
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    names, values = attr_names(F.col("line")), attr_values(F.col("line"))
    rows = df.select(is_row_line("line").alias("row"), attr_map(names, values).alias("m"),
                     attr_value(names, values, "Score").alias("score")).collect()
    assert [r["row"] for r in rows] == [True, True, False, False, True]
    assert rows[0]["m"] == {"Id": "1", "Score": "5", "Body": ""}
    assert rows[0]["score"] == "5"
    assert rows[4]["m"] == {"Id": "3", "Title": "a=b"}
    assert rows[2]["score"] is None

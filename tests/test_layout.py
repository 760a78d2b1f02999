"""Written layouts: global order across files, bucket folders, text round trips, save modes."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from forumkit.plans import users as u
from forumkit.sinks.text import delimited_lines, read_lines, write_delimited_text


def test_sorted_users_files_concatenate_in_order(spark, sf001, scratch):
    out = os.path.join(scratch, "sorted")
    u.users_sorted_by_last_access(spark, sf001, out=out)
    files = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    assert len(files) == 10
    keys = []
    for f in files:
        t = pq.read_table(f, columns=["last_access_date", "id"])
        keys += list(zip(t.column("last_access_date").to_pylist(), t.column("id").to_pylist()))
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))
    total = spark.read.parquet(os.path.join(sf001, "forum_users.parquet")) \
        .where(F.col("last_access_date").isNotNull()).count()
    assert len(keys) == total


def test_year_buckets_are_folders_sorted_within(spark, sf001, scratch):
    out = os.path.join(scratch, "buckets")
    df = u.users_by_access_year_buckets(spark, sf001, out=out)
    assert sorted(os.path.basename(d) for d in glob.glob(os.path.join(out, "bucket=*"))) == \
        ["bucket=0", "bucket=1", "bucket=2", "bucket=3"]
    for d in glob.glob(os.path.join(out, "bucket=*")):
        ids = []
        for f in sorted(glob.glob(os.path.join(d, "part-*.parquet"))):
            ids += pq.read_table(f, columns=["id"]).column("id").to_pylist()
        assert ids == sorted(ids)
    assert df.count() == df.distinct().count()


def test_delimited_text_keeps_tabs_and_nulls(spark, scratch):
    df = spark.createDataFrame([("a\tb", 1), (None, 2)], "location string, n int")
    out = os.path.join(scratch, "tsv")
    write_delimited_text(df, out)
    assert sorted(r["line"] for r in read_lines(spark, out).collect()) == ["\t2", "a\tb\t1"]
    with pytest.raises(AnalysisException):
        write_delimited_text(df, out)
    write_delimited_text(df, out, mode="overwrite")
    assert read_lines(spark, out).count() == 2
    assert delimited_lines(df).columns == ["line"]


def test_location_counts_read_back_exactly(spark, sf001):
    direct = u.uo.users_per_location(u.users(spark, sf001))
    back = u.users_per_location(spark, sf001)
    assert direct.exceptAll(back).count() == 0 and back.exceptAll(direct).count() == 0


def test_records_rebuilt_across_many_splits(spark, sf001, scratch):
    from forumkit.plans._common import post_lines
    from forumkit.sources.xml_dump import read_xml_dump_text
    out = os.path.join(scratch, "dump")
    lines = post_lines(spark, sf001)
    lines.repartitionByRange(2, "line_no").sortWithinPartitions("line_no").select("line") \
        .write.option("lineSep", "\n").text(out)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        back = read_xml_dump_text(spark, out)
        assert spark.read.text(out).rdd.getNumPartitions() > 10
        got = [r["line"] for r in back.orderBy("file", "start_block", "start_pos").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    # The line reader drops a byte-order mark at the start of a file.
    expected = [r["line"].lstrip("﻿") for r in lines.orderBy("line_no").collect()]
    assert got == expected


def test_reading_scan_reports_skipped_lines(spark, sf001, scratch):
    from forumkit.plans import readings as r
    out = os.path.join(scratch, "readings")
    valid = r.scan_reading_lines(spark, sf001, out=out).count()
    report = spark.read.parquet(os.path.join(out, "report")).first()
    total = spark.read.parquet(os.path.join(sf001, "reading_lines.parquet")).count()
    assert report["lines"] == total and report["skipped"] == total - valid > 0


def test_copies_of_one_row_spread_over_sorted_files(spark, sf001, scratch):
    from forumkit.operators.ordering import range_sorted
    from forumkit.plans._common import users
    base = users(spark, sf001).where(F.col("last_access_date").isNotNull())
    n = base.count()
    # Made up for the test: one user row copied until the copies are a third of all rows.
    one = base.orderBy("id").limit(1)
    copies = one.select("*", F.explode(F.array_repeat(F.lit(0), n // 2)).alias("_k")).drop("_k")
    out = os.path.join(scratch, "copies")
    range_sorted(base.unionByName(copies), 10).write.parquet(out)
    hot_id = one.first()["id"]
    files = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    holding = [f for f in files if hot_id in pq.read_table(f, columns=["id"]).column("id").to_pylist()]
    assert len(holding) >= 2
    keys = []
    for f in files:
        t = pq.read_table(f, columns=["last_access_date", "id"])
        keys += list(zip(t.column("last_access_date").to_pylist(), t.column("id").to_pylist()))
    assert keys == sorted(keys, key=lambda k: (k[0].encode("utf-8"), k[1]))


def test_sorted_users_result_is_in_global_order(spark, sf001):
    got = [(r["last_access_date"], r["id"]) for r in u.users_sorted_by_last_access(spark, sf001).collect()]
    assert got == sorted(got, key=lambda k: (k[0].encode("utf-8"), k[1]))
    assert [r for r in got if r[0] == ""] == got[:len([r for r in got if r[0] == ""])]


def _dump_lines(rows, attributes, root):
    lines = ['﻿<?xml version="1.0" encoding="utf-8"?>', f"<{root}>"]
    for r in rows:
        attrs = " ".join(f'{a}="{r[c]}"' for a, c, _ in attributes if r[c] is not None)
        lines.append(f"  <row {attrs} />")
    lines.append(f"</{root}>")
    return lines


def test_users_and_comments_dumps_read_as_export_tables(spark, sf001, scratch):
    from collections import Counter
    from forumkit.sources.xml_tables import (COMMENT_ATTRIBUTES, USER_ATTRIBUTES,
                                             write_export_tables)
    out = os.path.join(scratch, "tables")
    paths = {}
    for name, attributes, root in (("forum_users", USER_ATTRIBUTES, "users"),
                                   ("forum_comments", COMMENT_ATTRIBUTES, "comments")):
        rows = pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pylist()
        path = os.path.join(scratch, f"{root}.xml")
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(_dump_lines(rows, attributes, root)) + "\n")
        paths[name] = path
    write_export_tables(spark, out, users_paths=paths["forum_users"],
                        comments_paths=paths["forum_comments"])
    for name in ("forum_users", "forum_comments"):
        back = Counter(map(tuple, spark.read.parquet(os.path.join(out, f"{name}.parquet")).collect()))
        original = Counter(map(tuple, spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).collect()))
        assert back == original, name


def test_empty_dump_and_crlf_dump_with_bom(spark, scratch):
    from forumkit.sources.xml_dump import read_xml_dump_text, scan_xml_rows
    from forumkit.sources.xml_tables import users_from_dump
    empty = os.path.join(scratch, "empty.xml")
    open(empty, "w").close()
    assert scan_xml_rows(read_xml_dump_text(spark, empty), keep=()).count() == 0
    crlf = os.path.join(scratch, "crlf.xml")
    # Made-up users dump written with a byte-order mark and Windows line endings.
    with open(crlf, "wb") as f:
        f.write('﻿<?xml version="1.0" encoding="utf-8"?>\r\n<users>\r\n'
                '  <row Id="7" Reputation="12" Location="Boise, ID" />\r\n</users>\r\n'.encode("utf-8"))
    rows = scan_xml_rows(read_xml_dump_text(spark, crlf), keep=()).collect()
    assert len(rows) == 1 and rows[0]["raw"].endswith("\r")
    assert rows[0]["attrs"] == {"Id": "7", "Reputation": "12", "Location": "Boise, ID"}
    user = users_from_dump(read_xml_dump_text(spark, crlf)).first()
    assert (user["id"], user["reputation"], user["location"]) == (7, "12", "Boise, ID")

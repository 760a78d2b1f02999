"""The command-line runner."""

import glob
import os
from collections import Counter

from forumkit import cli
from forumkit.plans import hot_words, joins, readings, text_files


def test_lists_jobs_and_runs_one(spark, sf0001, scratch, capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "users_by_comment_count" in names and "user_comment_join" not in names
    out = os.path.join(scratch, "states")
    assert cli.main(["users_per_state", sf0001, out, "--format", "text"]) == 0
    lines = [l for f in glob.glob(os.path.join(out, "part-*")) for l in open(f, encoding="utf-8")]
    counts = {l.split("\t")[0]: int(l.split("\t")[1]) for l in lines}
    assert sum(counts.values()) == spark.read.parquet(os.path.join(sf0001, "forum_users.parquet")).count()


def test_text_files_become_tables_for_the_jobs(spark, scratch):
    # Made-up files with all three line endings.
    files = {"readings.csv": "year,month,day,temperature\r\n2012,01,01,5\r\n2012,01,02,-3\r2012,01,03,x\n",
             "words.txt": "spark\nspark\r\n\nC++ \n", "users.txt": "1\tAnn\t5\n2\tBo\t7\n", "comments.txt": "1\thi\n1\tyo\nlost\n"}
    paths = {name: os.path.join(scratch, name) for name in files}
    for name, text in files.items():
        with open(paths[name], "w", encoding="utf-8", newline="") as f:
            f.write(text)
    data = os.path.join(scratch, "data")
    assert cli.main(["import-dumps", data, "--readings", paths["readings.csv"], "--words", paths["words.txt"],
                     "--keyed", f"users={paths['users.txt']}", f"comments={paths['comments.txt']}"]) == 0
    order = readings.monthly_temperature_order(spark, data).collect()
    assert [tuple(r) for r in order] == [("201201", [-3, 5])]
    joined = joins.keyed_merge_join_outer(spark, data).collect()
    assert Counter(map(tuple, joined)) == Counter(
        [("Ann\t5", "hi"), ("Ann\t5", "yo"), ("Bo\t7", None), (None, "")])
    assert hot_words.hot_word_bloom_build(spark, data).columns == ["slot", "bits", "num_slots", "spaced_words"]

    words = text_files.ingest_hot_words(spark, paths["words.txt"], f"{scratch}/words")
    assert sorted(r["word"] for r in words.collect()) == ["C++ ", "spark"]
    for _ in range(2):  # a second run replaces the first
        typed = text_files.ingest_readings(spark, paths["readings.csv"], f"{scratch}/typed")
        keyed = text_files.ingest_keyed_text(spark, {n: paths[f"{n}.txt"] for n in ("users", "comments")}, f"{scratch}/keyed")
        assert sorted(map(tuple, typed.collect())) == [("2012", "01", "01", 5), ("2012", "01", "02", -3)]
        assert spark.read.parquet(f"{scratch}/typed/quarantine").count() == 2
        assert sorted(map(tuple, keyed.collect())) == [
            ("comments", "1", "hi"), ("comments", "1", "yo"), ("comments", "lost", ""), ("users", "1", "Ann\t5"),
            ("users", "2", "Bo\t7")]

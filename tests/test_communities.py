"""Tag sets, similar names, network cores, phrases and daily summaries against plain loops. All names,
tags and texts are made up for the tests."""

import os
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from forumkit.operators import cores
from forumkit.operators.cores import network_cores
from forumkit.operators.names import similar_names
from forumkit.operators.phrases import find_phrases, position_index
from forumkit.operators.summaries import active_in_period, add_summaries, rolling_active
from forumkit.operators.tag_sets import frequent_tag_sets
from forumkit.plans import comments as c
from forumkit.plans._common import comments
from forumkit.sinks.snapshots import AppendTable
from tests.conftest import data_root
from tests.oracle import sql_rows

POST = "line_no long, id long, post_type_id int, owner_user_id long, title string, body string, tags string"


@pytest.mark.parametrize("share", [0, 0.04])
def test_tag_sets_equal_counting_all(spark, share):
    rng = random.Random(1)
    sets = [{t for t in ("a", "b", "c", "é", "C++", "ab") if rng.random() < 0.6} for _ in range(120)]
    rows = [(i, i, 1, 1, None, None, "".join(f"&lt;{t}&gt;" for t in [*s, *list(s)[:1]])) for i, s in enumerate(sets)]
    rows += [(200, 0, 1, 1, None, None, None), (201, 300, 2, 1, None, None, "&lt;a&gt;&lt;b&gt;"), (202, None, 1, 1, None, None, "&lt;a&gt;")]
    sets[0] = set()  # the last row of a post counts
    counts = Counter("".join(f"<{t}>" for t in group) for s in sets for k in range(2, 7) for group in combinations(sorted(s), k))
    needed = max(2, share * sum(map(bool, sets)))
    got = {r["tags"]: r["questions"] for r in frequent_tag_sets(spark.createDataFrame(rows, POST), share).collect()}
    assert got == {tags: n for tags, n in counts.items() if n >= needed} and len(got) > 10
    assert frequent_tag_sets(spark.createDataFrame([], POST)).count() == 0


def one_error(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b))) and len(b) - len(a) == 1
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] + a[apart[1]] == b[apart[1]] + b[apart[0]]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("ab é\U0001F600", k=rng.randint(1, 6))) for _ in range(250)] + ["", None, "Ann", "ann", "nAn"]
    rows = [(i // 2, name) for i, name in enumerate(names)]
    users = {name: {i for i, n in rows if n == name} for name in names if name}
    expected = {(a, b, len(users[a]), len(users[b])) for a, b in combinations(sorted(users), 2) if one_error(a, b)}
    got = [tuple(r) for r in similar_names(spark.createDataFrame([*rows, rows[0]], "id long, display_name string")).collect()]
    assert len(got) == len(expected) > 50 and set(got) == expected


def test_cores_equal_peeling(spark):
    rng = random.Random(5)
    links = {(int(rng.paretovariate(0.7)), int(rng.paretovariate(0.7)) % 90) for _ in range(900)}
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    core, left, k = {}, {a: set(b) for a, b in near.items()}, 0
    while left:
        k = max(k, min(map(len, left.values())))
        user = min(left, key=lambda u: len(left[u]))
        core[user] = k
        for other in left.pop(user):
            left[other].discard(user)
    got = network_cores(spark.createDataFrame(list(links), "source long, target long")).collect()
    assert {tuple(r) for r in got} == {(u, len(near[u]), core[u]) for u in near} and max(core.values()) > 3


def test_cores_when_only_lowered_users_tell_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(cores, "ROW_LINKS", 3)  # a hub's neighbours lie in several rows
    monkeypatch.setattr(cores, "SENT_USERS", 5)  # both ways of finding the links of lowered users
    chain = [(i, i + 1) for i in range(100, 112)]
    fan = [(200, i) for i in range(201, 221)] + [(i + 1, i) for i in range(201, 220)]
    group = [(a, b) for a in range(5) for b in range(5)] + [(0, 300), (0, 100)]
    got = network_cores(spark.createDataFrame([*chain, *fan, *group, *fan], "source long, target long")).collect()
    assert {r["user_id"]: r["core"] for r in got} == {
        **dict.fromkeys(range(100, 113), 1), **dict.fromkeys(range(200, 221), 2), **dict.fromkeys(range(5), 4), 300: 1}
    assert {r["user_id"]: r["linked_users"] for r in got}[200] == 20
    assert network_cores(spark.createDataFrame([(1, 1), (None, 2)], "source long, target long")).count() == 0


def test_phrases_stand_word_for_word(spark, scratch):
    rows = [(1, 1, 1, 1, "How to", "&lt;b&gt;Use&lt;/b&gt; the, the THE code", None), (2, 2, 2, 1, None, "the&amp;amp;the é code", None),
            (3, 3, 2, 1, None, None, None), (4, 2, 2, 1, None, "to use the the code; use  the code", None)]
    position_index(spark.createDataFrame(rows, POST)).write.parquet(f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    got = find_phrases(index, ["the the", "TO use the", "to use the", "?!", "code", "code", "e", "the code use the"]).collect()
    assert sorted(map(tuple, got)) == [("TO use the", 1, 1), ("TO use the", 2, 1), ("code", 1, 1), ("code", 2, 2), ("the code use the", 2, 1),
                                       ("the the", 1, 2), ("the the", 2, 1), ("to use the", 1, 1), ("to use the", 2, 1)]


def test_words_are_gathered_within_their_post(spark):
    rows = [(1, 1, 1, 1, "b a", "a é b a", None), (2, 2, 1, 1, None, None, None), (3, 3, 1, 1, "?!", "", None),
            (4, 4, 1, 1, None, "old", None), (5, 4, 1, 1, None, "a", None), (6, None, 1, 1, None, "a", None)]
    index = position_index(spark.createDataFrame(rows, POST))
    assert [tuple(r) for r in index.collect()] == [("a", 1, [1, 2, 5]), ("a", 4, [0]), ("b", 1, [0, 4]), ("é", 1, [3])]
    above = index._jdf.queryExecution().executedPlan().toString().split("Generate ")[0]
    assert "Aggregate" not in above and above.count("Sort [") == 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rolling_commenters_are_nearly_exact(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    exact = dict(sql_rows(folder, c.ROLLING_ACTIVE_COMMENTERS_SQL)[1])
    got = {r["day"]: r["active_commenters"] for r in c.rolling_active_commenters(spark, folder).collect()}
    assert set(got) == set(exact) and all(abs(n - exact[day]) <= max(1, exact[day] / 20) for day, n in got.items())


def test_summaries_of_batches_add_up(spark, sf001, scratch):
    said, parts = comments(spark, sf001), AppendTable(spark, f"{scratch}/parts")
    for part in (0, 1, 0):  # the last one is a repeat
        add_summaries(spark, parts, said.where(F.col("id") % 2 == part))
    whole = AppendTable(spark, f"{scratch}/whole")
    add_summaries(spark, whole, said)
    assert sorted(rolling_active(parts.read()).collect()) == sorted(rolling_active(whole.read()).collect())
    users = said.where("user_id is not null and creation_date like '2015-0%'").select("user_id").distinct().count()
    assert active_in_period(parts.read(), "2015-01-01", "2015-09-30") == pytest.approx(users, rel=0.05)
    assert active_in_period(parts.read(), "1999-01-01", "1999-01-01") == 0

"""Spelling variants against a plain comparison of all pairs. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from forumkit.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, shortest, least, ratio):
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in Counter(runs).items() if len(w) >= shortest and k >= least}
    form, near = {}, {}
    for w in n:
        others = sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v))
        near[w], form[w] = len(others), others[0] if others and n[others[0]] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], near[w], n.get(form[w])))
    return rows


def edited(rng: random.Random, word: str, letters: str) -> str:
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(letters) + word[i:],
                       word[:i] + rng.choice(letters) + word[i + 1:]])


@pytest.mark.parametrize("letters,shortest,ratio", [("ab", 1, 2), ("abcdé", 4, 3), ("etaoinshrdluÿ", 7, 10)])
def test_equals_all_pairs(spark, letters, shortest, ratio):
    rng = random.Random(len(letters))
    words = ["".join(rng.choices(letters, k=rng.randint(1, 12))) for _ in range(40)]
    words += ["".join(rng.choices(letters, k=40)), "a" * 300]
    for _ in range(400):
        words.append(edited(rng, rng.choice(words), letters) or "a")
    texts = [" ".join([w] * int(rng.paretovariate(0.5) % 300 + 1)) for w in words]
    texts += [" ".join([w] * n) for w, n in (("babababa", 3), ("babababb", 50), ("bababbbb", 1500))]
    texts += [None, "", "12 - 漢字", texts[0].upper(), "É" * 9, "É" * 9]
    table = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    got = [tuple(r) for r in spelling_variants(table, shortest=shortest, ratio=ratio).collect()]
    expected = plain(texts, shortest, 2, ratio)
    assert len(got) == len(expected) > 100 and set(got) == expected
    assert any(r[2] != r[1] and r[1] for r in got)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("a 1",)], "text string")).count() == 0

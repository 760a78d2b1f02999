"""License notices against a plain comparison of every window. All texts are made up for the tests."""

import random
import re

from forumkit.llm import licenses

ODD = [None, "", " .,- ", "cc", "CC-BY", "cc by cc by", "reserved rights all", "All rights  reserved" * 3,
       "ALL\nRIGHTS (reserved)!", "KIT license", "mit licensé", "by " * 3000 + "cc by", "漢字 CC by 漢字"]


def made_up_texts(seed: int) -> list[str]:
    """Pieces of notices with words lost, exchanged or put in, between random words."""
    rng = random.Random(seed)
    some = [w for t in licenses.TEMPLATES for w in t.text.split()]
    texts = []
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            notice = rng.choice(licenses.TEMPLATES).text.split()
            for _ in range(rng.randint(0, len(notice) // 5 + 1)):
                notice[rng.randrange(len(notice))] = rng.choice(some)
            if rng.random() < 0.3:
                notice.insert(rng.randrange(len(notice)), "x7")
            words += [rng.choice(some) for _ in range(rng.randint(0, 6))] + notice
        texts.append(rng.choice(["%s", "%s.", "«%s»"]) % rng.choice([" ", ", ", "\n * "]).join(words))
    return texts


def windows(text: str | None) -> tuple[int, set]:
    """All windows that begin with a template word and hold enough of the template."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = set()
    for t in licenses.TEMPLATES:
        template = t.text.split()
        for start, word in enumerate(words):
            block = words[start:start + len(template)]
            share = len(set(block) & set(template)) / len(set(template))
            if word in template and share >= t.share - 1e-9 and (not t.phrase or block == template):
                found.add((t.label, t.text, start, len(template), round(share, 9)))
    return len(words), found


def test_blocks_equal_a_plain_search(spark):
    texts = [*ODD, *made_up_texts(1)]
    rows = [(i, text, 0) for i, text in enumerate(texts)]
    table = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, blocks int")
    got = licenses.find_licenses(table).collect()
    assert len(got) == len(rows) + 1
    for row in got:
        blocks = [(*b[:4], round(b["share"], 9)) for b in row["blocks"]]
        assert len(blocks) == len(set(blocks))
        assert (row["n_words"], set(blocks)) == windows(texts[row["doc"]["doc_id"]]), row["doc"]["text"]
    assert sum(any(b["share"] < 1 for b in row["blocks"]) for row in got) > 10


def test_no_documents(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "text string")).count() == 0

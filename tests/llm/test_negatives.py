"""Hard negatives against a plain comparison of all pairs. All vectors are made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumkit.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score int"


def plain(rows):
    usable = {i: (tuple(math.floor(256 * x) for x in v), label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)}
    found = set()
    for a in (i for i in usable if i % 3 == 0):
        vector, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v, strict=True)), i) for i, (v, _) in usable.items()
                        if i != a and len(v) == len(vector))
        for p, positive in [(-s, i) for s, i in scored if usable[i][1] == label][:5]:
            near = [(-s, i) for s, i in scored if usable[i][1] != label and 30 * p <= -100 * s <= 90 * p][:10]
            found |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("spread,blocks", [(1, (8192, 1024)), (0.02, (16, 7)), (9e4, (50, 50))])
def test_equals_all_pairs(spark, monkeypatch, spread, blocks):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", blocks[0])
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", blocks[1])
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-spread, spread) + spread / 2 for _ in range(6)], i % 5 // 2) for i in range(130)]
    rows += [(200 + i, rows[0][1], i % 2) for i in range(20)]
    odd = [(300, None, 1), (303, [None] * 6, 1), (306, [math.nan] * 6, 1), (309, [math.inf] * 6, 1), (312, [1e20] * 6, 1),
           (315, [1.0] * 6, None), (None, [1.0] * 6, 1), (318, [1.0, 2.0], 1), (319, [1.0, 2.5], 1), (320, [0.5, 1.0], 2),
           (321, [], 1), (324, [0.0] * 6, 1)]
    table = spark.createDataFrame([(*r, 0) for r in [*rows, *odd, rows[3]]], SCHEMA)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 3 == 0).collect()]
    assert len(got) == len(set(got)) > 500 and set(got) == plain([*rows, *odd])
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def test_blocks_in_tasks_of_their_own_all_meet(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 20)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 20)
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(4)], i % 4) for i in range(150)]
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"),
                                       F.col("vec_id") % 3 == 0).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted(map(tuple, got)) == sorted(plain(rows))


@pytest.mark.parametrize("size", [3, 200, 70_000, 2**30])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(1)
    vectors, anchors = rng.integers(-size, size, (50, 3)), rng.integers(-size, size, (9, 3))
    packed = negatives.PackedVectors(vectors, int(np.abs(anchors).max()))
    for anchor in anchors.tolist():
        assert packed.products(anchor).tolist() == [sum(x * y for x, y in zip(anchor, v, strict=True)) for v in vectors.tolist()]

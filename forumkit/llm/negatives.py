"""Hard negatives: vectors of other labels that score close to an anchor's own kind, by exact integer products.

The same component of many candidates stands side by side in one wide integer, a field for each. One
multiplication by the anchor's component then serves all of them, and the sum over the components holds
every candidate's inner product in its field. Adding a bias keeps all fields positive, so none borrows from
the next; it is taken off again when the fields are read.
"""

from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumkit.session import reliable_checkpoint

#: Candidates and anchors that one task compares.
BLOCK_ROWS = 8_192
ANCHOR_ROWS = 1_024
#: Squared length from which a vector's products may leave the range of a long.
LONGEST = 2.0 ** 62


class PackedVectors:
    """Whole-number vectors, one per row, packed for products with others of up to ``largest`` in size."""

    def __init__(self, vectors: np.ndarray, largest: int):
        self.rows, self.dimensions = vectors.shape
        self.largest = largest
        self.bias = int(np.abs(vectors).max(initial=0))
        self.sums = vectors.sum(1)
        highest = 4 * self.bias * largest * self.dimensions
        self.width = next(width for width in (4, 8, 16, 24) if highest < 1 << 8 * width)
        fields = np.zeros((self.dimensions, self.rows, max(8, self.width)), np.uint8)
        fields[:, :, :8] = np.ascontiguousarray(vectors.T + self.bias).astype("<u8").view(np.uint8).reshape(
            self.dimensions, self.rows, 8)
        self.packed = [int.from_bytes(part[:, :self.width].tobytes(), "little") for part in fields]

    def products(self, anchor: list[int]) -> np.ndarray:
        """The exact inner product of every vector with the anchor."""
        total = sum(map(mul, [x + self.largest for x in anchor], self.packed))
        fields = np.frombuffer(total.to_bytes(self.rows * self.width, "little"), np.uint8).reshape(-1, self.width)
        lowest = np.ascontiguousarray(fields[:, :8]).view("<u4" if self.width == 4 else "<u8").ravel()
        surplus = self.bias * sum(anchor) + self.dimensions * self.largest * self.bias
        # Modulo 2**64, which a product in the range of a long survives.
        scores = lowest.astype(np.uint64) - np.uint64(surplus % (1 << 64))
        return (scores - self.sums.astype(np.uint64) * np.uint64(self.largest)).view(np.int64)


def _highest(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Rows of the ``k`` highest scores where ``among`` holds, ties to smaller ids."""
    at = np.flatnonzero(among)
    if len(at) > k:
        at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy().astype(np.int64)
    return values.reshape(len(table), -1)


def _compared(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], pick, schema: str) -> DataFrame:
    """``pick(anchor, scores, ids, labels)`` for every anchor and block of rows of the same size.

    ``pick`` yields tuples of a further number, or None, and the rows to return.
    """
    blocks, anchor_blocks = counts[0] // BLOCK_ROWS + 1, counts[1] // ANCHOR_ROWS + 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # New names for equal columns, since both sides come from the same table. Both kinds of block number are
        # longs, or equal ones would be shuffled to different tasks.
        return (df.select(*(F.col(c).alias(c) for c in df.columns), F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    def compare(asking: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(block):
            vectors = _matrix(asking)
            packed = PackedVectors(_matrix(block), int(np.abs(vectors).max(initial=0)))
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            for anchor, vector in zip(asking.drop_columns("vector").to_pylist(), vectors.tolist(), strict=True):
                scores = packed.products(vector)
                for positive, at in pick(anchor, scores, ids, labels):
                    found.append((np.full(len(at), anchor["id"]), np.full(len(at), positive), ids[at], scores[at]))
        columns = [np.concatenate([np.empty(0, np.int64), *parts]) for parts in zip(*found)] or [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], schema)

    keys = ["size", "block", "anchor_block"]
    return (dealt(anchors, "anchor_block", anchor_blocks, "block", blocks).groupBy(*keys)
            .cogroup(dealt(rows, "block", blocks, "anchor_block", anchor_blocks).groupBy(*keys))
            .applyInArrow(compare, ", ".join(f"{name} long" for name in schema)))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   lowest: int = 30, highest: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors among its rows. Components
    are multiplied by ``scale`` and rounded down; a score is the inner product of two such vectors, and ties
    go to the smaller id. An anchor's positives are the ``positives`` highest others with its label. Each has
    the ``negatives`` highest rows of other labels whose score lies between ``lowest`` and ``highest`` percent
    of its own.

    Rows without id or label, and vectors that are null, have a component that is null or not finite, or are
    so long that scores could exceed a long (2**31 / scale), take no part. Rows that share an id count as one,
    with the greatest label, then vector. Only vectors of equal size are compared. An empty table gives an
    empty result; further columns are ignored.
    """
    whole = F.transform("embedding", lambda x: x.cast("double") * scale)
    finite = F.forall("scaled", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    short = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + F.floor(x).cast("double") ** 2) < LONGEST
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                           whole.alias("scaled"), is_anchor.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).where(short)
            .groupBy("id").agg(F.max(F.struct("label", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"),
                                              "asks")).alias("row"))
            .select("id", "row.*", F.size("row.vector").alias("size")))
    rows = reliable_checkpoint(vectors.sparkSession, rows)
    counts = tuple(rows.agg(F.count("*"), F.count_if("asks")).first())
    anchors = rows.where("asks").drop("asks")

    def own_kind(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        yield -1, _highest(scores, ids, (labels == anchor["label"]) & (ids != anchor["id"]), positives)

    def other_kinds(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        other = labels != anchor["label"]
        for positive in anchor["positives"]:
            low, high = -(-lowest * positive["score"] // 100), highest * positive["score"] // 100
            yield positive["id"], _highest(scores, ids, other & (scores >= low) & (scores <= high), negatives)

    def first(df: DataFrame, by: list[str], other: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), other))
        return df.withColumn("rank", place).where(F.col("rank") <= k)

    candidates = rows.drop("asks")
    near = first(_compared(anchors, candidates, counts, own_kind, ["anchor_id", "none", "id", "score"]),
                 ["anchor_id"], "id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = _compared(anchors.join(near, "id"), candidates, counts, other_kinds,
                      ["anchor_id", "positive_id", "negative_id", "score"])
    return (first(found, ["anchor_id", "positive_id"], "negative_id", negatives)
            .join(near.select(F.col("id").alias("anchor_id"), F.explode("positives").alias("positive"))
                  .select("anchor_id", F.col("positive.id").alias("positive_id"), F.col("positive.score").alias("positive_score")),
                  ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))

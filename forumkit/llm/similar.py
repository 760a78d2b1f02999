"""Groups of similar documents: Jaccard join of word shingles through signature trees.

Two documents link if their sets of five-word shingles have a Jaccard similarity of 0.75 or more.
Such sets must share one of the rarest quarter of their shingles, which brings together documents
that may link. Within these candidates a tree holds the sets' bitmaps, its nodes the union of the
bitmaps below and the range of set sizes, and pairs of nodes are followed down only while their
overlap could still suffice.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumkit.llm.components import connected_components
from forumkit.llm.exchange import counts_of, in_chunks, keys_of, shared_keys, told
from forumkit.llm.shingles import shingle_set, texts
from forumkit.session import reliable_checkpoint

LEAF = 16
#: Sets that meet in one tree. Larger candidate groups are cut into blocks, and each pair of
#: blocks has its own tree.
BLOCK_SETS = 4096


def _digest(shingles: np.ndarray) -> int:
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def suffices(overlap, size, other):
    """Whether two sets with this overlap link: 100 * intersection >= 75 * union."""
    return 7 * overlap >= 3 * (size + other)


class SignatureTree:
    """A binary tree over sets in order of size. For each node: the union of its bitmaps, the
    smallest and largest size, and the most elements that a set has beyond its bits."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.size = np.array([len(s) for s in sets])
        width = max(256, 1 << int(4 * self.size.max(initial=1) - 1).bit_length())
        self.bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, s in zip(self.bits, sets, strict=True):
            at = s & np.uint64(width - 1)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        self.extra = self.size - np.bitwise_count(self.bits).sum(1, dtype=np.int64)
        self.nodes = {}
        self.build(0, len(sets))

    def build(self, a: int, b: int) -> tuple:
        if b - a <= LEAF:
            node = (np.bitwise_or.reduce(self.bits[a:b]), self.size[a:b].min(), self.size[a:b].max(),
                    self.extra[a:b].max())
        else:
            x, y = self.build(a, (a + b) // 2), self.build((a + b) // 2, b)
            node = (x[0] | y[0], min(x[1], y[1]), max(x[2], y[2]), max(x[3], y[3]))
        self.nodes[a, b] = node
        return node

    def may_link(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        """Whether any set below one node could link with one below the other."""
        (bits, low, high, extra), (bits2, low2, high2, extra2) = self.nodes[x], self.nodes[y]
        if 4 * high < 3 * low2 or 4 * high2 < 3 * low:
            return False
        most = min(int(np.bitwise_count(bits & bits2).sum()) + min(extra, extra2), high, high2)
        return suffices(most, low, low2)

    def forest(self) -> list[tuple[int, int]]:
        """Links that join each set to all it reaches; links between joined sets are left out."""
        root = list(range(len(self.sets)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        links, todo = [], [((0, len(self.sets)), (0, len(self.sets)))]
        while todo:
            x, y = todo.pop()
            if x != y and not self.may_link(x, y):
                continue
            halves = [[n] if n[1] - n[0] <= LEAF else [(n[0], sum(n) // 2), (sum(n) // 2, n[1])] for n in (x, y)]
            if len(halves[0]) + len(halves[1]) > 2:
                todo += [(p, q) for p in halves[0] for q in halves[1] if p <= q]
                continue
            common = np.bitwise_count(self.bits[slice(*x), None] & self.bits[None, slice(*y)]).sum(2, dtype=np.int64)
            common += np.minimum(self.extra[slice(*x), None], self.extra[None, slice(*y)])
            near = suffices(common, self.size[slice(*x), None], self.size[None, slice(*y)])
            for i, j in np.argwhere(near).tolist():
                i, j = i + x[0], j + y[0]
                if i < j and find(i) != find(j):
                    overlap = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
                    if suffices(overlap, len(self.sets[i]), len(self.sets[j])):
                        root[find(i)] = find(j)
                        links.append((i, j))
        return links


def _describe(documents: DataFrame) -> DataFrame:
    """Every document's number of shingles and the digest of their set. If the set may link with
    a different one, the first of its kind in a chunk also has the set and its rare shared keys."""
    chunks, ranges = in_chunks(documents)

    def keys(rows: pa.Table):
        seen = set()
        for text in texts(rows["text"].combine_chunks()):
            shingles = shingle_set(text)
            if (digest := _digest(shingles)) not in seen:
                seen.add(digest)
                found = keys_of(shingles)
                yield found[np.append(True, found[1:] != found[:-1])[:len(found)]]

    def describe(rows: pa.Table, answers: pa.Table) -> pa.Table:
        shared, counts = told(answers)
        seen, out = set(), []
        for text in texts(rows["text"].combine_chunks()):
            shingles = shingle_set(text)
            n, digest, rare, blob = len(shingles), None, None, None
            if n:
                digest = _digest(shingles)
                if digest not in seen:
                    seen.add(digest)
                    own = keys_of(shingles)
                    often = counts_of(own, shared, counts)
                    first = np.lexsort((own, often))[:n - -(-3 * n // 4) + 1]
                    if often[first[-1]] > 1:
                        rare, blob = own[first][often[first] > 1].astype(np.int64), shingles.tobytes()
            out.append((n, digest, rare, blob))
        n, digest, rare, blob = zip(*out, strict=True) if out else ((),) * 4
        return pa.table({"doc_id": rows["doc_id"].cast(pa.int64()), "n_shingles": pa.array(n, pa.int64()),
                         "digest": pa.array(digest, pa.int64()), "rare": pa.array(rare, pa.list_(pa.int64())),
                         "shingles": pa.array(blob, pa.binary())})

    answers = shared_keys(chunks, ranges, keys)
    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        describe, "doc_id long, n_shingles long, digest long, rare array<long>, shingles binary")


def _links(sets: DataFrame) -> DataFrame:
    """Links between different sets that join all that link: a, b (digests)."""
    spark = sets.sparkSession
    keys = sets.select(F.explode("rare").alias("key"), "digest")
    first = keys.groupBy("key").agg(F.min("digest").alias("first"))
    near = connected_components(keys.join(first, "key").where("digest != first")
                                .select(F.col("digest").alias("a"), F.col("first").alias("b")))
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    block = F.pmod(F.xxhash64("digest"), F.col("blocks"))
    # A group of one block is compared in one task; otherwise every two blocks meet in one.
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                      lambda i: (F.col("blocks") == 1) | (i != F.col("block")))
    dealt = (sets.select("digest", "shingles").join(near.withColumnRenamed("node", "digest"), "digest")
             .join(sizes, "component").withColumn("block", block).withColumn("other", F.explode(others))
             .select("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
                     "digest", "shingles"))

    def compare(rows: pa.Table) -> pa.Table:
        found = sorted(zip(rows["digest"].to_pylist(), rows["shingles"].to_pylist(), strict=True),
                       key=lambda x: (len(x[1]), x[0]))
        links = SignatureTree([np.frombuffer(blob, np.uint64) for _, blob in found]).forest()
        return pa.table({"a": pa.array([found[i][0] for i, _ in links], pa.int64()),
                         "b": pa.array([found[j][0] for _, j in links], pa.int64())})

    return reliable_checkpoint(spark, dealt.groupBy("component", "one", "two").applyInArrow(compare, "a long, b long"))


def similar_groups(documents: DataFrame) -> DataFrame:
    """The group of similar documents that each document belongs to: doc_id, n_shingles,
    component_id (the smallest doc_id that links reach, its own included).

    Words are what white space separates, A-Z in lower case; a text of one to four words is one
    shingle. Documents without words or text link with nothing. Documents of equal sets count once
    in all comparisons, and no link between different sets is missed. Repeated rows stay; a null
    doc_id is never a component_id unless the whole group has none. Further columns are ignored.
    """
    spark = documents.sparkSession
    described = reliable_checkpoint(spark, _describe(documents))
    kind = Window.partitionBy("digest").orderBy("doc_id")
    sets = (described.where("rare is not null").withColumn("_n", F.row_number().over(kind))
            .where("_n = 1").select("digest", "rare", "shingles"))
    groups = connected_components(_links(sets)).withColumnRenamed("node", "digest")
    members = described.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").withColumn(
        "component", F.coalesce("component", "digest"))
    # Stored, so that a component of very many documents can be split in the join.
    first = reliable_checkpoint(spark, members.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("first")))
    return members.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("component").isNull(), F.col("doc_id"))
        .otherwise(F.col("first")).alias("component_id"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One document of each group of similar ones, with all columns; of repeated rows one stays.

    Rows are told apart by doc_id and text, so rows without an id are handled like others.
    """
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row"),
                            F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
    groups = similar_groups(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")

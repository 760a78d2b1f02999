"""Nearest neighbours through randomly rotated one-bit codes.

A vector is centred, rotated at random and kept as one bit per dimension, with two numbers: its
length and how well its bits point its way. From these the inner product with a query can be
estimated, and random rotation bounds the error with high probability. A vector is measured exactly
only if its estimate, improved by the bound, could still be among a query's nearest.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Errors of an estimate lie beyond this many standard deviations about once in 15,000 times.
ERROR_WIDTH = 4.0
#: Vectors and queries that one task compares at a time.
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048


@cache
def _rotation(dimensions: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bits, distance to the centre, and cosine between each rotated vector and its bits.

    Components should not exceed 1 by much; the cosine can't be less than with a single one that isn't 0."""
    apart = vectors - centre
    length = np.linalg.norm(apart, axis=1)
    unit = (apart / np.where(length > 0, length, 1)[:, None]).astype(np.float32)
    rotated = unit @ _rotation(vectors.shape[1])
    cosine = np.abs(rotated).sum(1) / np.sqrt(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), length, np.where(length > 0, cosine, 1.0)


def distance_bounds(codes: np.ndarray, length: np.ndarray, cosine: np.ndarray, queries: np.ndarray,
                    centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of squared distances, one row per query and one column per code."""
    dimensions = queries.shape[1]
    rotated = (queries - centre).astype(np.float32) @ _rotation(dimensions)
    own = np.linalg.norm(queries - centre, axis=1)[:, None]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    inner = rotated @ signs.T / np.sqrt(dimensions) / cosine
    error = ERROR_WIDTH * own * np.sqrt(np.maximum(0, 1 - cosine ** 2)) / cosine / np.sqrt(max(1, dimensions - 1))
    base = own ** 2 + length ** 2
    slack = 1e-5 * base
    return base - 2 * length * (inner + error) - slack, base - 2 * length * (inner - error) + slack


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)


def _nearest_in_block(queries: pa.Table, base: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of a block of vectors for each of a block of queries."""
    found_q, found_v, found_d = [], [], []
    if len(queries) and len(base):
        q, v = _matrix(queries), _matrix(base)
        ids, own = base["id"].to_numpy(), queries["id"].to_numpy()
        scale = max(np.abs(q).max(), np.abs(v).max())  # squares of large numbers would leave the range
        centre = (v / scale).mean(0)
        codes = encode(v / scale, centre)
        for start in range(0, len(q), 256):
            low, high = distance_bounds(*codes, q[start:start + 256] / scale, centre)
            other = ids != own[start:start + 256, None]
            high = np.where(other, high, np.inf)
            limit = np.partition(high, min(k, len(v)) - 1, axis=1)[:, min(k, len(v)) - 1]
            for i, near in enumerate((low <= limit[:, None]) & other):
                at = np.flatnonzero(near)
                exact = np.sqrt(((v[at] - q[start + i]) ** 2).sum(1))
                first = np.lexsort((ids[at], exact))[:k]
                found_q.append(np.full(len(first), own[start + i]))
                found_v.append(ids[at][first])
                found_d.append(exact[first])
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.empty(0, kind)
    return pa.table({"query_id": join(found_q, "int64"), "vec_id": join(found_v, "int64"),
                     "score": join(found_d, "float64")})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows nearest to every query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among its rows. Every
    query is compared with the codes of all rows but those of its own id, by Euclidean distance on
    the original numbers in double precision; ties go to the smaller id. Vectors that are not
    ``usable`` or have no id take no part, repeated rows count once, and only vectors of equal
    length are compared. An empty table gives an empty result; further columns are ignored.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                    is_query.alias("asks")).distinct()
            .withColumn("size", F.size("vector")))
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = counts[0] // BLOCK_ROWS + 1, counts[1] // QUERY_ROWS + 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.select("id", "vector", "size", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).alias(own),
                         F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")).alias(other))

    keys = ["size", "block", "query_block"]
    queries = dealt(rows.where("asks"), "query_block", query_blocks, "block", blocks).groupBy(*keys)
    base = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    near = queries.cogroup(base).applyInArrow(lambda q, b: _nearest_in_block(q, b, k),
                                              "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

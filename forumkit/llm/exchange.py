"""Which hashes occur in more than one document, found without sending documents around twice.

Documents are dealt into chunks. Each chunk sends its distinct hashes, packed into a few blobs by
range; whoever receives a range tells each chunk which of its hashes others hold too. A hash that is
common sends two entries per chunk at most, so no hot hash fills a task.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes of one chunk, and text bytes whose hashes meet in one task.
CHUNK_BYTES = 4 << 20
RANGE_BYTES = 8 << 20
BITS = 48
SHARED = "chunk long, keys binary, counts binary"


def keys_of(hashes: np.ndarray) -> np.ndarray:
    """The leading 48 bits of well-mixed hashes. Two hashes that agree in them only look shared."""
    return hashes >> np.uint64(64 - BITS)


def pack(keys: np.ndarray) -> bytes:
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BITS // 8].tobytes()


def unpack(blob: bytes) -> np.ndarray:
    data = np.frombuffer(blob, np.uint8).reshape(-1, BITS // 8)
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, :BITS // 8] = data
    return wide.view("<u8").ravel()


def in_chunks(documents: DataFrame) -> tuple[DataFrame, int]:
    """doc_id and text of all documents with their chunk, and the number of hash ranges to use."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // CHUNK_BYTES + 1))
    return documents.select(chunk.alias("chunk"), "doc_id", "text"), size // RANGE_BYTES + 1


def shared_keys(chunks: DataFrame, ranges: int, keys: Callable[[pa.Table], Iterable[np.ndarray]]) -> DataFrame:
    """Per chunk, the keys that ``keys`` yields for two documents or more, in any chunks.

    ``keys`` takes the rows of a chunk and yields an array for each document that counts, without
    repeats. ``counts`` has how often each key was sent, 255 at most.
    """
    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        found = np.sort(np.concatenate([np.empty(0, np.uint64), *keys(rows)]))
        found = found[np.append(np.ones(min(2, len(found)), bool), found[2:] != found[:-2])]
        place = (found >> np.uint64(BITS - 32)) * np.uint64(ranges) >> np.uint64(32)
        begins = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        parts = [(int(place[a]), pack(found[a:b])) for a, b in zip(begins, np.append(begins, len(found))[1:], strict=True)]
        return pa.table({"range": pa.array([i for i, _ in parts], pa.int32()),
                         "chunk": pa.array([key[0].as_py()] * len(parts), pa.int64()),
                         "keys": pa.array([blob for _, blob in parts], pa.binary())})

    def answer(rows: pa.Table) -> pa.Table:
        parts = [unpack(blob.as_py()) for blob in rows["keys"]]
        every = np.sort(np.concatenate(parts))
        first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
        counts, every = np.diff(np.append(first, len(every))), every[first]
        every, counts = every[counts > 1], np.minimum(counts[counts > 1], 255).astype(np.uint8)
        told_keys, told_counts = [], []
        for part in parts:
            at = np.searchsorted(every, part)
            at[at == len(every)] = 0
            known = (every[at] == part if len(every) else np.zeros(len(part), bool))
            known &= np.append(True, part[1:] != part[:-1])
            told_keys.append(pack(part[known]))
            told_counts.append(counts[at[known]].tobytes())
        return pa.table({"chunk": rows["chunk"], "keys": pa.array(told_keys, pa.binary()),
                         "counts": pa.array(told_counts, pa.binary())})

    return (chunks.groupBy("chunk").applyInArrow(ask, "range int, chunk long, keys binary")
            .groupBy("range").applyInArrow(answer, SHARED))


def told(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A chunk's shared keys in order, with their counts."""
    keys = np.concatenate([np.empty(0, np.uint64), *(unpack(b.as_py()) for b in rows["keys"])])
    counts = np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(b.as_py(), np.uint8) for b in rows["counts"])])
    order = np.argsort(keys)
    return keys[order], counts[order]


def counts_of(keys: np.ndarray, shared: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each key was sent; 1 for those not shared."""
    if not len(shared):
        return np.ones(len(keys), np.uint8)
    at = np.minimum(np.searchsorted(shared, keys), len(shared) - 1)
    return np.where(shared[at] == keys, counts[at], 1)

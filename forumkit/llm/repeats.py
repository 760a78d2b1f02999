"""Exact removal of passages that an earlier document already has.

Every string of 50 bytes is filed under the least hash among its 24-byte pieces. Equal strings have
the same least piece, and neighbouring strings mostly share theirs, so a text falls into short runs.
Only runs whose piece occurs in other documents are compared, by 64-bit hashes of their strings: each run is
sent once per chunk with its bytes, and the answer names the first document that has each of its strings.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forumkit.llm.exchange import BITS, counts_of, in_chunks, keys_of, shared_keys, told
from forumkit.llm.shingles import STEP, mix, texts

LENGTH = 50
PIECE = 24
RUN = LENGTH - PIECE + 1
RUN_BYTES = 80
SLICE_BYTES = 1 << 20
#: Runs whose strings are hashed at a time.
SLICE_RUNS = 1 << 14


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number by byte; by place, powers of an odd number and their inverses."""
    size = SLICE_BYTES + LENGTH
    powers, inverses = np.full(size, STEP), np.full(size, np.uint64(pow(int(STEP), -1, 1 << 64)))
    powers[0] = inverses[0] = 1
    return np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64), np.cumprod(powers), np.cumprod(inverses)


def runs(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of 50-byte strings start, how many strings each has, and their common key."""
    value, powers, inverses = _tables()
    starts, counts, keys = [], [], []
    for offset in range(0, len(text) - LENGTH + 1, SLICE_BYTES):
        piece = text[offset:offset + SLICE_BYTES + LENGTH - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(value[piece] * powers[:len(piece)])))
        least = mix((sums[PIECE:] - sums[:-PIECE]) * inverses[:len(piece) - PIECE + 1])
        reach = 1
        while reach < RUN:
            step = min(reach, RUN - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        length = np.diff(np.append(first, len(least)))
        parts = -(-length // RUN)  # a piece that repeats itself would make runs without end
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts.append(offset + np.repeat(first, parts) + nth * RUN)
        counts.append(np.minimum(RUN, np.repeat(length, parts) - nth * RUN))
        keys.append(keys_of(mix(np.repeat(least[first], parts))))
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(keys)


def run_bytes(text: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of each run, filled up with zeros, and a hash that names the run."""
    padded = np.concatenate((text, np.zeros(RUN_BYTES, np.uint8)))
    body = np.lib.stride_tricks.sliding_window_view(padded, RUN_BYTES)[starts]
    body[np.arange(RUN_BYTES) >= (counts + LENGTH - 1)[:, None]] = 0
    return body, run_names(body, counts)


def run_names(body: np.ndarray, counts: np.ndarray) -> np.ndarray:
    name = counts.astype(np.uint64)
    for column in body.view("<u8").T:
        name = mix(name * STEP + column)
    return name


def first_owners(body: np.ndarray, counts: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each run and each of its strings, the smallest of ``docs`` that has the string."""
    value, powers, inverses = _tables()
    hashes = np.empty((len(body), RUN), np.uint64)
    for i in range(0, len(body), SLICE_RUNS):
        terms = value[body[i:i + SLICE_RUNS]] * powers[:RUN_BYTES]
        sums = np.concatenate((np.zeros((len(terms), 1), np.uint64), np.cumsum(terms, axis=1)), axis=1)
        hashes[i:i + SLICE_RUNS] = (sums[:, LENGTH:LENGTH + RUN] - sums[:, :RUN]) * inverses[:RUN]
    there = np.arange(RUN) < counts[:, None]
    every, owner = hashes[there], np.repeat(docs, counts)
    order = np.argsort(every)
    groups = np.flatnonzero(np.append(True, every[order][1:] != every[order][:-1])[:len(every)])
    least = np.minimum.reduceat(owner[order], groups) if len(every) else owner
    out = np.full(hashes.shape, np.iinfo(np.int64).max)
    found = np.empty(len(every), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(groups, len(every))))
    out[there] = found
    return out


def _documents(rows: pa.Table) -> Iterator[tuple[int | None, np.ndarray]]:
    return zip(rows["doc_id"].to_pylist(), texts(rows["text"].combine_chunks()), strict=True)


def _blobs(arrays: dict[str, list]) -> dict[str, pa.Array]:
    return {name: pa.array([a.tobytes() for a in parts], pa.binary()) for name, parts in arrays.items()}


def _joined(rows: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(b.as_py(), kind) for b in rows[name])])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the bytes that a document of smaller doc_id already has.

    A byte goes if some string of 50 bytes around it also stands in a document of smaller doc_id.
    The result has doc_id, n_bytes, kept (the remaining bytes, binary) and spans (the removed
    stretches: an array of first and end, in bytes). Strings are compared as given, also where an
    earlier document loses them itself. Texts are whole UTF-8; null texts are empty. A document
    without an id neither loses nor removes anything, and rows that share an id leave each other
    alone. An empty table gives an empty result; further columns are ignored.
    """
    chunks, ranges = in_chunks(documents)

    def keys(rows: pa.Table) -> Iterator[np.ndarray]:
        for doc, text in _documents(rows):
            if doc is not None:
                found = np.sort(runs(text)[2])
                yield found[np.append(True, found[1:] != found[:-1])[:len(found)]]

    def send(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        """The chunk's runs under shared keys, each once with the smallest document that has it."""
        shared, often = told(answers)
        found = []
        for doc, text in _documents(rows):
            if doc is not None and len(shared):
                starts, counts, own = runs(text)
                some = counts_of(own, shared, often) > 1
                body, name = run_bytes(text, starts[some], counts[some])
                found.append((own[some], counts[some], body, name, np.full(len(name), doc)))
        out = {"counts": [], "body": [], "doc": []}
        places = []
        if found:
            own, counts, body, name, doc = map(np.concatenate, zip(*found, strict=True))
            order = np.lexsort((doc, name))
            order = order[np.append(True, name[order][1:] != name[order][:-1])[:len(order)]]
            at = (own[order] * np.uint64(ranges) >> np.uint64(BITS)).astype(np.int64) if ranges < 1 << 16 else (
                own[order] % np.uint64(ranges)).astype(np.int64)
            for place in np.unique(at):
                mine = order[at == place]
                places.append(place)
                for column, values in zip(out, (counts.astype(np.uint8), body, doc), strict=True):
                    out[column].append(values[mine])
        out = _blobs(out)
        out["body"] = pa.array([pa.compress(b.as_buffer(), "zstd", asbytes=True) for b in out["body"]], pa.binary())
        return pa.table({"range": pa.array(places, pa.int32()),
                         "chunk": pa.array([key[0].as_py()] * len(places), pa.int64()), **out})

    def resolve(rows: pa.Table) -> pa.Table:
        """For each run, which documents have its strings first: stretches of equal owners."""
        sizes = [len(b.as_py()) for b in rows["counts"]]
        counts = _joined(rows, "counts", "u1").astype(np.int64)
        body = np.concatenate([np.frombuffer(pa.decompress(b.as_buffer(), n * RUN_BYTES, "zstd"), np.uint8)
                               for b, n in zip(rows["body"], sizes, strict=True)]).reshape(-1, RUN_BYTES)
        owners = first_owners(body, counts, _joined(rows, "doc", "i8"))
        name, ends = run_names(body, counts), np.cumsum(sizes)
        edge = np.ones(owners.shape, bool)
        edge[:, 1:] = owners[:, 1:] != owners[:, :-1]
        edge &= np.arange(RUN) < counts[:, None]
        run, low = np.nonzero(edge)
        last = np.append(run[1:] != run[:-1], True)[:len(run)]
        high = np.where(last, counts[run], np.append(low[1:], 0)[:len(low)])
        cuts = np.searchsorted(run, ends[:-1])
        split = lambda values: np.split(values, cuts)
        return pa.table({"chunk": rows["chunk"], **_blobs({
            "name": split(name[run]), "low": split(low.astype(np.uint8)), "high": split(high.astype(np.uint8)),
            "owner": split(owners[run, low])})})

    def cut(rows: pa.Table, answers: pa.Table) -> pa.Table:
        named = _joined(answers, "name", "u8")
        order = np.argsort(named, kind="stable")
        named, low, high, owner = named[order], *(
            _joined(answers, c, kind)[order].astype(np.int64) for c, kind in (("low", "u1"), ("high", "u1"), ("owner", "i8")))
        kept, spans = [], []
        for doc, text in _documents(rows):
            change = np.zeros(len(text) + 1, np.int32)
            if doc is not None and len(named):
                starts, counts, _ = runs(text)
                for i in range(0, len(starts), SLICE_RUNS):
                    some = slice(i, i + SLICE_RUNS)
                    name = run_bytes(text, starts[some], counts[some])[1]
                    left, right = np.searchsorted(named, name), np.searchsorted(named, name, "right")
                    n = right - left
                    at = np.repeat(left, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    start = np.repeat(starts[some], n)[owner[at] < doc]
                    at = at[owner[at] < doc]
                    np.add.at(change, start + low[at], 1)
                    np.add.at(change, start + high[at] + LENGTH - 1, -1)
            gone = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
            edges = np.flatnonzero(gone[1:] != gone[:-1])
            kept.append(text[~gone[1:-1]].tobytes())
            spans.append([{"first": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
        return pa.table({"doc_id": rows["doc_id"].cast(pa.int64()),
                         "n_bytes": pa.array([len(t) for _, t in _documents(rows)], pa.int64()),
                         "kept": pa.array(kept, pa.binary()),
                         "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))})

    dealt = chunks.groupBy("chunk")
    sent = dealt.cogroup(shared_keys(chunks, ranges, keys).groupBy("chunk")).applyInArrow(
        send, "range int, chunk long, counts binary, body binary, doc binary")
    owners = sent.groupBy("range").applyInArrow(
        resolve, "chunk long, name binary, low binary, high binary, owner binary")
    return dealt.cogroup(owners.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, n_bytes long, kept binary, spans array<struct<first: long, end: long>>")

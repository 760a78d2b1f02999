"""Hashes of words and of five-word shingles, computed for whole batches of texts."""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes hashed at a time.
SLICE_BYTES = 1 << 20
STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By byte: whether it belongs to words, and a random number, the same for A-Z as for a-z.
    By place: powers of an odd number and their inverses."""
    in_word = np.ones(256, bool)
    in_word[[32, *range(9, 14)]] = False
    value = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
    value[65:91] = value[97:123]
    powers = np.full(SLICE_BYTES, STEP)
    inverses = np.full(SLICE_BYTES, np.uint64(pow(int(STEP), -1, 1 << 64)))
    powers[0] = inverses[0] = 1
    return in_word, value, np.cumprod(powers), np.cumprod(inverses)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers, so that close ones end far apart."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of each word of a text given as UTF-8 bytes, in order; A-Z count as a-z."""
    in_word, value, powers, inverses = _tables()
    parts, open_sum, open_bytes = [], None, 0  # a word that began in an earlier slice
    for start in range(0, len(text), SLICE_BYTES):
        piece = text[start:start + SLICE_BYTES]
        inside = in_word[piece]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate(([0] * int(inside[0]), edges, [len(inside)] * int(inside[-1]))).astype(np.int64)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(value[piece] * powers[:len(piece)])))
        first, last = edges[::2], edges[1::2]
        words, sizes = (sums[last] - sums[first]) * inverses[first], last - first
        if open_sum is not None and inside[0]:
            words[:1] = open_sum + words[:1] * np.uint64(pow(int(STEP), open_bytes, 1 << 64))
            sizes[0] += open_bytes
        elif open_sum is not None:
            parts.append(open_sum)
        open_sum, open_bytes = (words[-1:], int(sizes[-1])) if inside[-1] else (None, 0)
        parts.append(words[:-1] if inside[-1] else words)
    if open_sum is not None:
        parts.append(open_sum)
    return mix(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def shingle_set(text: np.ndarray) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a text; a text of one to four words
    is one shingle, a text without words has none."""
    words = word_hashes(text)
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1 if width else 0, np.uint64(width))
    for i in range(width):
        total = total * STEP + words[i:i + len(total)]
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])[:len(total)]]


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column, without copies; null reads as empty."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for i, there in enumerate(column.is_valid().to_numpy(zero_copy_only=False)):
        yield data[offsets[i]:offsets[i + 1]] if there else data[:0]

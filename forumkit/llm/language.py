"""Language identification with hyperdimensional profiles.

Every letter has a random vector of bits. Three letters in a row are bound into one vector: each
letter's vector is shifted by its place and the three are combined by exclusive or. The vectors
of all letter triples of a text, read as -1 and 1 and added up, are its profile. A language's
prototype is the sum of its training texts' profiles, and a text has the language whose prototype
forms the smallest angle with its own profile.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
DIMENSIONS = 1024
#: Characters and letter triples handled at a time, which bounds memory for very long texts.
SLICE_CHARS = 1 << 20
SLICE_TRIPLES = 4096


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Which code points are letters, and packed random bits for 65,536 letters. Rarer letters of
    further planes share vectors with these, or that of "!" instead of the space's."""
    is_letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    bits = np.random.default_rng(1).integers(0, 256, (1 << 16, DIMENSIONS // 8), np.uint8)
    return is_letter, bits


def profile(text: str | None) -> np.ndarray | None:
    """The summed vectors of a text's letter triples at unit length; None without letters.

    Runs of other characters count as one space, which marks where words begin and end.
    """
    is_letter, bits = _letters()
    total = np.zeros(DIMENSIONS, np.float32)
    text = f" {text or ''} ".lower()
    codes = np.empty(0, np.uint64)
    for start in range(0, len(text), SLICE_CHARS):
        piece = np.frombuffer(text[start:start + SLICE_CHARS].encode("utf-32-le", "surrogatepass"), "<u4")
        low = piece & 0xFFFF
        low = np.where(is_letter[piece], np.where(low == 32, 33, low), 32).astype(np.uint64)
        codes = np.append(codes[-2:], low)  # go on with the last two characters
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
        if len(codes) < 3:
            continue
        triples, counts = np.unique(codes[:-2] << 32 | codes[1:-1] << 16 | codes[2:], return_counts=True)
        for i in range(0, len(triples), SLICE_TRIPLES):
            t = triples[i:i + SLICE_TRIPLES]
            bound = (np.roll(bits[t >> 32], 2, 1) ^ np.roll(bits[(t >> 16) & 0xFFFF], 1, 1) ^ bits[t & 0xFFFF])
            n = counts[i:i + SLICE_TRIPLES].astype(np.float32)
            total += 2 * (n @ np.unpackbits(bound, axis=1).astype(np.float32)) - n.sum()
    length = np.linalg.norm(total)
    return total / length if length else None


def learn_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit prototypes by language from all rows of ``labelled`` (text, lang); nulls are skipped.

    Each task adds up its texts' profiles; Spark adds up the tasks' sums. What reaches the driver
    is one vector per language.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                if (own := profile(text)) is not None:
                    total[lang] = total.get(lang, 0) + own
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "place": range(DIMENSIONS), "value": vector.astype(float)})

    rows = (labelled.select("text", "lang").where("text is not null and lang is not null")
            .mapInPandas(sums, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value"))).alias("v"))
            .select("lang", F.col("v.value").alias("v")).collect())
    vectors = {r["lang"]: np.array(r["v"], np.float32) for r in sorted(rows, key=lambda r: r["lang"])}
    return {lang: v / np.linalg.norm(v) for lang, v in vectors.items() if v.any()}


def identify(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """The language of each whole text as a struct of lang and score, the cosine with its
    prototype (0 at least). Without a letter or a prototype, lang is ``und`` and score 0."""
    names = list(prototypes)
    table = np.array([prototypes[n] for n in names]).reshape(len(names), DIMENSIONS)

    def nearest(text: str | None) -> tuple[str, float]:
        own = profile(text) if names else None
        if own is None:
            return UNDETERMINED, 0.0
        cosines = table @ own
        i = int(cosines.argmax())
        return names[i], float(min(1.0, max(0.0, cosines[i])))

    @F.pandas_udf("lang string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score"])
        pa.default_memory_pool().release_unused()  # an idle worker would keep it

    # Otherwise Spark judges every text again in further workers to filter by the language found.
    return best.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by checksum."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Every document with its predicted language.

    Prototypes are learnt from the texts and languages of all documents that ``held_out`` does not
    keep out; a document without an id trains nothing. The result has the columns of ``documents``
    in ``doc`` and besides it held_out, lang_pred and score. A null text or one without a letter
    is ``und`` at score 0, and so is every text if no document is labelled. Repeated rows are
    judged alike; further columns stay inside ``doc``.
    """
    prototypes = learn_prototypes(documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return (documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"),
                             held_out(F.col("doc_id")).alias("held_out"),
                             identify(F.col("text"), prototypes).alias("found"))
            .select("doc", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))

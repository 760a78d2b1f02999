"""Benchmark decontamination by template matching.

A benchmark question leaks into training text not only word for word but also with other numbers,
names or units. Here both sides become templates in which these are typed placeholders. Windows of a
document's template are looked up among those of the benchmark, and where a question's windows are
found, its slots must have been filled consistently: one value of the question always stands for one
value of the document.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumkit.session import reliable_checkpoint

#: A number is one word with its decimals and thousands.
WORD = re.compile(r"\d+(?:[.,]\d+)*[^\W_]*|[^\W_]+")
NUMBER, NAME, UNIT, UNKNOWN = 1, 2, 3, 0
#: Units in English, French, German and Spanish, with their further forms.
UNITS = {form: forms.split()[0] for forms in (
    "mm", "cm", "km", "mg", "kg", "ml", "lb lbs", "inch inches", "foot feet", "yard yards", "mile miles",
    "meter meters metre metres metern mètre mètres metro metros", "gram grams gramme grammes gramm gramo gramos",
    "kilometer kilometers kilometre kilometres kilomètre kilomètres kilómetro kilómetros",
    "kilogram kilograms kilogramme kilogrammes kilogramm kilogramo kilogramos", "pound pounds", "ounce ounces",
    "ton tons tonne tonnes tonnen tonelada toneladas", "liter liters litre litres litern litro litros", "gallon gallons",
    "second seconds seconde secondes sekunde sekunden segundo segundos", "minute minutes minuten minuto minutos",
    "hour hours heure heures stunde stunden hora horas", "day days jour jours tage tagen día días",
    "week weeks semaine semaines woche wochen semana semanas", "month months mois monat monate monaten meses",
    "year years année années jahr jahre jahren año años", "dollar dollars dólar dólares", "euro euros", "cent cents",
    "percent prozent", "degree degrees degré degrés grad grados") for form in forms.split()}
WINDOW = 5
COVERAGE = 0.75
#: A match is certain from so many different words in common, or so many letters in them.
CERTAIN_WORDS, CERTAIN_LETTERS = 5, 20
#: Words of benchmark text that one pass over the documents looks for; their templates take about
#: 110 MB. A larger benchmark takes several passes, one after the other, so what a task and
#: the driver hold stays bounded.
PASS_WORDS = 200_000


def is_certain(common: set[str]) -> bool:
    """Whether a match of these words tells an item from ordinary text."""
    return len(common) >= CERTAIN_WORDS or sum(map(len, common)) >= CERTAIN_LETTERS


class Templates(dict):
    """The templates of some benchmark items, and the number of each word in them.

    Words are numbered in all their cases. A word that the benchmark never has in lower case counts
    as a name, also if it only begins sentences, where names can't be told from other words; so does
    any capitalised word that the benchmark lacks. ``self[word]`` gives a word's number or placeholder.
    Items shorter than a window, or of placeholders only, would fit any text; they are found by their
    own words.
    """

    def __init__(self, items: list[tuple[int, str]]):
        super().__init__()
        self.words = {item: WORD.findall(text) for item, text in items}
        every = {w for words in self.words.values() for w in words}
        plain = {w.lower() for w in every if not w[0].isupper()}
        for number, word in enumerate(sorted({w.lower() for w in every}), 4):
            kind = (NUMBER if any(c.isdigit() for c in word) else UNIT if word in UNITS
                    else number if word in plain else NAME)
            for form in (word, word.upper(), word.capitalize()):
                self[form] = kind
        self.numbers = {item: [self[w] for w in words] for item, words in self.words.items()}
        #: For each window, the items that have it and all its places there.
        self.windows: dict[tuple[int, ...], dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        self.literal: dict[tuple[str, ...], set[int]] = defaultdict(set)
        self.total = Counter()
        for item, numbers in self.numbers.items():
            if len(numbers) < WINDOW or max(numbers) <= UNIT:
                words = [w.lower() for w in self.words[item]]
                width = min(WINDOW, len(words))
                windows = {tuple(words[i:i + width]) for i in range(len(words) - width + 1) if width}
                self.total[item] = len(windows)
                for window in windows:
                    self.literal[window].add(item)
                continue
            for i in range(len(numbers) - WINDOW + 1):
                places = self.windows[tuple(numbers[i:i + WINDOW])][item]
                self.total[item] += not places
                places.append(i)
        self.literal_widths = sorted({len(w) for w in self.literal})
        self.maybe = np.zeros(1 << 22, bool)
        for window in self.windows:
            self.maybe[self.mixed(np.array(window, np.uint64))] = True

    def __missing__(self, word: str) -> int:
        if any(c.isdigit() for c in word):
            return NUMBER
        return UNIT if word.lower() in UNITS else NAME if word[0].isupper() else UNKNOWN

    @staticmethod
    def mixed(numbers: np.ndarray) -> np.ndarray:
        """A hash of each window of numbers, as a place in ``maybe``."""
        total = np.zeros(max(0, len(numbers) - WINDOW + 1), np.uint64)
        for i in range(WINDOW):
            total = (total + numbers[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        return (total >> np.uint64(42)).astype(np.int64)

    def leaks(self, text: str | None) -> list[tuple[int, float, bool, bool]]:
        """Items found in a text: item, share of its windows, whether slots have other values, and
        whether the match is certain."""
        words = WORD.findall(text or "")
        numbers = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        seen = defaultdict(list)
        for at in np.flatnonzero(self.maybe[self.mixed(numbers)]).tolist():
            if (window := tuple(numbers[at:at + WINDOW].tolist())) in self.windows:
                seen[window].append(at)
        hits = defaultdict(list)
        for window, there in seen.items():
            for item, places in self.windows[window].items():
                hits[item].append((there, places))
        found = self.literal_leaks(words) if self.literal else []
        for item, places in hits.items():
            share = len(places) / self.total[item]
            if share >= COVERAGE and (slots := self.slots(item, words, numbers, places)) is not None:
                words_in = {UNITS.get(w.lower(), w.lower()) for w in self.words[item]}
                common = {w for w in words_in if slots.get(w, w) == w}
                found.append((item, share, any(a != b for a, b in slots.items()), is_certain(common)))
        return sorted(found)

    def literal_leaks(self, words: list[str]) -> list[tuple[int, float, bool, bool]]:
        lower = [w.lower() for w in words]
        hits = Counter(item for width in self.literal_widths
                       for window in self.literal.keys() & set(zip(*(lower[i:] for i in range(width)), strict=False))
                       for item in self.literal[window])
        return [(item, n / self.total[item], False, is_certain({w.lower() for w in self.words[item]}))
                for item, n in hits.items() if n >= COVERAGE * self.total[item]]

    def slots(self, item: int, words: list[str], numbers: np.ndarray,
              hits: list[tuple[list[int], list[int]]]) -> dict[str, str] | None:
        """Which value of the document stands for each value of the question; None if one value
        stands for several wherever most of the question's windows line up.

        Windows that the question repeats don't tell where it begins, unless it has no others.
        """
        clear = [x for x in hits if len(x[1]) == 1] or hits
        starts = Counter(at - i for there, places in clear for at in there for i in places).most_common()
        for start, n in starts:
            if n < COVERAGE * starts[0][1]:
                break
            if (values := self.values_at(start, item, words, numbers)) is not None:
                return values
        return None

    def values_at(self, start: int, item: int, words: list[str], numbers: np.ndarray) -> dict[str, str] | None:
        """The slots' values where the question begins near ``start``; None if they clash."""
        question, template = self.words[item], self.numbers[item]
        values: dict[str, str] = {}
        # The question's own length first: room for added words could shift a row of equal placeholders.
        exact = start >= 0 and numbers[start:start + len(template)].tolist() == template
        low, slack = (start, 0) if exact else (max(0, start - 2 * WINDOW), 2 * WINDOW)
        there = numbers[low:max(0, start + len(template) + slack)].tolist()
        for i, at, n in SequenceMatcher(None, template, there, autojunk=False).get_matching_blocks():
            for k in range(n if n >= WINDOW else 0):
                old, new = (UNITS.get(w, w) for w in (question[i + k].lower(), words[low + at + k].lower()))
                if template[i + k] <= UNIT and values.setdefault(old, new) != new:
                    return None
        return values


def _finder(items: list[tuple[int, str]]) -> Callable[[Column], Column]:
    """Finds these benchmark items in a column of texts."""
    @F.pandas_udf("array<struct<item_id: bigint, share: double, other_values: boolean, certain: boolean>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = Templates(items)
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("item_id", "share", "other_values", "certain"), x, strict=True))
                                       for x in templates.leaks(t)])
        pa.default_memory_pool().release_unused()  # an idle worker would keep it

    return find


def _passes(benchmark: DataFrame) -> Iterator[Callable[[Column], Column]]:
    """A finder for each part of the benchmark. Only the part asked for is read."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // (5 * PASS_WORDS) + 1
    for number in range(passes):
        items = (benchmark.where("item_id is not null and text is not null")
                 .where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number)
                 .groupBy("item_id").agg(F.min("text").alias("text")).collect())
        yield _finder(sorted((r["item_id"], r["text"]) for r in items))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that whole documents hold: doc, item_id, share, other_values, certain.

    An item counts from a share of 0.75 of its template's windows of five words. An item of fewer
    words must stand there as it is. A match of few and short words, such as the item "Yes", is not
    certain: it says little about where the text comes from. Items without words or without an id
    are never found; null and empty texts hold none. Repeated items count once, repeated documents
    each have their rows. ``doc`` has the columns of ``documents``.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc")
    parts: list[DataFrame] = []
    for find in _passes(benchmark):
        if parts:
            parts[-1] = reliable_checkpoint(documents.sparkSession, parts[-1])
        parts.append(documents.select(doc, F.explode(find(F.col("text"))).alias("leak")).select("doc", "leak.*"))
    return reduce(DataFrame.unionByName, parts)


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item of the benchmark for certain, as ``find_leaks`` tells; null and
    empty texts stay. Each pass takes what the one before it left."""
    for number, find in enumerate(_passes(benchmark)):
        if number:
            documents = reliable_checkpoint(documents.sparkSession, documents)
        documents = documents.where(~F.exists(find(F.col("text")), lambda leak: leak["certain"]))
    return documents

"""Words that differ by one edit, grouped under their common spelling.

Sorted words that share a beginning share the rows of their edit matrices. For all words at once, the
matrices grow by one character a step, and sorted neighbours that agree so far keep one row between
them. Only the three cells around the diagonal matter for one edit. Where all three exceed it, the whole
range of words with this beginning is skipped.

So that no machine needs the whole vocabulary, words are cut into pieces of up to three characters. One
edit changes one piece, so two near words agree before and after it. They meet under that key, and count
only where their first difference lies in the piece, so each pair is found once.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumkit.session import reliable_checkpoint

#: Characters of a piece, and the most pieces of a word. Words of up to 24 letters under one key differ in
#: three letters at most, so they can't fill a task.
PIECE, MOST_PIECES = 3, 8
#: Words under their keys that one task compares.
TASK_ROWS = 100_000
#: More edits than count.
FAR = 2
NEAR = "word string, n_near long, best_n long, best string"


def vocabulary(documents: DataFrame, shortest: int, least: int) -> DataFrame:
    """Runs of letters with at least ``shortest`` characters that occur ``least`` times: word, n.

    Letters are those of ASCII, which count in lower case, and U+00C0 to U+00FF as they stand.
    """
    runs = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), r"[^a-zÀ-ÿ]+")
    return (documents.select(F.explode(F.filter(runs, lambda run: F.length(run) >= shortest)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))


def _keyed(words: DataFrame) -> DataFrame:
    """Each word under the keys where a near word can meet it.

    The longer one of two near words gives the size of the pair and the cuts, so a word is filed for its
    own size and the next.
    """
    def cut(place: Column) -> Column:
        return F.floor(place * F.col("size") / F.col("pieces")).cast("int")

    length, tail = F.length("word"), F.col("size") - F.col("end")
    rest = (F.substring("word", F.lit(1), F.col("start")), F.substring("word", length - tail + 1, tail))
    return (words.withColumn("size", F.explode(F.array(length, length + 1)))
            .withColumn("pieces", F.least(F.lit(MOST_PIECES), F.ceil(F.col("size") / PIECE)).cast("int"))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
            .withColumn("start", cut(F.col("piece"))).withColumn("end", cut(F.col("piece") + 1))
            .select(F.xxhash64("size", "piece", *rest).alias("key"), "size", "start", "end", "word", "n"))


class SortedWords:
    """Words sorted by key, then code point, as one array of characters."""

    def __init__(self, table: pa.Table):
        column = table["word"].combine_chunks()
        self.text = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), "<u4").astype(np.int64)
        self.lengths = pc.utf8_length(column).to_numpy().astype(np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.size, self.start, self.end = (table[c].to_numpy().astype(np.int64) for c in ("size", "start", "end"))
        keys = table["key"].to_numpy()
        self.shared = np.zeros(len(keys), np.int64)  # characters that a word shares with the one before it
        same = np.flatnonzero((keys[1:] == keys[:-1]) & (self.size[1:] == self.size[:-1])
                              & (self.start[1:] == self.start[:-1])) + 1
        self.shared[:1], new = -1, np.ones(len(keys), bool)
        new[same] = False
        place = 0
        while len(same):
            here = self.char(same, place)
            same = same[(here > 0) & (here == self.char(same - 1, place))]
            self.shared[same] += 1
            place += 1
        new |= self.shared < self.start
        self.shared[new] = -1
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(keys))

    def char(self, rows: np.ndarray, place: np.ndarray | int) -> np.ndarray:
        """The character at a place of each word, 0 outside of it."""
        inside = (place >= 0) & (place < self.lengths[rows])
        return np.where(inside, self.text[np.where(inside, self.offsets[rows] + place, 0)], 0)

    def near_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows under one key that are one edit apart, first differ in its piece, and of which one
        has its full size; both ways round.

        ``word`` and ``low`` name a word and the first row of a range that shares ``depth`` characters, and
        ``cells`` has the edits from these to the word's first characters: one fewer, as many, one more.
        """
        several = self.last - self.first > 1
        first, last = self.first[several], self.last[several]
        entry = self.start[first]
        rows = np.arange(len(self.lengths))
        word = low = high = np.empty(0, np.int64)
        cells, alike = np.empty((0, 3), np.int8), np.empty(0, bool)
        found_i, found_j, depth = [], [], int(entry.min()) if len(entry) else 0
        while len(word) or (entry >= depth).any():
            begin = np.flatnonzero(entry == depth)
            if len(begin):  # every word of these keys against the whole range
                sizes = last[begin] - first[begin]
                new = np.repeat(first[begin] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                word, low = np.append(word, new), np.append(low, np.repeat(first[begin], sizes))
                high = np.append(high, np.repeat(last[begin], sizes))
                cells = np.append(cells, np.tile(np.array([[1 if depth else FAR, 0, 1]], np.int8), (len(new), 1)), 0)
                alike = np.append(alike, np.ones(len(new), bool))
            # A range's first word may end here.
            gap = self.lengths[word] - depth
            edits = np.where(np.abs(gap) <= 1, cells[np.arange(len(word)), np.clip(gap, -1, 1) + 1], FAR)
            full = np.maximum(self.lengths[word], depth) == self.size[word]
            near = (self.lengths[low] == depth) & (edits == 1) & full
            found_i.append(word[near])
            found_j.append(low[near])
            # Split the ranges where the next character differs.
            rows = rows[self.lengths[rows] > depth]
            nodes = rows[self.shared[rows] <= depth]
            left, right = np.searchsorted(nodes, low), np.searchsorted(nodes, high)
            parent = np.repeat(np.arange(len(word)), right - left)
            node = np.arange(len(parent)) + np.repeat(left - np.cumsum(right - left) + right - left, right - left)
            low, high = nodes[node], np.minimum(np.append(nodes, len(self.lengths))[node + 1], high[parent])
            word, before, letter = word[parent], cells[parent], self.char(low, depth)
            alike = alike[parent] & (self.char(word, depth) == letter)
            cells = np.empty_like(before)
            for cell in range(3):
                edits = before[:, cell] + (self.char(word, depth + cell - 1) != letter)
                if cell < 2:
                    edits = np.minimum(edits, before[:, cell + 1] + 1)
                if cell:
                    edits = np.minimum(edits, cells[:, cell - 1] + 1)
                cells[:, cell] = np.minimum(edits, FAR)
            depth += 1
            alive = (cells.min(1) < FAR) & ~(alike & (self.end[word] <= depth))
            word, low, high, cells, alike = word[alive], low[alive], high[alive], cells[alive], alike[alive]
        return np.concatenate([low, *found_i]), np.concatenate([low, *found_j])


def _near(table: pa.Table) -> pa.Table:
    """Per word and key: how many near words it has there, and the commonest, the first of equals."""
    table = table.sort_by([(c, "ascending") for c in ("key", "size", "start", "word")])
    i, j = SortedWords(table).near_pairs()
    n = table["n"].to_numpy()
    order = np.lexsort((j, -n[j], i))
    i, j = i[order], j[order]
    best = np.flatnonzero(np.append(True, i[1:] != i[:-1])[:len(i)])
    return pa.table({"word": table["word"].take(i[best]), "n_near": np.diff(np.append(best, len(i))),
                     "best_n": n[j[best]], "best": table["word"].take(j[best])})


def _follow(forms: DataFrame) -> DataFrame:
    """From each word with a form to the last form of its chain: word, root. Each round doubles the steps."""
    spark = forms.sparkSession
    steps, going = reliable_checkpoint(spark, forms.select("word", F.col("form").alias("root"))), True
    while going:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = reliable_checkpoint(spark, steps.join(after, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        going = not steps.where("moved").isEmpty()
        steps = steps.drop("moved")
    return steps


def spelling_variants(documents: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Every word of a corpus with its common spelling: word, form, root, n, n_near, form_n.

    Words are those of ``vocabulary``. Two are near if one character inserted, deleted or replaced turns one
    into the other. A word's form is its near word with the most occurrences, the first by code point of
    equals, if it has ``ratio`` times as many as the word (2 at least, so that chains end); else null. The
    root is the last word on the way from form to form. ``documents`` needs text; null and empty texts have
    no words, repeated rows count again, further columns are ignored.
    """
    spark = documents.sparkSession
    words = reliable_checkpoint(spark, vocabulary(documents, max(1, shortest), least))
    keyed = _keyed(words)
    tasks = words.agg(F.sum(2 * F.least(F.lit(MOST_PIECES), F.ceil(F.length("word") / PIECE)))).first()[0] or 0
    near = (keyed.groupBy(F.pmod("key", F.lit(tasks // TASK_ROWS + 1)).alias("task"))
            .applyInArrow(_near, NEAR).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"),
                 F.min(F.struct((-F.col("best_n")).alias("order"), "best")).alias("first")))
    near = near.select("word", "n_near", "first.best", (-F.col("first.order")).alias("best_n"))
    common = F.col("best_n") >= max(2, ratio) * F.col("n")
    found = reliable_checkpoint(spark, words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best_n")).alias("form_n")))
    roots = _follow(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

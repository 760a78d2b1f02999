"""Hot-word selection of comments: a Bloom filter built on the cluster, and exact matching.

A comment matches when one of its cleaned tokens equals a hot word exactly (case-sensitive);
see ``forumkit.functions.text`` for the cleaning.  Null text never matches.

The Bloom filter is a table of 64-bit slots.  One hash of a token gives its slot and the bits that it
sets there, so building and probing agree on any cluster, and a list of any length keeps its error rate.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from forumkit.functions import hot_word_key, hot_word_tokens
from forumkit.functions.text import IN_TOKEN_SPACE, cleaned_hot_word_tokens

# Largest word list that is attached to every task as a hash set.  The set travels with every
# task, so longer lists are matched through a join instead.
MAX_LITERAL_WORDS = 2_000


def distinct_word_keys(hot_words: DataFrame) -> DataFrame:
    """The matchable hot words, encoded as cleaned tokens, once each."""
    return (hot_words.select(hot_word_key("word").alias("key"))
            .where(F.col("key").isNotNull()).distinct())


def has_spaced_words(hot_words: DataFrame) -> bool:
    """Whether a matchable hot word holds a space, which only fully cleaned tokens can match."""
    keys = distinct_word_keys(hot_words)
    return keys.where(F.col("key").contains(IN_TOKEN_SPACE)).limit(1).count() > 0


def token_column(text_col: str, spaced: bool) -> Column:
    return cleaned_hot_word_tokens(text_col) if spaced else hot_word_tokens(text_col)


# Bits that a word sets in its slot. They share one 64-bit number, so a probe reads one slot.
BITS_PER_WORD = 3

# Slots attached to every task as one array (512 KiB).  The slots of a larger filter are joined.
MAX_ATTACHED_SLOTS = 64 * 1024


def false_positive_rate(words_per_slot: float) -> float:
    """Share of other tokens that a filter lets pass, when words fall into its slots at random."""
    rate, chance = 0.0, math.exp(-words_per_slot)
    for words in range(1, round(6 * words_per_slot) + 30):
        chance *= words_per_slot / words
        rate += chance * (1 - (63 / 64) ** (BITS_PER_WORD * words)) ** BITS_PER_WORD
    return rate


def filter_slots(words: int, fpp: float) -> int:
    """Slots that keep the false-positive rate of ``words`` words at ``fpp`` or less."""
    words_per_slot = 32.0
    while false_positive_rate(words_per_slot) > fpp:
        words_per_slot *= 0.95
    return math.ceil(max(1, words) / words_per_slot)


def _slot_and_bits(token: Column, num_slots: int) -> tuple[Column, Column]:
    """The slot of a token and the bits that it sets there, from one 64-bit hash."""
    h = F.xxhash64(token)
    places = [F.shiftrightunsigned(h, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS_PER_WORD)]
    bits = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("bigint"), p) for p in places])
    return F.shiftrightunsigned(h, 6 * BITS_PER_WORD) % num_slots, bits


def bloom_build(hot_words: DataFrame, fpp: float = 0.005, expected_items: int | None = None) -> DataFrame:
    """The filter of the hot word list as a table: ``slot, bits, num_slots, spaced_words``.

    The list may have any length: a word goes to one slot, and the slots stay spread over the table.
    Slots that no word goes to have no row.
    """
    keys = distinct_word_keys(hot_words)
    num_slots = filter_slots(keys.count() if expected_items is None else expected_items, fpp)
    slot, bits = _slot_and_bits(F.col("key"), num_slots)
    return (keys.select(slot.alias("slot"), bits.alias("bits")).groupBy("slot").agg(F.bit_or("bits").alias("bits"))
            .select("slot", "bits", F.lit(num_slots).cast("bigint").alias("num_slots"),
                    F.lit(has_spaced_words(hot_words)).alias("spaced_words")))


def bloom_select(comments: DataFrame, bloom: DataFrame, text_col: str = "text",
                 max_attached_slots: int = MAX_ATTACHED_SLOTS) -> DataFrame:
    """Comments with a token the filter may contain: every true match, plus false positives at
    about the filter's rate per distinct token.  Each input row appears once.

    A small filter is attached to every task.  A larger one meets the comments' distinct tokens slot by
    slot, which never sends it to one place; rows that share an ``id`` are then copies.
    """
    params = bloom.select("num_slots", "spaced_words").first()
    if params is None:
        return comments.where(F.lit(False))
    num_slots = params["num_slots"]
    tokens = F.filter(F.array_distinct(token_column(text_col, params["spaced_words"])), lambda t: t != "")
    if num_slots <= max_attached_slots:
        whole = bloom.sparkSession.range(num_slots).join(bloom, F.col("id") == F.col("slot"), "left").agg(
            F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).alias("slots"))

        def may_hold(token: Column) -> Column:
            slot, bits = _slot_and_bits(token, num_slots)
            return F.get("_bloom_bits", slot.cast("int")).bitwiseAND(bits) == bits

        return (comments.withColumn("_bloom_bits", whole.select("slots.bits").scalar())
                .where(F.exists(tokens, may_hold)).drop("_bloom_bits"))
    slot, bits = _slot_and_bits(F.col("token"), num_slots)
    probes = comments.select("id", F.explode(tokens).alias("token")).select("id", slot.alias("slot"), bits.alias("probe"))
    hits = probes.join(bloom.select("slot", "bits"), "slot").where(F.col("bits").bitwiseAND(F.col("probe")) == F.col("probe"))
    return comments.join(hits.select("id").distinct(), "id", "left_semi").select(*comments.columns)


def bounded_word_list(keys: DataFrame, limit: int) -> list[str]:
    """The matchable words as a list, refusing a list longer than ``limit``."""
    words = [r["key"] for r in keys.limit(limit + 1).collect()]
    if len(words) > limit:
        raise ValueError(f"hot word list longer than {limit} words; match it with a join")
    return words


def word_set_match(tokens: Column, words: list[str]) -> Column:
    """Whether some token is one of ``words`` (a hash-set lookup per token)."""
    if not words:
        return F.lit(False)
    return F.exists(tokens, lambda t: t.isin(words))


def exact_select(spark: SparkSession, comments: DataFrame, hot_words: DataFrame,
                 text_col: str = "text", max_literal_words: int = MAX_LITERAL_WORDS) -> DataFrame:
    """Comments with a cleaned token equal to a hot word; no false positives.  Rows that share
    an ``id`` are copies.

    A word list of bounded size (counted first) is attached to every task as a hash set and
    each token is looked up in it.  A larger list is matched with a join of exploded distinct
    tokens on the word, which never sends the list to one place.
    """
    keys = distinct_word_keys(hot_words)
    n = keys.count()
    tokens = token_column(text_col, has_spaced_words(hot_words))
    if n <= max_literal_words:
        return comments.where(word_set_match(tokens, bounded_word_list(keys, max_literal_words)))
    hits = (comments.select("id", F.explode(F.array_distinct(tokens)).alias("key"))
            .join(keys, "key").select("id").distinct())
    return comments.join(hits, "id", "left_semi")


def hot_word_frequencies(spark: SparkSession, comments: DataFrame, hot_words: DataFrame,
                         text_col: str = "text") -> DataFrame:
    """Comment rows (copies counted) holding each hot word as a cleaned token.

    Only matching rows are exploded into their distinct tokens, which are counted before they meet
    the word list, so a list of any length will do.
    """
    keys = distinct_word_keys(hot_words)
    tokens = token_column(text_col, has_spaced_words(hot_words))
    matches = exact_select(spark, comments, hot_words, text_col)
    exploded = matches.select(F.explode(F.array_distinct(tokens)).alias("key"))
    return (exploded.groupBy("key").agg(F.count(F.lit(1)).alias("comment_count")).join(keys, "key")
            .select(F.replace(F.col("key"), F.lit(IN_TOKEN_SPACE), F.lit(" ")).alias("word"),
                    "comment_count"))


def hot_hits_per_user(matches: DataFrame) -> DataFrame:
    """Matching comments per non-null user_id."""
    return (matches.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("hot_comment_count")))

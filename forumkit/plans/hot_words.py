"""Hot-word jobs: the Bloom filter table, Bloom and exact selection, hits per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumkit.operators import hot_words as hw
from forumkit.plans._common import comments, hot_words, stored, write_table
from forumkit.session import run_dir

# A token's cleaned form in SQL: apostrophes deleted, other non-letters turned into spaces.
_TOKENS = ("list_filter(list_transform(regexp_split_to_array(text, '[ \\t\\n\\r\\f]+'), "
           "lambda t: regexp_replace(replace(t, '''', ''), '[^a-zA-Z]', ' ', 'g')), lambda t: t <> '')")

HOT_WORD_COMMENTS_EXACT_SQL = f"""
SELECT * FROM forum_comments
WHERE text IS NOT NULL AND len(list_intersect({_TOKENS}, (SELECT list(word) FROM hot_words))) > 0
"""

HOT_WORD_HITS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS hot_comment_count FROM ({HOT_WORD_COMMENTS_EXACT_SQL})
WHERE user_id IS NOT NULL GROUP BY user_id
"""


def hot_word_bloom_build(spark: SparkSession, data_dir: str, out: str | None = None,
                         fpp: float = 0.005) -> DataFrame:
    """The filter of the hot word list, stored as a table of slots and read back."""
    return stored(spark, hw.bloom_build(hot_words(spark, data_dir), fpp), "hot_word_bloom",
                  path=out)


def hot_word_comments(spark: SparkSession, data_dir: str, out: str | None = None,
                      fpp: float = 0.005) -> DataFrame:
    """Build and store the filter, select through it and write the selected rows unchanged."""
    out = out or run_dir(spark, "hot_word_comments")
    write_table(hw.bloom_build(hot_words(spark, data_dir), fpp), f"{out}/bloom")
    selected = hw.bloom_select(comments(spark, data_dir), spark.read.parquet(f"{out}/bloom"))
    write_table(selected, f"{out}/selected")
    return spark.read.parquet(f"{out}/selected")


def hot_word_comments_stored_filter(spark: SparkSession, data_dir: str, bloom_path: str) -> DataFrame:
    """Comments selected through a filter that ``hot_word_bloom_build`` stored; the word list is
    not read. A missing filter is an error."""
    return hw.bloom_select(comments(spark, data_dir), spark.read.parquet(bloom_path))


def hot_word_comments_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw.exact_select(spark, comments(spark, data_dir), hot_words(spark, data_dir))


def hot_word_hits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return hw.hot_hits_per_user(hot_word_comments_exact(spark, data_dir))


HOT_WORD_FREQUENCIES_SQL = f"""
SELECT t AS word, count(*) AS comment_count
FROM (SELECT unnest(list_distinct({_TOKENS})) AS t FROM forum_comments WHERE text IS NOT NULL)
WHERE t IN (SELECT word FROM hot_words) GROUP BY t
"""


def hot_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments holding each hot word, to tune the word list."""
    return hw.hot_word_frequencies(spark, comments(spark, data_dir),
                                   hot_words(spark, data_dir))

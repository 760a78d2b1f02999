"""Text files loaded into the tables that the jobs read. A line ends at LF, CR LF or CR."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from forumkit.operators import bucketed as bk
from forumkit.plans._common import write_table
from forumkit.sources.keyed_text import read_keyed_text
from forumkit.sources.readings import parse_reading_lines, valid_reading
from forumkit.sources.tables import table_path


def ingest_hot_words(spark: SparkSession, paths, out: str) -> DataFrame:
    """The distinct non-empty lines of a word list, exactly as written, stored at ``out``."""
    words = spark.read.text(paths).select(F.col("value").alias("word")).where("word != ''").distinct()
    write_table(words, out)
    return spark.read.parquet(out)


def ingest_readings(spark: SparkSession, paths, out: str) -> DataFrame:
    """Typed readings at ``<out>/readings``; all other lines go to ``<out>/quarantine``."""
    lines = spark.read.text(paths).withColumnRenamed("value", "line")
    write_table(lines.where(~valid_reading()), f"{out}/quarantine")
    write_table(parse_reading_lines(lines), f"{out}/readings")
    return spark.read.parquet(f"{out}/readings")


def ingest_keyed_text(spark: SparkSession, files: dict[str, str], out: str, prefix: str = "keyed") -> DataFrame:
    """Key-value text files as tables laid out by key, so that joining them needs no reshuffle.

    ``files`` gives each file's path by its name. File ``users`` becomes table ``<prefix>_users`` at
    ``<out>/users``, and so on. All have as many buckets as the largest needs. Returns the rows of
    all tables: file, key, value.
    """
    keyed = {name: read_keyed_text(spark, path) for name, path in files.items()}
    buckets = max(map(bk.bucket_count, keyed.values()))
    rows = None
    for name, lines in keyed.items():
        bk.store_keyed_table(lines, f"{prefix}_{name}", f"{out}/{name}", buckets, "overwrite")
        stored = spark.table(f"{prefix}_{name}").select(F.lit(name).alias("file"), "key", "value")
        rows = stored if rows is None else rows.unionByName(stored)
    return rows


def write_text_tables(spark: SparkSession, out_dir: str, readings=None, words=None,
                      keyed: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Write ``reading_lines``, ``hot_words`` and ``keyed_lines`` into the data folder ``out_dir``,
    with their lines as they stand, so every job can read them."""
    number = F.monotonically_increasing_id().alias("line_no")
    if readings:
        write_table(spark.read.text(readings).select(number, F.col("value").alias("line")),
                    table_path(out_dir, "reading_lines"), mode)
    if words:
        write_table(spark.read.text(words).select(F.col("value").alias("word")), table_path(out_dir, "hot_words"), mode)
    if keyed:
        lines = None
        for name, path in keyed.items():
            own = spark.read.text(path).select(F.lit(name).alias("file"), F.col("value").alias("line"))
            lines = own if lines is None else lines.unionByName(own)
        write_table(lines.select(number, "file", "line"), table_path(out_dir, "keyed_lines"), mode)

"""From raw documents to shards of training text.

Each stage takes the documents that the one before it kept and returns those it keeps, with all their
columns; the last one adds the shard. ``run`` writes every stage's result as Parquet, so a stopped run
loses one stage at most and each stage reads a plain table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumkit.llm import language, leaks, mixing, sharding, similar
from forumkit.session import run_dir
from forumkit.sources.tables import table_path


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go. Those that state no language get
    the one found."""
    columns = [F.coalesce(F.col(f"doc.`{c}`"), "lang_pred").alias(c) if c == "lang" else F.col(f"doc.`{c}`")
               for c in docs.columns]
    return language.identify_languages(docs).where(F.col("lang_pred") != language.UNDETERMINED).select(*columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return similar.one_of_each_group(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark for certain."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half epochs mixed by source: a document stands as often as the mix takes it."""
    return mixing.mix_sources(docs).where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() != "shard"]
    return sharding.shard_documents(docs, shards=16).select(*columns, "shard")


STAGES = [
    ("language", with_known_language),
    ("near_duplicates", without_near_duplicates),
    ("benchmark_leaks", without_benchmark_leaks),
    ("mix", mixed_by_source),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

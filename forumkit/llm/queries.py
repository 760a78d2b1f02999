"""The operators of this package applied to the tables of a data folder."""

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumkit.llm import chat, html, language, leaks, licenses, mixing, nearest, pii, repeats, sharding, similar
from forumkit.session import reliable_checkpoint
from forumkit.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation of the log as one training text."""
    return chat.render_conversations(_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half epochs takes of every document."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "copies", "doc.source")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of 16 shards of near equal bytes."""
    placed = sharding.shard_documents(_table(spark, data_dir, "documents"), shards=16)
    rows = reliable_checkpoint(spark, placed.select(
        "doc.doc_id", "size", F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"), "shard"))
    return sharding.number_rows(rows, "shard", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was kept out of training."""
    return language.identify_languages(_table(spark, data_dir, "documents")).select(
        "doc.doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return _table(spark, data_dir, "pages").select(
        "page_id", "url", html.extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with invented values in place of personal data and secrets.

    Runs with the same secret ``key`` give the same surrogates; without one, each run has its own."""
    return pii.replace_entities(_table(spark, data_dir, "documents"), key or token_hex()).select(
        "doc.doc_id", "text", "n_replaced")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    found = leaks.find_leaks(_table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark"))
    return found.select("doc.doc_id", "item_id", "share", "other_values", "certain")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar.similar_groups(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document after passages of earlier documents are cut out."""
    return repeats.remove_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and where the plain phrases stand."""
    found = licenses.find_licenses(_table(spark, data_dir, "documents"))
    phrases = F.filter("blocks", lambda b: b["template"].isin([t.text for t in licenses.PHRASES]))

    def labels(blocks: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")

    return found.select("doc.doc_id", "n_words", "blocks", phrases.alias("phrases")).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"), labels(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max("blocks.share"), F.lit(0.0)).alias("score"))

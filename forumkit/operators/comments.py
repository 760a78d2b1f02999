"""Comment row operators: typing, validity, de-duplication and the activity inputs."""

from pyspark.sql import DataFrame, functions as F

from forumkit.functions import dump_instant, utf16_length


def typed_comments(comments: DataFrame) -> DataFrame:
    """creation_date as TIMESTAMP_NTZ (null when invalid); other columns unchanged."""
    return comments.withColumn("creation_date", dump_instant("creation_date"))


def valid_comment_rows(comments: DataFrame) -> DataFrame:
    """Rows activity jobs may use: non-null user_id and a valid creation_date (typed)."""
    return (typed_comments(comments)
            .where(F.col("user_id").isNotNull() & F.col("creation_date").isNotNull()))


def dedup_comments(comments: DataFrame) -> DataFrame:
    """One row per comment id.  Rows sharing an id are copies of one another, so any one of
    them is the comment."""
    return comments.dropDuplicates(["id"])


def split_by_date_validity(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed rows, quarantined raw rows with unusable creation_date)."""
    instant = dump_instant("creation_date")
    clean = comments.where(instant.isNotNull()).withColumn("creation_date", instant)
    quarantine = (comments.where(instant.isNull())
                  .withColumn("reason", F.lit("invalid creation_date")))
    return clean, quarantine


def length_rows(comments: DataFrame) -> DataFrame:
    """``hour, length`` for rows with non-null text and a valid creation_date."""
    instant = dump_instant("creation_date")
    return (comments.where(F.col("text").isNotNull() & instant.isNotNull())
            .select(F.hour(instant).alias("hour"), utf16_length("text").alias("length")))


def anonymized_comments(comments: DataFrame, secret: str) -> DataFrame:
    """One row per comment without ids and names: ``post_id, score, text, comment_date, author``.

    ``author`` is a keyed hash of the user id, which nobody can work out without ``secret``. Rows
    stand in the order of another keyed hash, which tells neither id nor time.
    """
    def keyed(use: str, column: str):
        inner = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(use), F.col(column).cast("string")), 256)
        return F.when(F.col(column).isNotNull(), F.sha2(F.concat(F.lit(secret), inner), 256))

    return (dedup_comments(comments)
            .select("post_id", "score", "text", dump_instant("creation_date").cast("date").alias("comment_date"),
                    keyed("author", "user_id").alias("author"), keyed("order", "id").alias("_place"))
            .repartition("_place").sortWithinPartitions("_place").drop("_place"))

"""Display names that differ by a single typing error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def _without(name: str, place: Column) -> Column:
    """The name without the character at ``place``, from 1; the whole name for 0."""
    return F.when(place == 0, F.col(name)).otherwise(
        F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name))))


def _swapped(name: str, place: Column) -> Column:
    """The name with the characters at ``place`` and after it exchanged."""
    return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.lit(1)),
                    F.substring(name, place, F.lit(1)), F.substring(name, place + 2, F.length(name)))


def similar_names(users: DataFrame) -> DataFrame:
    """``name_1, name_2, users_1, users_2``: pairs of names of which one becomes the other by one character
    added, left out or replaced, or two neighbours exchanged, with the number of users of each.

    Two such names have a text in common that is one character shorter than one of them. They meet under it,
    so only names that are close are compared. At most a few names per letter of the alphabet share one.
    """
    names = (users.where(F.col("display_name").isNotNull() & (F.col("display_name") != ""))
             .groupBy(F.col("display_name").alias("name")).agg(F.count_distinct("id").alias("users")))
    shorter = F.transform(F.sequence(F.lit(0), F.length("name")), lambda i: _without("name", i))
    keyed = names.select("name", F.explode(F.array_distinct(shorter)).alias("key"))
    first, second = keyed.withColumnRenamed("name", "name_1"), keyed.withColumnRenamed("name", "name_2")
    met = first.join(second, "key").where(F.col("name_1") < F.col("name_2"))
    exchanged = (F.length("name_1") == F.length("name_2")) & (F.length("name_1") > 1) & F.exists(
        F.sequence(F.lit(1), F.greatest(F.length("name_1") - 1, F.lit(1))), lambda i: _swapped("name_1", i) == F.col("name_2"))
    pairs = met.where((F.levenshtein("name_1", "name_2", 1) == 1) | exchanged).select("name_1", "name_2").distinct()
    for side in ("1", "2"):
        pairs = pairs.join(names.select(F.col("name").alias(f"name_{side}"), F.col("users").alias(f"users_{side}")), f"name_{side}")
    return pairs.select("name_1", "name_2", "users_1", "users_2")

"""References between the export's tables that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F


def dangling_rows(references: dict[str, tuple[DataFrame, str, DataFrame]]) -> DataFrame:
    """Rows whose value no target has: ``reference, value, row``, the row as JSON.

    ``references`` maps a name to the referring table, its column and a table of target ids. The ids are looked
    up by hash, so the referring rows, texts and all, aren't sorted.
    """
    def dangling(name: str, table: DataFrame, column: str, targets: DataFrame) -> DataFrame:
        ids = targets.select(F.col("id").alias("_target")).where(F.col("_target").isNotNull()).distinct()
        return (table.where(F.col(column).isNotNull()).join(ids.hint("shuffle_hash"), F.col(column) == F.col("_target"), "left_anti")
                .select(F.lit(name).alias("reference"), F.col(column).alias("value"),
                        F.to_json(F.struct(*table.columns)).alias("row")))

    return reduce(DataFrame.unionByName, [dangling(n, *r) for n, r in references.items()])


def reference_report(references: dict[str, tuple[DataFrame, str, DataFrame]], dangling: DataFrame) -> DataFrame:
    """One row per reference: all rows, null ones, dangling ones and their distinct values."""
    counts = reduce(DataFrame.unionByName, [
        table.agg(F.lit(name).alias("reference"), F.count(F.lit(1)).alias("row_count"),
                  F.count_if(F.col(column).isNull()).alias("null_count"))
        for name, (table, column, _) in references.items()])
    faults = (dangling.groupBy("reference", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("reference").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("ids")))
    return counts.join(faults, "reference", "left").select(
        "reference", "row_count", "null_count", F.coalesce("rows", F.lit(0)).alias("dangling_rows"),
        F.coalesce("ids", F.lit(0)).alias("dangling_ids"))

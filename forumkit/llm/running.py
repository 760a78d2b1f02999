"""Running totals over orders too long for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, by: list[str], bucket: Column, order: list[Column],
                  value: Column, out: str) -> DataFrame:
    """Add ``out``: the running total of ``value``, the row itself included, within each ``by``.

    Rows are ordered by ``bucket`` (a number that must follow the wanted order), then by
    ``order``. Each task sums one bucket; a small table of bucket totals supplies what lies
    before it, so a ``by`` value that holds most rows is still spread over its buckets. The
    ``by`` columns must not be null.
    """
    keys = [*by, "_bucket"]
    rows = df.withColumn("_bucket", bucket).withColumn("_value", value)
    before = (rows.groupBy(*keys).agg(F.sum("_value").alias("_total"))
              .withColumn("_before", F.coalesce(F.sum("_total").over(
                  Window.partitionBy(*by).orderBy("_bucket")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .drop("_total"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_inside", F.sum("_value").over(inside)).join(before, keys)
            .withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_bucket", "_value", "_inside", "_before"))

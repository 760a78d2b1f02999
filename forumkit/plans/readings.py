"""Jobs over the temperature reading lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from forumkit.operators import ordering as order_ops
from forumkit.plans._common import reading_lines
from forumkit.session import run_dir
from forumkit.sources.readings import parse_reading_lines, valid_reading

_log = logging.getLogger(__name__)

_VALID = """
SELECT line_no, split_part(line, ',', 1) AS year, split_part(line, ',', 2) AS month,
       split_part(line, ',', 3) AS day, try_cast(split_part(line, ',', 4) AS INTEGER) AS temperature
FROM reading_lines
WHERE len(string_split(line, ',')) = 4 AND regexp_full_match(split_part(line, ',', 4), '[+-]?[0-9]+')
  AND try_cast(split_part(line, ',', 4) AS INTEGER) IS NOT NULL
"""

SCAN_READING_LINES_SQL = _VALID

MONTHLY_TEMPERATURE_ORDER_SQL = f"""
SELECT year || month AS year_month, list_sort(list(temperature)) AS temperatures
FROM ({_VALID}) GROUP BY 1
"""

MONTHLY_TEMPERATURE_RANGE_SQL = f"""
SELECT year || month AS year_month, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, count(*) AS n FROM ({_VALID}) GROUP BY 1
"""


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reading_lines(reading_lines(spark, data_dir))


def scan_reading_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Valid readings written to ``<out>/readings``; the numbers of lines read and skipped,
    counted during the same pass, go to ``<out>/report`` and the log."""
    out = out or run_dir(spark, "readings")
    counts = scan_reading_lines_with_report(spark, data_dir, f"{out}/readings")
    spark.createDataFrame([(counts["lines"], counts["skipped"])], "lines bigint, skipped bigint") \
        .write.mode("overwrite").parquet(f"{out}/report")
    _log.info("reading lines: %d read, %d skipped", counts["lines"], counts["skipped"])
    return spark.read.parquet(f"{out}/readings")


def scan_reading_lines_with_report(spark: SparkSession, data_dir: str, out: str) -> dict:
    """Write the valid readings to ``out`` and return how many lines were read and skipped,
    counted as metrics of the same pass."""
    lines = reading_lines(spark, data_dir)
    counts = Observation("reading_lines")
    observed = lines.observe(counts, F.count(F.lit(1)).alias("lines"),
                             F.count_if(~valid_reading()).alias("skipped"))
    parse_reading_lines(observed).write.mode("overwrite").parquet(out)
    return {k: int(v) for k, v in counts.get.items()}


def monthly_temperature_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.monthly_temperature_order(readings(spark, data_dir))


def monthly_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_ops.monthly_temperature_range(readings(spark, data_dir))


MONTHLY_TEMPERATURE_SORTED_ROWS_SQL = f"""
SELECT year || month AS year_month, temperature, day FROM ({_VALID}) ORDER BY 1, 2, 3
"""


def monthly_temperature_sorted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid reading as ``year_month, temperature, day``, ordered by month, then
    temperature, then day: the grouped order as rows, for months too large for one array."""
    return order_ops.monthly_temperature_rows(readings(spark, data_dir))

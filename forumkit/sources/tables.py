"""Export tables stored as Parquet, read with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from forumkit import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read export table ``name`` from ``data_dir`` with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))

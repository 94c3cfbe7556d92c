"""Named tables in a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table.  The scan is lazy: filters and projections applied later are
    pushed into the Parquet reader, so a job reads only the columns it uses."""
    return spark.read.parquet(table_path(data_dir, name))

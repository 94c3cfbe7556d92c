"""Roll-up jobs over the samples table and the automatic roll-ups over uploaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import timeseries as ts
from tablescope.sources.tables import read_table


def rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sum, mean, min, max and count of samples.value."""
    return ts.rollup(read_table(spark, data_dir, "samples"), "timestamp", "value", "daily")


def rollup_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics by ISO week number; the same week of different years merges."""
    return ts.rollup(read_table(spark, data_dir, "samples"), "timestamp", "value", "weekly")


def rollup_weekly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly statistics with weeks named by their Monday, so years stay apart."""
    return ts.rollup(read_table(spark, data_dir, "samples"), "timestamp", "value", "weekly_by_year")


def rollup_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics, months named by their first day."""
    return ts.rollup(read_table(spark, data_dir, "samples"), "timestamp", "value", "monthly")


def daily_rollup_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of every uploaded file at once, keyed by (file_id, date)."""
    return ts.rollup(read_table(spark, data_dir, "samples"), "timestamp", "value", "daily",
                     keys=["file_id"])


def rollup_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-up of an uploaded table by its first time-like column (bank_calls: day)."""
    return ts.rollup_auto(read_table(spark, data_dir, "bank_calls"))


def busiest_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest values of the first time-like column of bank_calls."""
    return ts.busiest_periods(read_table(spark, data_dir, "bank_calls"))


def rollup_first_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts for the ten largest values of the first column of job_updates."""
    return ts.rollup_first_column(read_table(spark, data_dir, "job_updates"))


_STATS = ("sum(value) AS sum, avg(value) AS avg, min(value) AS min, max(value) AS max, "
          "count(value) AS count")

DAILY_ROLLUP_SQL = f"SELECT CAST(\"timestamp\" AS DATE) AS date, {_STATS} FROM samples GROUP BY 1"

WEEKLY_ROLLUP_SQL = (f"SELECT CAST(weekofyear(\"timestamp\") AS INTEGER) AS week, {_STATS} "
                     "FROM samples GROUP BY 1")

WEEKLY_BY_YEAR_ROLLUP_SQL = (f"SELECT CAST(date_trunc('week', \"timestamp\") AS DATE) AS week_start, "
                             f"{_STATS} FROM samples GROUP BY 1")

MONTHLY_ROLLUP_SQL = (f"SELECT CAST(date_trunc('month', \"timestamp\") AS DATE) AS month, {_STATS} "
                      "FROM samples GROUP BY 1")

DAILY_ROLLUP_PER_FILE_SQL = (f"SELECT file_id, CAST(\"timestamp\" AS DATE) AS date, {_STATS} "
                             "FROM samples GROUP BY 1, 2")

AUTO_ROLLUP_SQL = """
SELECT day, count(*) AS record_count, avg(age) AS avg_age, min(age) AS min_age, max(age) AS max_age
FROM bank_calls GROUP BY day ORDER BY day ASC NULLS FIRST LIMIT 10
"""

BUSIEST_PERIODS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_count DESC, day ASC NULLS FIRST) AS INTEGER) AS rank,
       day, record_count
FROM (SELECT day, count(*) AS record_count FROM bank_calls GROUP BY day)
ORDER BY record_count DESC, day ASC NULLS FIRST LIMIT 10
"""

FIRST_COLUMN_ROLLUP_SQL = """
SELECT job_id, count(*) AS count FROM job_updates GROUP BY job_id
ORDER BY job_id DESC NULLS LAST LIMIT 10
"""

"""Profiling jobs over the uploaded bank-marketing table and the samples table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import profile as prof
from tablescope.operators import features as feat
from tablescope.sources.tables import read_table

SERVICE_TABLES = ("samples", "bank_calls", "uploads", "file_blobs", "jobs", "job_updates", "run_results")


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every bank_calls column and how many columns share it (schema only)."""
    return prof.column_roles(spark, read_table(spark, data_dir, "bank_calls"))


def time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-like columns of every service table, the first of each marked."""
    tables = {name: read_table(spark, data_dir, name) for name in SERVICE_TABLES}
    return feat.time_columns(spark, tables)


def basic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, names and types of bank_calls."""
    return prof.basic_stats(read_table(spark, data_dir, "bank_calls"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, max, mean and sample stddev of every numeric bank_calls column."""
    return prof.numeric_summary(read_table(spark, data_dir, "bank_calls"))


def numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric samples column."""
    return prof.numeric_quartiles(read_table(spark, data_dir, "samples"))


def numeric_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of every numeric samples column, without interpolation."""
    return prof.exact_quantiles(read_table(spark, data_dir, "samples"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per bank_calls column, NULL counted as a value."""
    return prof.distinct_counts(read_table(spark, data_dir, "bank_calls"))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent values of each low-cardinality bank_calls column."""
    return prof.top_values(read_table(spark, data_dir, "bank_calls"))


def categorical_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, NULL and non-NULL counts and NULL percentage per bank_calls column."""
    return prof.categorical_stats(read_table(spark, data_dir, "bank_calls"))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL cells and their percentage per samples column."""
    return prof.missing_by_column(read_table(spark, data_dir, "samples"))


def missing_by_column_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per samples column, NaN counted as missing in floating columns."""
    return prof.missing_by_column(read_table(spark, data_dir, "samples"), nan_is_missing=True)


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of every pair of numeric columns of bank_calls."""
    return prof.column_correlations(read_table(spark, data_dir, "bank_calls"))


def missing_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total cells, NULL cells and the overall missing percentage of samples."""
    return prof.missing_overall(read_table(spark, data_dir, "samples"))


def size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of samples and their size at eight bytes per cell."""
    return prof.size_estimate(read_table(spark, data_dir, "samples"))


# Column lists of the two profiled tables, in schema order.
BANK_CALLS_COLUMNS = ("age", "job", "marital", "education", "default", "balance", "housing", "loan",
                      "contact", "day", "month", "duration", "campaign", "pdays", "previous",
                      "poutcome", "y")
BANK_CALLS_NUMERIC = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")
SAMPLES_COLUMNS = ("sample_id", "file_id", "timestamp", "value", "label", "feature1", "feature2",
                   "transactions", "ingested_at")
SAMPLES_NUMERIC = ("sample_id", "value", "label", "feature1", "feature2")
SAMPLES_FLOATING = ("value", "label", "feature1", "feature2")

BASIC_STATS_SQL = (
    "SELECT count(*) AS rows, 17 AS columns, "
    "[" + ", ".join(f"'{c}'" for c in BANK_CALLS_COLUMNS) + "] AS column_names, "
    "[" + ", ".join("'int'" if c in BANK_CALLS_NUMERIC else "'string'" for c in BANK_CALLS_COLUMNS)
    + "] AS data_types FROM bank_calls")

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(\"{c}\") AS count, CAST(min(\"{c}\") AS DOUBLE) AS min, "
    f"CAST(max(\"{c}\") AS DOUBLE) AS max, avg(\"{c}\") AS mean, stddev_samp(\"{c}\") AS stddev "
    "FROM bank_calls" for c in BANK_CALLS_NUMERIC)

EXACT_QUARTILES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       max(CASE WHEN rn = ceil(0.25 * n) THEN v END) AS q1,
       max(CASE WHEN rn = ceil(0.5 * n) THEN v END) AS median,
       max(CASE WHEN rn = ceil(0.75 * n) THEN v END) AS q3
FROM (SELECT CAST("{c}" AS DOUBLE) AS v, row_number() OVER (ORDER BY CAST("{c}" AS DOUBLE)) AS rn,
             count(*) OVER () AS n FROM samples WHERE "{c}" IS NOT NULL)""" for c in SAMPLES_NUMERIC)

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) "
    "AS unique_values FROM bank_calls" for c in BANK_CALLS_COLUMNS)

CATEGORICAL_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count(DISTINCT "{c}") + max(CASE WHEN "{c}" IS NULL THEN 1 ELSE 0 END) AS unique_values,
       count(*) - count("{c}") AS null_count, count("{c}") AS non_null_count,
       coalesce(round(100.0 * (count(*) - count("{c}")) / nullif(count(*), 0), 2), 0) AS null_percentage
FROM bank_calls""" for c in BANK_CALLS_COLUMNS)

TOP_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, "{c}" ASC NULLS FIRST) AS INTEGER) AS rank,
         CAST("{c}" AS VARCHAR) AS value, count(*) AS count
  FROM bank_calls GROUP BY "{c}"
  QUALIFY count(*) OVER () <= 20)
WHERE rank <= 5""" for c in BANK_CALLS_COLUMNS)

MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) - count("{c}") AS missing_count,
       coalesce(round(100.0 * (count(*) - count("{c}")) / nullif(count(*), 0), 2), 0) AS missing_percentage
FROM samples""" for c in SAMPLES_COLUMNS)

MISSING_BY_COLUMN_NAN_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count_if({f'"{c}" IS NULL OR isnan("{c}")' if c in SAMPLES_FLOATING else f'"{c}" IS NULL'}) AS missing_count,
       coalesce(round(100.0 * count_if({f'"{c}" IS NULL OR isnan("{c}")' if c in SAMPLES_FLOATING else f'"{c}" IS NULL'}) / nullif(count(*), 0), 2), 0) AS missing_percentage
FROM samples""" for c in SAMPLES_COLUMNS)

COLUMN_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pairs,
       CASE WHEN min("{a}") < max("{a}") AND min("{b}") < max("{b}") THEN corr("{a}", "{b}") END AS correlation
FROM bank_calls WHERE "{a}" IS NOT NULL AND "{b}" IS NOT NULL"""
    for a, b in combinations(("age", "balance", "day", "duration", "campaign", "pdays", "previous"), 2))

MISSING_OVERALL_SQL = (
    "SELECT count(*) * 9 AS total_cells, "
    + " + ".join(f"count_if(\"{c}\" IS NULL)" for c in SAMPLES_COLUMNS) + " AS missing_cells, "
    "coalesce(round(100.0 * (" + " + ".join(f"count_if(\"{c}\" IS NULL)" for c in SAMPLES_COLUMNS)
    + ") / nullif(count(*) * 9, 0), 2), 0) AS overall_missing_percentage FROM samples")

SIZE_ESTIMATE_SQL = "SELECT count(*) * 9 AS cells, round(count(*) * 9 * 8 / 1048576.0, 2) AS size_mb FROM samples"

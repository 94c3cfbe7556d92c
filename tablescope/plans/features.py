"""Feature-preparation jobs over the samples table and uploaded tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, Observation, SparkSession

from tablescope.operators import features as feat
from tablescope.sources.tables import read_table


FEATURES = ["feature1", "feature2"]


def filter_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose value is NULL or NaN, all columns unchanged."""
    return feat.filter_missing(read_table(spark, data_dir, "samples"), "value")


def pad_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """run_results with stand-in columns added where it lacks two numeric or two string columns."""
    return feat.pad_columns(read_table(spark, data_dir, "run_results"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten samples by sample_id, then ingested_at."""
    return feat.preview(read_table(spark, data_dir, "samples"), ["sample_id", "ingested_at"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed 80/20 split of distinct sample ids, seed 42."""
    return feat.split_table(read_table(spark, data_dir, "samples"), "sample_id", 80, 42)


def assemble_features(spark: SparkSession, data_dir: str, observation: Observation | str = "assemble_features") -> DataFrame:
    """Feature vectors of complete samples; an ``observation`` learns how many incomplete rows were dropped."""
    samples = read_table(spark, data_dir, "samples")
    return feat.assemble_features(samples, FEATURES, "label", keep=["sample_id"], observation=observation)


def complete_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose label and features are all present and not NaN."""
    samples = read_table(spark, data_dir, "samples")
    return samples.where(feat.complete(samples, ["label", *FEATURES]))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete samples' features divided by their sample standard deviations."""
    return feat.scale_features(complete_samples(spark, data_dir), FEATURES, keep=["sample_id"])


def baskets_from_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of distinct items from samples.transactions."""
    return feat.baskets_from_string(read_table(spark, data_dir, "samples"), keep=["sample_id"])


def baskets_from_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets from the first two string columns of bank_calls (job, marital)."""
    return feat.baskets_from_columns(read_table(spark, data_dir, "bank_calls"))


_COMPLETE = ("label IS NOT NULL AND NOT isnan(label) AND feature1 IS NOT NULL AND NOT isnan(feature1) "
             "AND feature2 IS NOT NULL AND NOT isnan(feature2)")

FILTER_MISSING_SQL = "SELECT * FROM samples WHERE value IS NULL OR isnan(value)"

PAD_COLUMNS_SQL = ("SELECT *, CAST(1.0 AS DOUBLE) AS synthetic_feature_1, "
                   "CAST(2.0 AS DOUBLE) AS synthetic_feature_2 FROM run_results")

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sample_id, ingested_at) AS INTEGER) AS rank, *
FROM samples ORDER BY sample_id, ingested_at LIMIT 10
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT sample_id, bucket, CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT sample_id,
             CAST(CAST(('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER)
               AS bucket
      FROM samples)
"""

ASSEMBLE_FEATURES_SQL = f"SELECT sample_id, [feature1, feature2] AS features, label FROM samples WHERE {_COMPLETE}"

SCALE_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM samples WHERE {_COMPLETE}),
     s AS (SELECT stddev_samp(feature1) AS s1, stddev_samp(feature2) AS s2 FROM c)
SELECT sample_id, [CASE WHEN s1 = 0 THEN 0.0 ELSE feature1 / s1 END,
                   CASE WHEN s2 = 0 THEN 0.0 ELSE feature2 / s2 END] AS scaled_features
FROM c, s
"""

BASKETS_FROM_STRING_SQL = """
SELECT sample_id, items FROM (
  SELECT sample_id, list_filter(parts, lambda x, i: list_position(parts, x) = i) AS items
  FROM (SELECT sample_id, list_filter(string_split(transactions, ','), lambda x: x <> '') AS parts
        FROM samples WHERE transactions IS NOT NULL))
WHERE len(items) > 0
"""

BASKETS_FROM_COLUMNS_SQL = """
SELECT items FROM (
  SELECT CASE WHEN job IS NULL AND marital IS NULL THEN []
              WHEN job IS NULL THEN [marital]
              WHEN marital IS NULL OR marital = job THEN [job]
              ELSE [job, marital] END AS items
  FROM bank_calls)
WHERE len(items) > 0
"""

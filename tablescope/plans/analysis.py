"""Model and pattern-mining jobs over the samples table and uploaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns, string_columns
from tablescope.operators import clustering as clu
from tablescope.operators import features as feat
from tablescope.operators import patterns as pat
from tablescope.operators import recommendations
from tablescope.operators import regression as reg
from tablescope.sources.tables import read_table

FEATURES = ["feature1", "feature2"]
DIMS = ["p0", "p1"]


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of label on the features with a keyed 80/20 split; coefficients and test error."""
    return reg.linear_regression(read_table(spark, data_dir, "samples"), "label", FEATURES)


def linear_regression_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of label on the features for every uploaded file at once."""
    return reg.linear_regression_by_group(read_table(spark, data_dir, "samples"), "file_id")


def predict_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for the samples that lack one, from the least squares fit over all that have one."""
    found = reg.predict_missing(read_table(spark, data_dir, "samples"), "label", FEATURES)
    return found.select("sample_id", "file_id", *FEATURES, "prediction")


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every transaction basket, the items that strong association rules imply and it does not hold."""
    baskets = feat.baskets_from_string(read_table(spark, data_dir, "samples"), keep=["sample_id"])
    return recommendations.recommend(baskets).select("sample_id", "recommended")


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge fit of the first numeric column of bank_calls on its second."""
    bank = read_table(spark, data_dir, "bank_calls")
    label, feature = numeric_columns(bank.schema)[:2]
    return reg.ridge_regression(bank, label, feature)


def decision_tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regression tree of label on the features with a keyed 80/20 split; test error and size."""
    return reg.decision_tree_regression(read_table(spark, data_dir, "samples"), "label", FEATURES)


def scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete samples' features divided by their sample standard deviations, as p0, p1."""
    samples = read_table(spark, data_dir, "samples")
    rows = samples.where(feat.complete(samples, ["label"]) & feat.finite(FEATURES))
    points = feat.scale_features(rows, FEATURES).select(
        *[F.col("scaled_features")[i].alias(d) for i, d in enumerate(DIMS)])
    return clu.materialise_points(points, DIMS)


def kmeans_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of scaled sample features, seed 42, at most 20 MLlib iterations."""
    points = scaled_points(spark, data_dir)
    centers = clu.fit_centers(points, DIMS, k=3, seed=42, max_iter=20)
    return clu.cluster_table(points, DIMS, centers).select("cluster", "center", "size")


def unscaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two numeric columns of bank_calls where both are present."""
    bank = read_table(spark, data_dir, "bank_calls")
    a, b = numeric_columns(bank.schema)[:2]
    points = (bank.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                  .select(F.col(a).cast("double").alias("p0"), F.col(b).cast("double").alias("p1")))
    return clu.materialise_points(points, DIMS)


def kmeans_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three clusters of the first two numeric columns of bank_calls, unscaled, at most 10 iterations."""
    points = unscaled_points(spark, data_dir)
    centers = clu.fit_centers(points, DIMS, k=3, seed=42, max_iter=10)
    return clu.cluster_table(points, DIMS, centers)


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-Euclidean silhouette of the three-cluster grouping of scaled sample features."""
    points = scaled_points(spark, data_dir)
    centers = clu.fit_centers(points, DIMS, k=3, seed=42, max_iter=20)
    return clu.silhouette(points, DIMS, centers)


def sample_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of distinct items from samples.transactions."""
    return feat.baskets_from_string(read_table(spark, data_dir, "samples"))


def column_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets from the first two string columns of bank_calls."""
    bank = read_table(spark, data_dir, "bank_calls")
    return feat.baskets_from_columns(bank, string_columns(bank.schema)[:2])


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 30% of the sample transaction baskets."""
    return pat.frequent_itemsets(sample_baskets(spark, data_dir), 0.3)


def frequent_itemsets_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Itemsets in at least 20% of the baskets from bank_calls' first two string columns."""
    return pat.frequent_itemsets(column_baskets(spark, data_dir), 0.2)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-consequent association rules over sample transaction baskets (support 0.2, confidence 0.5)."""
    return pat.association_rules(sample_baskets(spark, data_dir), 0.2, 0.5)


def association_rules_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association rules over baskets of the first two string columns of bank_calls."""
    return pat.association_rules(column_baskets(spark, data_dir), 0.2, 0.5)


_COMPLETE = ("label IS NOT NULL AND NOT isnan(label) AND feature1 IS NOT NULL AND NOT isnan(feature1) "
             "AND feature2 IS NOT NULL AND NOT isnan(feature2)")
_BUCKET = "CAST(('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100"

LINEAR_REGRESSION_SQL = f"""
WITH c AS (SELECT *, {_BUCKET} AS bucket FROM samples WHERE {_COMPLETE}),
     t AS (SELECT covar_pop(feature1, feature1) AS a, covar_pop(feature1, feature2) AS b,
                  covar_pop(feature2, feature2) AS d, covar_pop(feature1, label) AS y1,
                  covar_pop(feature2, label) AS y2, avg(feature1) AS m1, avg(feature2) AS m2,
                  avg(label) AS my, count(*) AS n
           FROM c WHERE bucket < 80),
     k AS (SELECT (d * y1 - b * y2) / (a * d - b * b) AS c1, (a * y2 - b * y1) / (a * d - b * b) AS c2, * FROM t),
     p AS (SELECT label, my - c1 * m1 - c2 * m2 + c1 * feature1 + c2 * feature2 AS pred FROM c, k WHERE bucket >= 80)
SELECT [c1, c2] AS coefficients, my - c1 * m1 - c2 * m2 AS intercept,
       (SELECT sqrt(avg((label - pred) * (label - pred))) FROM p) AS rmse,
       (SELECT 1 - sum((label - pred) * (label - pred)) / (var_pop(label) * count(*)) FROM p) AS r2,
       n AS training_samples, (SELECT count(*) FROM p) AS test_samples
FROM k
"""

LINEAR_REGRESSION_PER_FILE_SQL = f"""
WITH t AS (SELECT file_id, covar_pop(feature1, feature1) AS a, covar_pop(feature1, feature2) AS b,
                  covar_pop(feature2, feature2) AS d, covar_pop(feature1, label) AS y1,
                  covar_pop(feature2, label) AS y2, avg(feature1) AS m1, avg(feature2) AS m2,
                  avg(label) AS my, var_pop(label) AS vy, count(*) AS n
           FROM samples WHERE {_COMPLETE} GROUP BY file_id),
     k AS (SELECT *, CASE WHEN n >= 3 AND a > 0 AND d > 0 AND a * d - b * b > 1e-12 * a * d
                          THEN (d * y1 - b * y2) / (a * d - b * b) END AS c1,
                     CASE WHEN n >= 3 AND a > 0 AND d > 0 AND a * d - b * b > 1e-12 * a * d
                          THEN (a * y2 - b * y1) / (a * d - b * b) END AS c2 FROM t)
SELECT file_id, n AS rows_used, my - c1 * m1 - c2 * m2 AS intercept, c1 AS coef_feature1, c2 AS coef_feature2,
       CASE WHEN vy > 0 THEN 1 - (vy - c1 * y1 - c2 * y2) / vy END AS r2
FROM k
"""

RIDGE_REGRESSION_SQL = """
WITH r AS (SELECT CAST(age AS DOUBLE) AS y, CAST(balance AS DOUBLE) AS x FROM bank_calls
           WHERE age IS NOT NULL AND balance IS NOT NULL),
     s AS (SELECT regr_slope(y, x) / (1 + 0.3 / stddev_pop(y)) AS slope, avg(y) AS my, avg(x) AS mx,
                  count(*) AS n FROM r),
     e AS (SELECT sum((y - (my - slope * mx + slope * x)) ^ 2) AS sse, sum((y - my) ^ 2) AS sst FROM r, s)
SELECT CASE WHEN n > 10 THEN slope END AS slope, CASE WHEN n > 10 THEN my - slope * mx END AS intercept,
       CASE WHEN n > 10 THEN 1 - sse / sst END AS r2, CASE WHEN n > 10 THEN sqrt(sse / n) END AS rmse,
       CASE WHEN n <= 10 THEN NULL WHEN 1 - sse / sst < 0.3 THEN 'weak' ELSE 'ok' END AS fit, n AS rows_used
FROM s, e
"""

_COLUMN_BASKETS = """
b AS (SELECT items FROM (
        SELECT CASE WHEN job IS NULL AND marital IS NULL THEN []
                    WHEN job IS NULL THEN [marital]
                    WHEN marital IS NULL OR marital = job THEN [job]
                    ELSE [job, marital] END AS items FROM bank_calls) WHERE len(items) > 0),
n AS (SELECT count(*) AS n FROM b),
f AS (SELECT [x] AS items, count(*) AS freq FROM (SELECT unnest(items) AS x FROM b) GROUP BY x
      UNION ALL
      SELECT list_sort(items) AS items, count(*) AS freq FROM b WHERE len(items) = 2 GROUP BY list_sort(items))
"""

FREQUENT_ITEMSETS_COLUMNS_SQL = f"""
WITH {_COLUMN_BASKETS}
SELECT items, freq, n AS num_transactions FROM f, n WHERE freq >= ceil(0.2 * n)
"""

ASSOCIATION_RULES_COLUMNS_SQL = f"""
WITH {_COLUMN_BASKETS},
pairs AS (SELECT items, freq FROM f WHERE len(items) = 2),
singles AS (SELECT items[1] AS x, freq FROM f WHERE len(items) = 1),
rules AS (SELECT p.items[1] AS a, p.items[2] AS c, p.freq AS fab FROM pairs p
          UNION ALL SELECT p.items[2] AS a, p.items[1] AS c, p.freq AS fab FROM pairs p)
SELECT [r.a] AS antecedent, [r.c] AS consequent, r.fab / sa.freq AS confidence,
       r.fab / sa.freq * n.n / sc.freq AS lift, r.fab / n.n AS support
FROM rules r JOIN singles sa ON sa.x = r.a JOIN singles sc ON sc.x = r.c, n
WHERE r.fab >= ceil(0.2 * n.n) AND r.fab / sa.freq >= 0.5
"""

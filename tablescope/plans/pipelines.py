"""End-to-end jobs: the statistics job, the analysis job and the automatic run.

Each analysis in a run is built as Spark plans, materialised with a reliable
``checkpoint`` (so its lineage is cut and an executor loss recomputes nothing
before it), timed, and turned into the long result form.  A failing analysis
becomes an ``error`` row and the others still run.
"""

from __future__ import annotations

import functools
import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import col, numeric_columns, string_columns, time_like_columns
from tablescope.operators import clustering as clu
from tablescope.operators import features as feat
from tablescope.operators import patterns as pat
from tablescope.operators import profile as prof
from tablescope.operators import regression as reg
from tablescope.operators import timeseries as ts
from tablescope.operators.longform import LONG_COLUMNS, single_rows, to_long
from tablescope.session import checkpoint_root, work_path
from tablescope.sources.readers import read_file
from tablescope.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

PROFILE_SCHEMA = ("position int, column_name string, data_type string, role string, rows bigint, "
                  "unique_values bigint, null_count bigint, non_null_count bigint, null_percentage double, "
                  "min double, max double, mean double, stddev double, q1 double, median double, q3 double")

ANALYSES = ("linear_regression", "decision_tree_regression", "kmeans_clustering",
            "time_series_aggregation", "fpgrowth_mining")

PROFILE_METRICS = ["rows", "unique_values", "null_count", "non_null_count", "null_percentage",
                   "min", "max", "mean", "stddev", "q1", "median", "q3"]


def profile_file(spark: SparkSession, path: str, output: str, format: str | None = None) -> DataFrame:
    """Read a data file with the reader its extension picks, profile every column and
    write the profile as JSON Lines to ``output``; returns the profile read back."""
    profile = prof.profile(read_file(spark, path, format))
    profile.write.mode("errorifexists").option("ignoreNullFields", "false").json(output)
    return spark.read.schema(PROFILE_SCHEMA).json(output)


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics job on the samples table, written to a fresh folder."""
    return profile_file(spark, table_path(data_dir, "samples"), work_path(spark, "profile"))


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _timed(spark: SparkSession, run_id: str, section: str, name: str, build) -> list[DataFrame]:
    start = time.perf_counter()
    try:
        result = _materialise(build())
    except Exception as exc:  # one failing analysis must not stop the run
        log.warning("analysis %s failed: %s", name, exc)
        message = str(exc).strip() or type(exc).__name__
        return [single_rows(spark, run_id, section, name, {}, error=message)]
    elapsed = time.perf_counter() - start
    return [result, single_rows(spark, run_id, section, name, {"execution_time": elapsed})]


def _run_all(tasks: list, parallel: bool) -> list[DataFrame]:
    """Run ``(spark, run_id, section, name, build)`` tasks, concurrently when ``parallel``.

    Independent analyses are separate Spark jobs; submitting them from several
    driver threads lets the scheduler run them side by side (each keeps its own
    error isolation and timing).  Results keep the task order.
    """
    if not tasks:
        return []
    if parallel and len(tasks) > 1:
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            done = list(pool.map(lambda t: _timed(*t), tasks))
    else:
        done = [_timed(*t) for t in tasks]
    return [df for part in done for df in part]


def requested_analyses(algorithms: str | None) -> list[str]:
    """Known analysis names from a comma-separated list, in order, once each; others are skipped."""
    out = []
    for raw in (algorithms or "").split(","):
        name = raw.strip().lower()
        if name in ANALYSES and name not in out:
            out.append(name)
    return out


def _linear(df, run_id, label, features, key):
    res = reg.linear_regression(df, label, features, key)
    section = "ml_results"
    main = to_long(res, run_id, section, "linear_regression",
                   ["intercept", "rmse", "r2", "training_samples", "test_samples"])
    names = F.array(*[F.lit(f) for f in features])
    coef = res.select(F.posexplode("coefficients").alias("i", "coefficient")).select(
        names[F.col("i")].alias("feature"), "coefficient")
    return main.unionByName(to_long(coef, run_id, section, "linear_regression", ["coefficient"], F.col("feature")))


def _tree(df, run_id, label, features, key):
    res = reg.decision_tree_regression(df, label, features, key)
    return to_long(res, run_id, "ml_results", "decision_tree_regression",
                   ["rmse", "r2", "max_depth", "num_nodes", "training_samples", "test_samples"])


def _clusters(points, run_id, name, k, max_iter, dims=("p0", "p1")):
    dims = list(dims)
    points = clu.materialise_points(points, dims)
    centers = clu.fit_centers(points, dims, k=k, seed=42, max_iter=max_iter)
    table = clu.cluster_table(points, dims, centers).withColumn("center_json", F.to_json("center"))
    per = to_long(table, run_id, "ml_results", name, ["size", "sum_sq"], F.col("cluster"), ["center_json"])
    totals = table.agg(F.count(F.lit(1)).alias("num_clusters"), F.sum("size").alias("num_samples"),
                       F.sum("sum_sq").alias("wcss"))
    sil = clu.silhouette(points, dims, centers)
    return (per.unionByName(to_long(totals, run_id, "ml_results", name, ["num_clusters", "num_samples", "wcss"]))
               .unionByName(to_long(sil, run_id, "ml_results", name, ["silhouette"])))


def _kmeans_scaled(df, run_id, label, features):
    rows = df.where(feat.complete(df, [label]) & feat.finite(features))
    points = feat.scale_features(rows, features).select(
        F.col("scaled_features")[0].alias("p0"), F.col("scaled_features")[1].alias("p1"))
    return _clusters(points, run_id, "kmeans_clustering", 3, 20)


def _rollup(df, run_id, timestamp_col, value_col):
    daily = ts.rollup(df, timestamp_col, value_col, "daily")
    rows = to_long(daily, run_id, "ml_results", "time_series_aggregation",
                   ["sum", "avg", "min", "max", "count"], F.col("date"))
    periods = daily.agg(F.count(F.lit(1)).alias("num_periods"))
    return rows.unionByName(to_long(periods, run_id, "ml_results", "time_series_aggregation", ["num_periods"]))


def _itemsets(baskets, run_id, name, support):
    sets = pat.frequent_itemsets(baskets, support)
    rows = to_long(sets, run_id, "ml_results", name, ["freq"], F.concat_ws(",", "items"))
    totals = sets.agg(F.count(F.lit(1)).alias("num_itemsets"),
                      F.max("num_transactions").alias("num_transactions"))
    return rows.unionByName(to_long(totals, run_id, "ml_results", name, ["num_itemsets", "num_transactions"]))


def run_analyses_on(df: DataFrame, algorithms: str, run_id: str | None = None, label_col: str = "label",
                    feature_cols: tuple = ("feature1", "feature2"), timestamp_col: str = "timestamp",
                    value_col: str = "value", transactions_col: str = "transactions",
                    key: str = "sample_id", parallel: bool = True) -> DataFrame:
    """Run the requested analyses, each isolated and timed, as one long-form result."""
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex
    features = list(feature_cols)
    builders = {
        "linear_regression": lambda: _linear(df, run_id, label_col, features, key),
        "decision_tree_regression": lambda: _tree(df, run_id, label_col, features, key),
        "kmeans_clustering": lambda: _kmeans_scaled(df, run_id, label_col, features),
        "time_series_aggregation": lambda: _rollup(df, run_id, timestamp_col, value_col),
        "fpgrowth_mining": lambda: _itemsets(feat.baskets_from_string(df, transactions_col), run_id,
                                             "fpgrowth_mining", 0.3),
    }
    checkpoint_root(spark)
    parts = [single_rows(spark, run_id, "ml_results", "run", {})]
    parts += _run_all([(spark, run_id, "ml_results", name, builders[name])
                       for name in requested_analyses(algorithms)], parallel)
    return functools.reduce(DataFrame.unionByName, parts).select(*LONG_COLUMNS)


JOB_TYPES = ("stats", "ml", "both")


def descriptive_sections(df: DataFrame, run_id: str) -> DataFrame:
    """The statistics job in long form: basic_stats, numerical_stats and missing_data rows."""
    section = "descriptive_stats"
    shape = prof.basic_stats(df).select("rows", "columns")
    parts = [to_long(shape, run_id, section, "basic_stats", ["rows", "columns"])]
    summary = prof.numeric_summary(df)
    parts.append(to_long(summary, run_id, section, "numerical_stats", ["count", "min", "max", "mean", "stddev"],
                         F.col("column_name")))
    quart = prof.numeric_quartiles(df)
    parts.append(to_long(quart, run_id, section, "numerical_stats", ["q1", "median", "q3"], F.col("column_name")))
    missing = prof.missing_by_column(df)
    parts.append(to_long(missing, run_id, section, "missing_data", ["missing_count", "missing_percentage"],
                         F.col("column_name")))
    overall = prof.missing_overall(df)
    parts.append(to_long(overall, run_id, section, "missing_data",
                         ["total_cells", "missing_cells", "overall_missing_percentage"]))
    return functools.reduce(DataFrame.unionByName, parts)


def run_job(df: DataFrame, job_type: str = "both", algorithms: str = ",".join(ANALYSES),
            run_id: str | None = None, **columns) -> DataFrame:
    """A service job: ``stats`` profiles, ``ml`` runs the requested analyses, ``both`` does both.

    Returns the long result form with a ``written_at`` time, ready for the results
    store and the run summary.
    """
    if job_type not in JOB_TYPES:
        raise ValueError(f"job type must be one of {JOB_TYPES}, not {job_type!r}")
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex
    parts = []
    if job_type in ("stats", "both"):
        parts += _timed(spark, run_id, "descriptive_stats", "descriptive_stats",
                        lambda: descriptive_sections(df, run_id))
    if job_type in ("ml", "both"):
        parts.append(run_analyses_on(df, algorithms, run_id, **columns))
    out = functools.reduce(DataFrame.unionByName, parts).select(*LONG_COLUMNS)
    return out.withColumn("written_at", F.current_timestamp().cast("timestamp_ntz"))


def run_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis job on the samples table with all five analyses requested."""
    samples = read_table(spark, data_dir, "samples")
    return run_analyses_on(samples, ",".join(ANALYSES), run_id="samples")


def auto_analyze_table(df: DataFrame, run_id: str | None = None, min_rows: int = 11,
                       parallel: bool = True) -> DataFrame:
    """With no configuration: profile, then cluster, regress, mine patterns and roll up
    on columns picked by role and position; ends with elapsed time and rows per second.

    Tables with fewer than ``min_rows`` rows skip the regression; rows with a missing or infinite value in one of
    its two columns take no part in clustering; tables with fewer than two numeric (or string) columns skip the analyses that
    need them rather than inventing constant columns.
    """
    spark = df.sparkSession
    run_id = run_id or uuid.uuid4().hex
    start = time.perf_counter()
    rows = df.count()
    nums, strs, times = numeric_columns(df.schema), string_columns(df.schema), time_like_columns(df.schema)
    parts, tasks = [], []

    def profile():
        p = prof.profile(df)
        return to_long(p, run_id, "descriptive_stats", "profile", PROFILE_METRICS, F.col("column_name"),
                       ["data_type", "role"])
    tasks.append((spark, run_id, "descriptive_stats", "profile", profile))

    def skipped(name, reason):
        return [single_rows(spark, run_id, "ml_results", name, {"skipped": 1.0}).withColumn(
            "text", F.when(F.col("metric") == "skipped", F.lit(reason)))]

    if len(nums) >= 2:
        a, b = nums[:2]
        points = df.where(feat.finite([a, b])).select(col(a).cast("double").alias("p0"), col(b).cast("double").alias("p1"))
        tasks.append((spark, run_id, "ml_results", "kmeans_clustering",
                      lambda: _clusters(points, run_id, "kmeans_clustering", 3, 10)))
        if rows >= min_rows:
            tasks.append((spark, run_id, "ml_results", "ridge_regression", lambda: to_long(
                reg.ridge_regression(df, a, b), run_id, "ml_results", "ridge_regression",
                ["slope", "intercept", "r2", "rmse", "rows_used"], texts=["fit"])))
        else:
            parts += skipped("ridge_regression", f"needs at least {min_rows} rows")
    else:
        parts += skipped("kmeans_clustering", "needs two numeric columns")
        parts += skipped("ridge_regression", "needs two numeric columns")

    if len(strs) >= 2 and rows:
        baskets = feat.baskets_from_columns(df, strs[:2])

        def patterns():
            sets, rules = pat.mine(baskets, 0.2, 0.5)
            sets_long = to_long(sets, run_id, "ml_results", "frequent_itemsets", ["freq"], F.concat_ws(",", "items"))
            totals = sets.agg(F.count(F.lit(1)).alias("num_itemsets"),
                              F.max("num_transactions").alias("num_transactions"))
            item = F.concat(F.concat_ws(",", "antecedent"), F.lit(" -> "), F.concat_ws(",", "consequent"))
            return (sets_long
                    .unionByName(to_long(totals, run_id, "ml_results", "frequent_itemsets",
                                         ["num_itemsets", "num_transactions"]))
                    .unionByName(to_long(rules, run_id, "ml_results", "association_rules",
                                         ["confidence", "lift", "support"], item)))
        tasks.append((spark, run_id, "ml_results", "frequent_itemsets", patterns))
    else:
        parts += skipped("frequent_itemsets", "needs two string columns and a row")

    if times and nums:
        tasks.append((spark, run_id, "ml_results", "time_rollup", lambda: to_long(
            ts.rollup_auto(df), run_id, "ml_results", "time_rollup",
            ["record_count", f"avg_{nums[0]}", f"min_{nums[0]}", f"max_{nums[0]}"], F.col(f"`{times[0]}`"))))
    elif times:
        tasks.append((spark, run_id, "ml_results", "busiest_periods", lambda: to_long(
            ts.busiest_periods(df), run_id, "ml_results", "busiest_periods", ["record_count"],
            F.col(f"`{times[0]}`"))))
    else:
        first = df.columns[0]
        tasks.append((spark, run_id, "ml_results", "first_column_counts", lambda: to_long(
            ts.rollup_first_column(df), run_id, "ml_results", "first_column_counts", ["count"],
            F.col(f"`{first}`"))))

    checkpoint_root(spark)
    parts = _run_all(tasks, parallel) + parts
    elapsed = time.perf_counter() - start
    parts.append(single_rows(spark, run_id, "summary", "throughput",
                             {"rows": rows, "columns": len(df.columns), "elapsed_seconds": elapsed,
                              "rows_per_second": rows / elapsed if elapsed > 0 else None}))
    return functools.reduce(DataFrame.unionByName, parts).select(*LONG_COLUMNS)


def auto_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The automatic run on the uploaded bank-marketing table."""
    return auto_analyze_table(spark.read.parquet(table_path(data_dir, "bank_calls")), run_id="bank_calls")

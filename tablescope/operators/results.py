"""Stored run results in long form: current writes, run summaries and failure rates.

A run may be written several times; its current results are the rows of its
latest write.  That is found with one aggregate per run (tiny) joined back on
(run_id, written_at); adaptive execution broadcasts the aggregate when its
measured size allows and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import strip_space
from tablescope.operators.jobs import KNOWN_ANALYSES

RESULT_COLUMNS = ("run_id", "section", "analysis", "item", "metric", "value", "text", "error", "written_at")


def current_results(results: DataFrame) -> DataFrame:
    """Rows of each run's latest write, all columns unchanged, repeats kept."""
    latest = results.groupBy("run_id").agg(F.max("written_at").alias("written_at"))
    return results.join(latest, ["run_id", "written_at"], "left_semi").select(*results.columns)


def results_summary(results: DataFrame) -> DataFrame:
    """One row per run from its current results: shape, analyses run and failed, time."""
    cur = current_results(results)
    basic = (F.col("section") == "descriptive_stats") & (F.col("analysis") == "basic_stats")
    ml = F.col("section") == "ml_results"
    return cur.groupBy("run_id").agg(
        F.max(F.when(basic & (F.col("metric") == "rows"), F.col("value"))).alias("rows"),
        F.max(F.when(basic & (F.col("metric") == "columns"), F.col("value"))).alias("columns"),
        F.array_sort(F.collect_set(F.when(ml, F.col("analysis")))).alias("analyses_run"),
        F.count_distinct(F.when(ml & F.col("error").isNotNull(), F.col("analysis"))).alias("analyses_failed"),
        F.coalesce(F.sum(F.when(F.col("metric") == "execution_time", F.col("value"))), F.lit(0.0))
         .alias("processing_time"),
        F.max("written_at").alias("completion_time"))


def results_audit(jobs: DataFrame, updates: DataFrame, results: DataFrame) -> DataFrame:
    """Per job and analysis, requested or stored, what became of it.

    delivered and failed have stored results; unrequested ones nobody asked for; unknown names no analysis;
    lost ones belong to a job that finished without storing them, open ones to a job that has not finished.
    """
    def plain(name: str):
        return F.lower(strip_space(F.col(name)))

    stats = jobs.where(F.col("job_type").isin("stats", "both")).select("job_id", F.lit("descriptive_stats").alias("analysis"))
    named = (jobs.where(F.col("job_type").isin("ml", "both"))
                 .select("job_id", F.explode(F.split("ml_algorithms", ",", -1)).alias("name"))
                 .select("job_id", plain("name").alias("analysis")).where(F.col("analysis") != ""))
    requested = stats.union(named).distinct().withColumn("requested", F.lit(True))
    analysis = (F.when(F.col("section") == "descriptive_stats", "descriptive_stats")
                 .when(F.col("section") == "ml_results", plain("analysis")))
    stored = (current_results(results).select(F.col("run_id").alias("job_id"), analysis.alias("analysis"), "error")
              .where(F.col("analysis").isNotNull())
              .groupBy("job_id", "analysis").agg(F.max(F.col("error").isNotNull()).alias("failed")))
    finished = (updates.where(plain("status") == "terminated").select("job_id").distinct()
                       .withColumn("finished", F.lit(True)))
    outcome = (F.when(F.col("requested").isNull(), "unrequested")
                .when(F.col("failed"), "failed").when(~F.col("failed"), "delivered")
                .when(~F.col("analysis").isin("descriptive_stats", *KNOWN_ANALYSES), "unknown")
                .when(F.col("finished"), "lost").otherwise("open"))
    return (requested.join(stored, ["job_id", "analysis"], "full_outer").join(finished, "job_id", "left")
                     .select("job_id", "analysis", outcome.alias("outcome")))


def failed_analyses(results: DataFrame) -> DataFrame:
    """Per analysis: runs attempting it, runs where it failed, and the failure rate."""
    cur = current_results(results)
    per_run = cur.groupBy("analysis", "run_id").agg(
        F.max(F.col("error").isNotNull().cast("int")).alias("failed"))
    return per_run.groupBy("analysis").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("failed").cast("bigint").alias("failed_runs")
    ).withColumn("failure_rate", F.col("failed_runs") / F.col("runs"))


def analysis_runtime(results: DataFrame) -> DataFrame:
    """Per analysis, from current results: runs timed, and total, mean and longest run time."""
    timed = current_results(results).where((F.col("metric") == "execution_time") & F.col("value").isNotNull()
                                           & ~F.isnan("value"))
    return timed.groupBy("analysis").agg(
        F.count_distinct("run_id").alias("runs"), F.sum("value").alias("total_seconds"),
        F.avg("value").alias("mean_seconds"), F.max("value").alias("max_seconds"))


def metric_trend_weekly(results: DataFrame) -> DataFrame:
    """Per analysis, metric and week (Monday of written_at): runs, mean and spread of
    the current numeric results, NaN and NULL values left out."""
    cur = current_results(results).where(F.col("metric").isNotNull() & F.col("value").isNotNull()
                                         & ~F.isnan("value"))
    return cur.groupBy("analysis", "metric", F.trunc(F.to_date("written_at"), "week").alias("week_start")).agg(
        F.count_distinct("run_id").alias("runs"), F.count(F.lit(1)).alias("values"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))

import os


from tablescope.plans import analysis, pipelines


def test_run_analyses_isolates_failures(spark, sf):
    samples = spark.read.parquet(f"{sf}/samples.parquet")
    out = pipelines.run_analyses_on(samples, "Linear_Regression, bogus,kmeans_clustering,linear_regression",
                                    run_id="r", label_col="label", feature_cols=("feature1", "nope"))
    rows = out.collect()
    errors = {r.analysis for r in rows if r.error}
    assert errors == {"linear_regression", "kmeans_clustering"}


def test_run_analyses_reports_every_analysis(spark, sf):
    rows = pipelines.run_analyses(spark, sf).collect()
    names = {r.analysis for r in rows if r.metric == "execution_time"}
    assert names == set(pipelines.ANALYSES)
    assert not any(r.error for r in rows)
    km = {(r.item, r.metric): r.value for r in rows if r.analysis == "kmeans_clustering"}
    ref_km = {r.cluster: r.size for r in analysis.kmeans_clustering(spark, sf).collect()}
    assert {int(k[0]): v for k, v in km.items() if k[1] == "size"} == ref_km
    lin = {(r.item, r.metric): r.value for r in rows if r.analysis == "linear_regression"}
    ref = analysis.linear_regression(spark, sf).collect()[0]
    assert abs(lin[(None, "rmse")] - ref.rmse) < 1e-9 and abs(lin[("feature1", "coefficient")] - ref.coefficients[0]) < 1e-9


def test_auto_analyze_runs_and_skips_small_tables(spark, sf):
    rows = pipelines.auto_analyze(spark, sf).collect()
    done = {r.analysis for r in rows if r.metric == "execution_time"}
    assert {"profile", "kmeans_clustering", "ridge_regression", "frequent_itemsets", "time_rollup"} <= done
    small = spark.read.parquet(f"{sf}/bank_calls.parquet").limit(10)
    rows = pipelines.auto_analyze_table(small, run_id="s").collect()
    assert any(r.analysis == "ridge_regression" and r.metric == "skipped" for r in rows)
    assert any(r.analysis == "frequent_itemsets" and r.metric == "execution_time" for r in rows)
    assert any(r.metric == "rows_per_second" for r in rows)


def test_run_job_feeds_the_run_summary(spark, sf):
    from tablescope.operators import results
    samples = spark.read.parquet(f"{sf}/samples.parquet")
    out = pipelines.run_job(samples, "both", "time_series_aggregation,bogus", run_id="r1")
    summary = results.results_summary(out).collect()[0]
    assert summary.rows == samples.count() and summary.columns == 9
    assert list(summary.analyses_run) == ["time_series_aggregation"] and summary.analyses_failed == 0
    assert summary.processing_time > 0
    stats_only = pipelines.run_job(samples, "stats", run_id="r2")
    assert {r.section for r in stats_only.select("section").distinct().collect()} == {"descriptive_stats"}
    import pytest
    with pytest.raises(ValueError):
        pipelines.run_job(samples, "all")


def test_error_texts_are_kept_whole(spark):
    text = "first line\n" + "detail " * 300 + "end"

    def failing():
        raise ValueError(text)

    (found,) = pipelines._timed(spark, "run", "stats", "failing", failing)
    assert [r.error for r in found.collect()] == [text]


def test_missing_and_infinite_values_do_not_stop_clustering(spark):
    rows = [(float(i % 3 * 50 + i % 5), float(i), 1.0) for i in range(60)] + [(float("nan"), 1.0, 1.0), (1.0, float("inf"), 1.0), (None, 2.0, 1.0)]
    table = spark.createDataFrame(rows, "feature1 double, feature2 double, label double")
    for found, name in ((pipelines.auto_analyze_table(table), "kmeans_clustering"),
                        (pipelines.run_analyses_on(table, "kmeans_clustering"), "kmeans_clustering")):
        values = {r.metric: r.value for r in found.collect() if r.analysis == name and r.item is None}
        assert values["num_samples"] == 60 and values["num_clusters"] == 3

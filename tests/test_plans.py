"""Physical-plan checks: scans independent of width, pruned reads, Python only where needed."""

import re

import pytest
from tablescope.plans import features, profiling, service, timeseries


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan):
    return len(re.findall(r"FileScan parquet", plan))


@pytest.mark.parametrize("job,columns", [
    (timeseries.rollup_daily, {"timestamp", "value"}),
    (service.profile_per_file, {"file_id", "timestamp", "value"}),
    (service.late_samples, {"sample_id", "file_id", "timestamp", "ingested_at"}),
])
def test_scans_read_only_needed_columns(spark, sf, job, columns):
    plan = _plan(job(spark, sf))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read and all({f.split(":")[0] for f in r.split(",")} == columns for r in read)


def test_stored_file_listing_never_reads_contents(spark, sf):
    from tablescope.plans import files
    plan = _plan(files.file_manifest(spark, sf))
    assert "content" not in re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]


@pytest.mark.parametrize("job", [profiling.categorical_stats, profiling.top_values, timeseries.rollup_weekly,
                                 features.baskets_from_string, service.sample_quality_by_file,
                                 service.job_state_merge, service.results_summary])
def test_no_python_in_relational_jobs(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("job", [service.expired_uploads, service.sample_quality_by_file, service.results_summary,
                                 service.jobs_per_file, service.orphan_files, service.value_outliers_per_file,
                                 profiling.top_values, profiling.categorical_stats, features.scale_features])
def test_no_pairwise_joins(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan)

import datetime

import pytest
from pyspark.sql import functions as F

from tablescope.operators import jobs as jobops
from tablescope.operators import results as resops
from tablescope.operators import uploads as upl
from tablescope.plans import service as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.dedup_samples, plans.FIRST_ARRIVALS_SQL),
    (plans.late_samples, plans.LATE_SAMPLES_SQL),
    (plans.sample_quality_by_file, plans.SAMPLE_QUALITY_SQL),
    (plans.profile_per_file, plans.PROFILE_PER_FILE_SQL),
    (plans.upload_intake, plans.UPLOAD_INTAKE_SQL),
    (plans.orphan_files, plans.ORPHAN_FILES_SQL),
    (plans.expired_uploads, plans.EXPIRED_UPLOADS_SQL),
    (plans.upload_volume_daily, plans.UPLOAD_VOLUME_DAILY_SQL),
    (plans.jobs_per_file, plans.JOBS_PER_FILE_SQL),
    (plans.job_state_merge, plans.JOB_STATE_SQL),
    (plans.job_durations, plans.JOB_DURATIONS_SQL),
    (plans.job_status_daily, plans.JOB_STATUS_DAILY_SQL),
    (plans.algorithm_usage, plans.ALGORITHM_USAGE_SQL),
    (plans.results_table, plans.CURRENT_RESULTS_SQL),
    (plans.results_summary, plans.RESULTS_SUMMARY_SQL),
    (plans.failed_analyses, plans.FAILED_ANALYSES_SQL),
    (plans.job_results_audit, plans.RESULTS_AUDIT_SQL),
    (plans.export_results_json, plans.EXPORT_JSON_SQL),
    (plans.job_queue_latency, plans.JOB_QUEUE_LATENCY_SQL),
    (plans.analysis_runtime, plans.ANALYSIS_RUNTIME_SQL),
    (plans.metric_trend_weekly, plans.METRIC_TREND_WEEKLY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_service_jobs_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql))


def test_intake_rerun_leaves_tables_unchanged(spark, sf, scratch):
    uploads = spark.read.parquet(f"{sf}/uploads.parquet")
    blobs = spark.read.parquet(f"{sf}/file_blobs.parquet")
    decisions = upl.intake(uploads, blobs)
    m, q = f"{scratch}/m", f"{scratch}/q"
    upl.write_intake(decisions, m, q)
    first = (spark.read.parquet(m).count(), spark.read.parquet(q).count())
    upl.write_intake(decisions, m, q)
    assert (spark.read.parquet(m).count(), spark.read.parquet(q).count()) == first
    assert sum(first) == uploads.count()


def test_intake_accepts_an_upload_whose_file_comes_late(spark, sf, scratch):
    uploads = spark.read.parquet(f"{sf}/uploads.parquet")
    blobs = spark.read.parquet(f"{sf}/file_blobs.parquet")
    m, q = f"{scratch}/m", f"{scratch}/q"
    upl.write_intake(upl.intake(uploads, blobs.limit(0)), m, q)
    upl.write_intake(upl.intake(uploads, blobs), m, q)
    assert sorted(map(str, upl.read_intake(spark, m, q).collect())) == sorted(map(str, upl.intake(uploads, blobs).collect()))


def test_job_state_merge_is_idempotent_and_order_free(spark, sf, scratch):
    jobs = spark.read.parquet(f"{sf}/jobs.parquet")
    updates = spark.read.parquet(f"{sf}/job_updates.parquet")
    whole = jobops.current_job_state(jobs, updates)
    table = jobops.JobStateTable(spark, f"{scratch}/state")
    # Apply newest updates first, then the older half, then everything again.
    times = sorted(r.updated_at for r in updates.select("updated_at").collect())
    cut = times[len(times) // 2]
    table.merge(jobs, updates.where(F.col("updated_at") > cut))
    table.merge(jobs, updates.where(F.col("updated_at") <= cut))
    table.merge(jobs, updates)
    got = sorted(table.read(jobs).collect())
    assert got == sorted(whole.collect())
    # A replayed batch id is skipped.
    assert table.merge(jobs, updates, commit=1) == 2


def test_current_results_keep_repeats_of_latest_write(spark):
    t1, t2 = datetime.datetime(2024, 1, 1), datetime.datetime(2024, 1, 2)
    df = spark.createDataFrame([("r", "ml_results", "a", None, "m", 1.0, None, None, t1),
                                ("r", "ml_results", "a", None, "m", 2.0, None, None, t2),
                                ("r", "ml_results", "a", None, "m", 2.0, None, None, t2)],
                               "run_id string, section string, analysis string, item string, metric string, "
                               "value double, text string, error string, written_at timestamp")
    assert [r.value for r in resops.current_results(df).collect()] == [2.0, 2.0]


def test_job_state_retry_after_partial_merge(spark, sf, scratch):
    jobs = spark.read.parquet(f"{sf}/jobs.parquet")
    updates = spark.read.parquet(f"{sf}/job_updates.parquet")
    table = jobops.JobStateTable(spark, f"{scratch}/state")
    table.merge(jobs, updates.limit(40), commit=0)
    # A merge of commit 1 that wrote its applied log and stopped before its state.
    norm = jobops.normalized_updates(updates, jobs)
    norm.select("update_key").write.parquet(f"{scratch}/state/applied/commit=1/attempt=0")
    # It also left a part of its state, which does not count as a finished merge.
    jobops.state_from_updates(norm).limit(5).write.parquet(f"{scratch}/state/state/commit=1/attempt=0")
    assert table.latest_commit() == 0
    table.merge(jobs, updates, commit=1)
    assert sorted(table.read(jobs).collect()) == sorted(jobops.current_job_state(jobs, updates).collect())


def test_outliers_against_their_fences(spark, sf):
    import math
    got = {r.file_id: r for r in plans.value_outliers_per_file(spark, sf).collect()}
    rows = spark.read.parquet(f"{sf}/samples.parquet").select("file_id", "value").collect()
    per = {}
    for r in rows:
        if r.value is not None and not math.isnan(r.value):
            per.setdefault(r.file_id, []).append(r.value)
    assert set(got) == set(per)
    for f, vals in per.items():
        g = got[f]
        vals.sort()
        n = len(vals)
        assert g["values"] == n
        # Sketch quartiles are values of the file within the rank error.
        for q, p in ((g.q1, 0.25), (g.q3, 0.75)):
            rank = math.ceil(p * n)
            window = vals[max(0, rank - 2 - n // 10000):rank + 1 + n // 10000]
            assert q in window
        assert g.outliers == sum(1 for v in vals if v < g.low_fence or v > g.high_fence)


@pytest.mark.parametrize("job,sql", [
    (plans.late_samples, plans.LATE_SAMPLES_SQL),
    (plans.expired_uploads, plans.EXPIRED_UPLOADS_SQL),
    (plans.job_durations, plans.JOB_DURATIONS_SQL),
    (plans.job_queue_latency, plans.JOB_QUEUE_LATENCY_SQL),
    (plans.sample_quality_by_file, plans.SAMPLE_QUALITY_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_wall_clock_results_ignore_the_session_time_zone(spark, sf, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, sf), duck(sf, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_expired_uploads_at_a_given_moment(spark, sf):
    spark.conf.set(plans.AS_OF_SETTING, "2024-07-01 00:00:00")
    try:
        got = plans.expired_uploads(spark, sf).collect()
    finally:
        spark.conf.unset(plans.AS_OF_SETTING)
    cols, want = duck(sf, "SELECT file_id, path, upload_time, "
                          "(epoch_us(TIMESTAMP '2024-07-01') - epoch_us(upload_time)) / 86400e6 AS age_days "
                          "FROM uploads WHERE upload_time < TIMESTAMP '2024-07-01' - INTERVAL 7 DAY")
    assert sorted((r.file_id, round(r.age_days, 6)) for r in got) == sorted((w[0], round(w[3], 6)) for w in want)

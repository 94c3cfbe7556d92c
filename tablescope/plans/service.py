"""Jobs over the upload service's records: samples quality, uploads, jobs and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import interpolation
from tablescope.operators import jobs as jobops
from tablescope.operators import results as resops
from tablescope.operators import samples as smp
from tablescope.operators import uploads as upl
from tablescope.session import kept_path
from tablescope.sources import sinks
from tablescope.sources.tables import read_table
from tablescope.sources.versions import latest, write_version


def dedup_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of every sample, written to a table and read back."""
    first = smp.first_arrivals(read_table(spark, data_dir, "samples"))
    path = kept_path(spark, "dedup_samples")
    write_version(first, path)
    return latest(spark.read.parquet(path))


def late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples whose first arrival came more than a day after measurement."""
    return smp.late_samples(read_table(spark, data_dir, "samples"))


def sample_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file delivery quality of samples: repeats, gaps, bad values, late arrivals."""
    return smp.quality_by_file(read_table(spark, data_dir, "samples"), read_table(spark, data_dir, "uploads"))


def profile_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file profile of samples.value: counts, range, mean, spread and time span."""
    return smp.profile_per_file(read_table(spark, data_dir, "samples"))


def value_outliers_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file, values outside 1.5 interquartile ranges of that file's quartiles."""
    return smp.outliers_by_group(read_table(spark, data_dir, "samples"))


def upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake decisions, written to a manifest and a quarantine table and read back from them."""
    decisions = upl.intake(read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "file_blobs"))
    base = kept_path(spark, "upload_intake")
    manifest, quarantine = f"{base}/manifest", f"{base}/quarantine"
    upl.write_intake(decisions, manifest, quarantine)
    return upl.read_intake(spark, manifest, quarantine)


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload records without a stored file, and stored files without a record."""
    return upl.orphan_files(read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "file_blobs"))


AS_OF_SETTING = "tablescope.expired_uploads.as_of"


def expired_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads more than seven days old at a moment: the session setting
    ``tablescope.expired_uploads.as_of`` (a timestamp) if given, else the newest upload."""
    uploads = read_table(spark, data_dir, "uploads")
    given = spark.conf.get(AS_OF_SETTING, None)
    if given:
        return upl.expired_uploads(uploads, F.lit(given).cast("timestamp_ntz"))
    # The newest upload time comes back as text so no session time zone touches it.
    newest = uploads.agg(F.date_format(F.max("upload_time"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()[0][0]
    return upl.expired_uploads(uploads, F.lit(newest).cast("timestamp_ntz"))


def upload_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads, bytes and over-limit uploads per day and format."""
    return upl.upload_volume_daily(read_table(spark, data_dir, "uploads"))


def jobs_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per upload with first and last submission times."""
    return upl.jobs_per_file(read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "jobs"))


def job_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole status log into a fresh job-state table and read the state back."""
    jobs = read_table(spark, data_dir, "jobs")
    table = jobops.JobStateTable(spark, kept_path(spark, "job_state"))
    table.merge(jobs, read_table(spark, data_dir, "job_updates"))
    return table.read(jobs)


def job_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from submission to each job's first final status."""
    return jobops.job_durations(read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "job_updates"))


def job_status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs per submission day and current status."""
    return jobops.job_status_daily(read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "job_updates"))


def running_jobs_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most jobs running at once, and their running time, for every hour."""
    return jobops.running_hourly(read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "job_updates"))


def job_queue_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each job waited between submission and its first running status."""
    return jobops.queue_latency(read_table(spark, data_dir, "jobs"), read_table(spark, data_dir, "job_updates"))


def analysis_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run time per analysis over the current stored results."""
    return resops.analysis_runtime(read_table(spark, data_dir, "run_results"))


def metric_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean and spread of every analysis metric over the current stored results."""
    return resops.metric_trend_weekly(read_table(spark, data_dir, "run_results"))


def algorithm_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs requesting each analysis, names normalised, with unknown names flagged."""
    return jobops.algorithm_usage(read_table(spark, data_dir, "jobs"))


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run's current results partitioned by run and read all of them back."""
    store = sinks.ResultsStore(spark, kept_path(spark, "results"))
    store.write(resops.current_results(read_table(spark, data_dir, "run_results")))
    return store.read().select(*resops.RESULT_COLUMNS)


def results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per stored run from its current results."""
    return resops.results_summary(read_table(spark, data_dir, "run_results"))


def failed_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs attempting and failing each analysis, from each run's current results."""
    return resops.failed_analyses(read_table(spark, data_dir, "run_results"))


def job_results_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every analysis that a job requested has stored results."""
    return resops.results_audit(*[read_table(spark, data_dir, t) for t in ("jobs", "job_updates", "run_results")])


_EXPORT_SCHEMA = ("run_id string, section string, analysis string, item string, metric string, "
                  "value double, text string, error string, written_at string")


def export_results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current results as JSON Lines and read the files back."""
    path = kept_path(spark, "export_json")
    sinks.export_json(resops.current_results(read_table(spark, data_dir, "run_results")), path)
    return sinks.read_json_export(spark, path, _EXPORT_SCHEMA)


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current results as CSV with a header and read the files back as text."""
    path = kept_path(spark, "export_csv")
    sinks.export_csv(resops.current_results(read_table(spark, data_dir, "run_results")), path)
    return sinks.read_csv_export(spark, path, list(resops.RESULT_COLUMNS))


FIRST_ARRIVALS_SQL = """
SELECT sample_id, file_id, "timestamp", value, label, feature1, feature2, transactions, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY ingested_at, file_id NULLS FIRST,
        "timestamp" NULLS FIRST, value NULLS FIRST, label NULLS FIRST, feature1 NULLS FIRST,
        feature2 NULLS FIRST, transactions NULLS FIRST) AS rn FROM samples)
WHERE rn = 1
"""

LATE_SAMPLES_SQL = f"""
SELECT sample_id, file_id, "timestamp", ingested_at,
       (epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6 AS delay_seconds
FROM ({FIRST_ARRIVALS_SQL})
WHERE "timestamp" IS NOT NULL AND epoch_us(ingested_at) - epoch_us("timestamp") > 86400000000
"""

SAMPLE_QUALITY_SQL = """
WITH ps AS (
  SELECT file_id, sample_id, count(*) AS n, count_if("timestamp" IS NULL) AS null_ts,
         count_if(value IS NULL OR isnan(value)) AS bad,
         arg_min("timestamp", ingested_at) AS ts0, min(ingested_at) AS ing0
  FROM samples GROUP BY file_id, sample_id)
SELECT file_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS samples, CAST(sum(n) - count(*) AS BIGINT) AS repeated,
       CAST(sum(null_ts) AS BIGINT) AS null_timestamp, CAST(sum(bad) AS BIGINT) AS bad_value,
       count_if(ts0 IS NOT NULL AND epoch_us(ing0) - epoch_us(ts0) > 86400000000) AS late,
       file_id IN (SELECT file_id FROM uploads) AS known
FROM ps GROUP BY file_id
"""

PROFILE_PER_FILE_SQL = """
SELECT file_id, count(*) AS rows, count_if(value IS NULL) AS null_values, count_if(isnan(value)) AS nan_values,
       min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT *, CASE WHEN NOT isnan(value) THEN value END AS v FROM samples)
GROUP BY file_id
"""

_EXT = "CASE WHEN strpos(filename, '.') > 0 THEN lower(regexp_extract(filename, '\\.([^.]*)$', 1)) ELSE '' END"

UPLOAD_INTAKE_SQL = f"""
SELECT file_id, filename, ext AS extension, size, job_type,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (SELECT *, CASE WHEN ext NOT IN ('csv', 'json', 'txt', 'pdf') THEN 'extension'
                     WHEN size > 5368709120 THEN 'too_large'
                     WHEN job_type NOT IN ('stats', 'ml', 'both') THEN 'job_type'
                     WHEN path NOT IN (SELECT path FROM file_blobs) THEN 'missing_file' END AS reason
      FROM (SELECT *, {_EXT} AS ext FROM uploads))
"""

ORPHAN_FILES_SQL = """
SELECT path, 'missing_file' AS kind, file_id FROM uploads WHERE path NOT IN (SELECT path FROM file_blobs)
UNION ALL
SELECT path, 'no_record' AS kind, CAST(NULL AS VARCHAR) AS file_id FROM file_blobs
WHERE path NOT IN (SELECT path FROM uploads)
"""

EXPIRED_UPLOADS_SQL = """
WITH a AS (SELECT max(upload_time) AS as_of FROM uploads)
SELECT file_id, path, upload_time, (epoch_us(as_of) - epoch_us(upload_time)) / 86400e6 AS age_days
FROM uploads, a WHERE upload_time < as_of - INTERVAL 7 DAY
"""

UPLOAD_VOLUME_DAILY_SQL = """
SELECT CAST(upload_time AS DATE) AS date, format, count(*) AS uploads, CAST(sum(size) AS BIGINT) AS total_bytes,
       count_if(size > 5368709120) AS oversize
FROM uploads GROUP BY 1, 2
"""

JOBS_PER_FILE_SQL = """
SELECT u.file_id, u.filename, count(j.job_id) AS jobs, min(j.submitted_at) AS first_submitted,
       max(j.submitted_at) AS last_submitted
FROM uploads u LEFT JOIN jobs j ON u.file_id = j.file_id GROUP BY u.file_id, u.filename
"""

_RANK = ("CASE s WHEN 'submitted' THEN 0 WHEN 'pending' THEN 1 WHEN 'running' THEN 2 "
         "WHEN 'terminated' THEN 3 WHEN 'error' THEN 3 WHEN 'cancelled' THEN 3 END")
_STRIP = "regexp_replace(status, '^\\s+|\\s+$', '', 'g')"

_CURRENT_UPDATE = f"""
WITH u AS (SELECT DISTINCT job_id, status, progress, updated_at, message FROM job_updates
           WHERE job_id IN (SELECT job_id FROM jobs)),
     n AS (SELECT job_id, s, progress, updated_at, message, {_RANK} AS rnk
           FROM (SELECT *, lower({_STRIP}) AS s FROM u)),
     c AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, rnk DESC,
                                        progress DESC, (message IS NOT NULL) DESC, s DESC, message DESC) AS rn,
                  count(*) OVER (PARTITION BY job_id) AS k
           FROM n)
"""

JOB_STATE_SQL = _CURRENT_UPDATE + """
SELECT j.job_id, j.file_id, j.job_type, j.submitted_at, coalesce(c.s, 'submitted') AS status,
       coalesce(c.progress, 0) AS progress, coalesce(c.updated_at, j.submitted_at) AS last_update,
       c.message, coalesce(c.rnk, 0) = 3 AS terminal, coalesce(c.k, 0) AS num_updates
FROM jobs j LEFT JOIN c ON j.job_id = c.job_id AND c.rn = 1
"""

JOB_STATUS_DAILY_SQL = _CURRENT_UPDATE + """
SELECT CAST(j.submitted_at AS DATE) AS date, coalesce(c.s, 'submitted') AS status, count(*) AS jobs
FROM jobs j LEFT JOIN c ON j.job_id = c.job_id AND c.rn = 1 GROUP BY 1, 2
"""

JOB_DURATIONS_SQL = f"""
WITH f AS (SELECT job_id, lower({_STRIP}) AS s, updated_at FROM job_updates),
     r AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY updated_at,
                                        CASE s WHEN 'error' THEN 0 WHEN 'cancelled' THEN 1 ELSE 2 END) AS rn
           FROM f WHERE s IN ('terminated', 'error', 'cancelled'))
SELECT j.job_id, r.s AS status, j.submitted_at, r.updated_at AS finished_at,
       (epoch_us(r.updated_at) - epoch_us(j.submitted_at)) / 1e6 AS duration_seconds
FROM jobs j JOIN r ON j.job_id = r.job_id AND r.rn = 1
"""

ALGORITHM_USAGE_SQL = """
SELECT algorithm, count(DISTINCT job_id) AS jobs,
       algorithm IN ('linear_regression', 'decision_tree_regression', 'kmeans_clustering',
                     'time_series_aggregation', 'fpgrowth_mining') AS known
FROM (SELECT job_id, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS algorithm
      FROM (SELECT job_id, unnest(string_split(ml_algorithms, ',')) AS name FROM jobs
            WHERE ml_algorithms IS NOT NULL))
WHERE algorithm <> '' GROUP BY algorithm
"""

CURRENT_RESULTS_SQL = """
SELECT r.run_id, r.section, r.analysis, r.item, r.metric, r.value, r.text, r.error, r.written_at
FROM run_results r JOIN (SELECT run_id, max(written_at) AS w FROM run_results GROUP BY run_id) m
  ON r.run_id = m.run_id AND r.written_at = m.w
"""

RESULTS_SUMMARY_SQL = f"""
SELECT run_id,
  max(CASE WHEN section = 'descriptive_stats' AND analysis = 'basic_stats' AND metric = 'rows' THEN value END) AS rows,
  max(CASE WHEN section = 'descriptive_stats' AND analysis = 'basic_stats' AND metric = 'columns' THEN value END)
    AS columns,
  coalesce(list_sort(list_distinct(list(analysis) FILTER (WHERE section = 'ml_results'))), CAST([] AS VARCHAR[]))
    AS analyses_run,
  count(DISTINCT CASE WHEN section = 'ml_results' AND error IS NOT NULL THEN analysis END) AS analyses_failed,
  coalesce(sum(CASE WHEN metric = 'execution_time' THEN value END), 0.0) AS processing_time,
  max(written_at) AS completion_time
FROM ({CURRENT_RESULTS_SQL}) GROUP BY run_id
"""

RESULTS_AUDIT_SQL = f"""
WITH requested AS (
  SELECT job_id, 'descriptive_stats' AS analysis FROM jobs WHERE job_type IN ('stats', 'both')
  UNION
  SELECT job_id, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS analysis
  FROM (SELECT job_id, unnest(string_split(ml_algorithms, ',')) AS name FROM jobs WHERE job_type IN ('ml', 'both'))
  WHERE trim(name) <> ''),
stored AS (
  SELECT run_id AS job_id, count(error) > 0 AS failed,
         CASE section WHEN 'descriptive_stats' THEN section
                      ELSE lower(regexp_replace(analysis, '^\\s+|\\s+$', '', 'g')) END AS analysis
  FROM ({CURRENT_RESULTS_SQL}) WHERE section IN ('descriptive_stats', 'ml_results') GROUP BY 1, 3)
SELECT job_id, analysis,
       CASE WHEN r.job_id IS NULL THEN 'unrequested' WHEN failed THEN 'failed' WHEN NOT failed THEN 'delivered'
            WHEN analysis NOT IN ('descriptive_stats', 'linear_regression', 'decision_tree_regression',
                                  'kmeans_clustering', 'time_series_aggregation', 'fpgrowth_mining') THEN 'unknown'
            WHEN job_id IN (SELECT job_id FROM job_updates WHERE lower({_STRIP}) = 'terminated') THEN 'lost'
            ELSE 'open' END AS outcome
FROM requested r FULL JOIN stored s USING (job_id, analysis)
"""

FAILED_ANALYSES_SQL = f"""
SELECT analysis, count(DISTINCT run_id) AS runs,
       count(DISTINCT CASE WHEN error IS NOT NULL THEN run_id END) AS failed_runs,
       count(DISTINCT CASE WHEN error IS NOT NULL THEN run_id END) / count(DISTINCT run_id) AS failure_rate
FROM ({CURRENT_RESULTS_SQL}) GROUP BY analysis
"""

EXPORT_JSON_SQL = f"""
SELECT run_id, section, analysis, item, metric, value, text, error,
       strftime(written_at, '%Y-%m-%dT%H:%M:%S.%f') AS written_at
FROM ({CURRENT_RESULTS_SQL})
"""

JOB_QUEUE_LATENCY_SQL = f"""
SELECT j.job_id, j.submitted_at, r.started_at,
       (epoch_us(r.started_at) - epoch_us(j.submitted_at)) / 1e6 AS queue_seconds
FROM jobs j JOIN (SELECT job_id, min(updated_at) AS started_at FROM job_updates
                  WHERE lower({_STRIP}) = 'running' GROUP BY job_id) r ON j.job_id = r.job_id
"""

ANALYSIS_RUNTIME_SQL = f"""
SELECT analysis, count(DISTINCT run_id) AS runs, sum(value) AS total_seconds, avg(value) AS mean_seconds,
       max(value) AS max_seconds
FROM ({CURRENT_RESULTS_SQL})
WHERE metric = 'execution_time' AND value IS NOT NULL AND NOT isnan(value)
GROUP BY analysis
"""

METRIC_TREND_WEEKLY_SQL = f"""
SELECT analysis, metric, CAST(date_trunc('week', written_at) AS DATE) AS week_start,
       count(DISTINCT run_id) AS runs, count(*) AS "values", avg(value) AS mean, stddev_samp(value) AS stddev
FROM ({CURRENT_RESULTS_SQL})
WHERE metric IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY 1, 2, 3
"""


FILL_MISSING_SQL = """
WITH levels AS (
  SELECT file_id, "timestamp" AS t, avg(DISTINCT value) AS level FROM samples
  WHERE isfinite(value) AND "timestamp" IS NOT NULL GROUP BY ALL),
wanted AS (
  SELECT DISTINCT sample_id, file_id, "timestamp" FROM samples
  WHERE (value IS NULL OR isnan(value)) AND "timestamp" IS NOT NULL),
around AS (
  SELECT w.*, a.t AS t0, a.level AS v0, b.t AS t1, b.level AS v1 FROM wanted w
  ASOF LEFT JOIN levels a ON w.file_id = a.file_id AND w."timestamp" >= a.t
  ASOF LEFT JOIN levels b ON w.file_id = b.file_id AND w."timestamp" <= b.t)
SELECT sample_id, file_id, "timestamp",
       CASE WHEN t0 = t1 THEN v0
            ELSE coalesce(v0 + (v1 - v0) * (epoch_us("timestamp") - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)), v0, v1)
       END AS filled
FROM around
"""


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing readings of every uploaded file, interpolated in time between its nearest known ones."""
    return interpolation.fill_missing(read_table(spark, data_dir, "samples"))

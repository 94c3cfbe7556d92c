"""Streaming jobs run over a folder of tables: each reads its table as a file stream,
processes everything available, and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans.files import FILE_MANIFEST_SQL
from tablescope.plans.service import FIRST_ARRIVALS_SQL, JOB_STATE_SQL, SAMPLE_QUALITY_SQL
from tablescope.plans.timeseries import DAILY_ROLLUP_SQL
from tablescope.session import kept_path
from tablescope.sources.tables import read_table
from tablescope.streaming import jobs as sj


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table's file(s) as a stream: new files matching ``<name>*.parquet`` are picked up."""
    schema = read_table(spark, data_dir, name).schema
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of samples kept by a stream, each sample counted once."""
    base = kept_path(spark, "stream_daily_rollup")
    query = sj.start_daily_rollup(table_stream(spark, data_dir, "samples"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return sj.read_daily_rollup(spark, f"{base}/table")


def stream_job_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every job kept by a stream over the status log."""
    base = kept_path(spark, "stream_job_state")
    jobs = read_table(spark, data_dir, "jobs")
    query = sj.start_job_state(jobs, table_stream(spark, data_dir, "job_updates"), f"{base}/table",
                               f"{base}/checkpoint")
    query.awaitTermination()
    return sj.read_job_state(spark, jobs, f"{base}/table")


def stream_sample_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file delivery quality of samples, kept by a stream as samples arrive."""
    base = kept_path(spark, "stream_sample_quality")
    query = sj.start_sample_quality(table_stream(spark, data_dir, "samples"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return sj.read_sample_quality(spark, f"{base}/table", read_table(spark, data_dir, "uploads"))


def stream_upload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of stored files appended by a stream as files appear."""
    base = kept_path(spark, "stream_upload_manifest")
    query = sj.start_upload_manifest(table_stream(spark, data_dir, "file_blobs"), f"{base}/table",
                                     f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*sj.MANIFEST_COLUMNS)


# Daily statistics over each sample's first arrival.
STREAM_DAILY_ROLLUP_SQL = DAILY_ROLLUP_SQL.replace("FROM samples", f"FROM ({FIRST_ARRIVALS_SQL})")

STREAM_JOB_STATE_SQL = ("SELECT job_id, status, progress, last_update, message, terminal, num_updates "
                        f"FROM ({JOB_STATE_SQL})")

STREAM_UPLOAD_MANIFEST_SQL = FILE_MANIFEST_SQL

STREAM_SAMPLE_QUALITY_SQL = SAMPLE_QUALITY_SQL

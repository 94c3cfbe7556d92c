"""Upload bookkeeping: intake decisions, orphans, expiry and daily volume.

The stored-file table is only ever read for its ``path`` column here, so the
Parquet scan skips the file contents entirely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.keys import ADMITTED_EXTENSIONS, MAX_UPLOAD_BYTES, extension
from tablescope.operators.samples import seconds_between
from tablescope.sources.versions import latest, new_version, read_if_written

JOB_TYPES = ("stats", "ml", "both")


def intake(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Accept or reject every upload; the first failing check is the reason.

    Checks, in order: extension (csv, json, txt, pdf), size (at most 5 GiB), job
    type (exactly stats, ml or both), and a stored file at the upload's path.
    """
    paths = stored.select("path").distinct().withColumn("stored", F.lit(True))
    ext = extension(F.col("filename"))
    reason = (F.when(~ext.isin(*ADMITTED_EXTENSIONS), "extension")
               .when(F.col("size") > MAX_UPLOAD_BYTES, "too_large")
               .when(~F.col("job_type").isin(*JOB_TYPES), "job_type")
               .when(F.col("stored").isNull(), "missing_file"))
    return (uploads.join(paths, "path", "left")
                   .select("file_id", "filename", ext.alias("extension"), "size", "job_type",
                           F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
                           reason.alias("reason")))


def read_intake(spark: SparkSession, manifest_path: str, quarantine_path: str) -> DataFrame | None:
    """The newest decision on every upload, from both tables; None before the first write."""
    manifest, quarantine = (read_if_written(spark, path) for path in (manifest_path, quarantine_path))
    if manifest is None:
        return None
    return latest(manifest if quarantine is None else manifest.unionByName(quarantine), "write", ["file_id"])


def write_intake(decisions: DataFrame, manifest_path: str, quarantine_path: str) -> None:
    """Accepted uploads go to the manifest table, rejected ones with their reason to quarantine.

    Only new and changed decisions are added, so rerunning adds nothing, and an upload whose file comes
    late moves to the manifest for readers of ``read_intake``.
    """
    known = read_intake(decisions.sparkSession, manifest_path, quarantine_path)
    fresh = decisions if known is None else decisions.exceptAll(known)
    version = new_version()
    for status, path in (("accepted", manifest_path), ("rejected", quarantine_path)):
        fresh.where(F.col("status") == status).write.parquet(f"{path}/write={version}")


def orphan_files(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """Upload records with no stored file, and stored files with no upload record."""
    up = uploads.select("path", "file_id")
    st = stored.select("path")
    missing = up.join(st, "path", "left_anti").select("path", F.lit("missing_file").alias("kind"), "file_id")
    no_record = st.join(up.select("path"), "path", "left_anti").select(
        "path", F.lit("no_record").alias("kind"), F.lit(None).cast("string").alias("file_id"))
    return missing.unionByName(no_record)


def expired_uploads(uploads: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    """Uploads older than ``days`` days at ``as_of`` (exactly ``days`` old is kept)."""
    age = seconds_between(as_of, F.col("upload_time")) / F.lit(86400.0)
    return (uploads.where(F.col("upload_time") < as_of - F.expr(f"INTERVAL {int(days)} DAYS"))
                   .select("file_id", "path", "upload_time", age.alias("age_days")))


def upload_volume_daily(uploads: DataFrame) -> DataFrame:
    """Uploads, bytes and over-limit uploads per day and recorded format."""
    return uploads.groupBy(F.to_date("upload_time").alias("date"), "format").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("size").alias("total_bytes"),
        F.count_if(F.col("size") > MAX_UPLOAD_BYTES).alias("oversize"))


def jobs_per_file(uploads: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs per upload, with the first and last submission; uploads without jobs count 0."""
    per = jobs.groupBy("file_id").agg(F.count(F.lit(1)).alias("jobs"),
                                      F.min("submitted_at").alias("first_submitted"),
                                      F.max("submitted_at").alias("last_submitted"))
    return (uploads.select("file_id", "filename").join(per, "file_id", "left")
                   .select("file_id", "filename", F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
                           "first_submitted", "last_submitted"))

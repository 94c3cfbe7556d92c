import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablescope.plans import files, streams
from tablescope.plans.streams import STREAM_DAILY_ROLLUP_SQL as DEDUP_DAILY_SQL
from tablescope.plans.streams import STREAM_JOB_STATE_SQL
from tablescope.streaming import jobs as sj
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_jobs_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(streams.stream_daily_rollup(spark, folder), duck(folder, DEDUP_DAILY_SQL))
    assert_same(streams.stream_job_state(spark, folder), duck(folder, STREAM_JOB_STATE_SQL))
    assert_same(streams.stream_upload_manifest(spark, folder), duck(folder, files.FILE_MANIFEST_SQL))


def _split(src, folder, name, parts, order):
    table = pq.read_table(src).sort_by(order)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    return [table.slice(i * step, step) for i in range(parts)]


def test_daily_rollup_survives_restart_and_redelivery(spark, sf, scratch):
    inbox = os.path.join(scratch, "inbox")
    chunks = _split(f"{sf}/samples.parquet", inbox, "samples", 3, "ingested_at")
    schema = spark.read.parquet(f"{sf}/samples.parquet").schema
    table, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(inbox, f"part{i}.parquet"))
        if i == 1:
            # The same rows delivered again in another file must not count twice.
            pq.write_table(chunks[0], os.path.join(inbox, "again.parquet"))
        stream = spark.readStream.schema(schema).parquet(inbox)
        sj.start_daily_rollup(stream, table, ck).awaitTermination()
    assert_same(sj.read_daily_rollup(spark, table), duck(sf, DEDUP_DAILY_SQL))


def test_job_state_survives_restart_and_late_updates(spark, sf, scratch):
    inbox = os.path.join(scratch, "updates")
    # Newest updates arrive first, the oldest last.
    chunks = _split(f"{sf}/job_updates.parquet", inbox, "job_updates", 3, [("updated_at", "descending")])
    schema = spark.read.parquet(f"{sf}/job_updates.parquet").schema
    jobs = spark.read.parquet(f"{sf}/jobs.parquet")
    table, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(inbox, f"part{i}.parquet"))
        sj.start_job_state(jobs, spark.readStream.schema(schema).parquet(inbox), table, ck).awaitTermination()
    assert_same(sj.read_job_state(spark, jobs, table), duck(sf, STREAM_JOB_STATE_SQL))


def test_manifest_lists_each_path_once_across_restarts(spark, sf, scratch):
    inbox = os.path.join(scratch, "blobs")
    chunks = _split(f"{sf}/file_blobs.parquet", inbox, "file_blobs", 2, "modification_time")
    schema = spark.read.parquet(f"{sf}/file_blobs.parquet").schema
    table, ck = os.path.join(scratch, "manifest"), os.path.join(scratch, "ck")
    for i, chunk in enumerate(chunks + [chunks[0]]):
        pq.write_table(chunk, os.path.join(inbox, f"part{i}.parquet"))
        sj.start_upload_manifest(spark.readStream.schema(schema).parquet(inbox), table, ck).awaitTermination()
    got = spark.read.parquet(table).select(*sj.MANIFEST_COLUMNS)
    assert_same(got, duck(sf, files.FILE_MANIFEST_SQL))


def test_watch_folder_lists_real_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    for name, body in (("a.csv", b"x\n1\n"), ("b.PDF", b"%PDF-1.4")):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(body)
    table, ck = os.path.join(scratch, "m"), os.path.join(scratch, "ck")
    sj.start_upload_manifest(sj.watch_folder(spark, folder), table, ck).awaitTermination()
    rows = {r.filename: (r.extension, r.size, r.admitted) for r in spark.read.parquet(table).collect()}
    assert rows == {"a.csv": ("csv", 4, True), "b.PDF": ("pdf", 8, True)}


def test_new_sample_tied_with_the_high_water_mark_counts(spark, scratch):
    import datetime
    t0 = datetime.datetime(2024, 1, 1, 12, 0, 0)
    schema = ("sample_id long, file_id string, timestamp timestamp_ntz, value double, label double, "
              "feature1 double, feature2 double, transactions string, ingested_at timestamp_ntz")
    inbox = os.path.join(scratch, "inbox")
    table, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
    first = [(1, "f", t0, 1.0, None, None, None, None, t0)]
    # Sample 2 is new but arrives at the same instant as the last arrival of the first batch;
    # sample 1 comes again at that instant too and must not count twice.
    second = [(2, "f", t0, 10.0, None, None, None, None, t0), (1, "f", t0, 1.0, None, None, None, None, t0)]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(inbox, f"part{i}"))
        stream = spark.readStream.schema(schema).parquet(os.path.join(inbox, "*"))
        sj.start_daily_rollup(stream, table, ck).awaitTermination()
    r = sj.read_daily_rollup(spark, table).collect()[0]
    assert (r["sum"], r["count"]) == (11.0, 2)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_sample_quality_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(streams.stream_sample_quality(spark, folder), duck(folder, streams.STREAM_SAMPLE_QUALITY_SQL))


def test_sample_quality_survives_restart(spark, sf, scratch):
    inbox = os.path.join(scratch, "inbox")
    chunks = _split(f"{sf}/samples.parquet", inbox, "samples", 3, "ingested_at")
    schema = spark.read.parquet(f"{sf}/samples.parquet").schema
    table, ck = os.path.join(scratch, "quality"), os.path.join(scratch, "ck")
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(inbox, f"part{i}.parquet"))
        sj.start_sample_quality(spark.readStream.schema(schema).parquet(inbox), table, ck).awaitTermination()
    uploads = spark.read.parquet(f"{sf}/uploads.parquet")
    assert_same(sj.read_sample_quality(spark, table, uploads), duck(sf, streams.STREAM_SAMPLE_QUALITY_SQL))


def test_daily_rollup_restart_in_another_time_zone(spark, sf, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        inbox = os.path.join(scratch, "inbox")
        chunks = _split(f"{sf}/samples.parquet", inbox, "samples", 2, "ingested_at")
        schema = spark.read.parquet(f"{sf}/samples.parquet").schema
        table, ck = os.path.join(scratch, "daily"), os.path.join(scratch, "ck")
        for i, chunk in enumerate(chunks + [chunks[0]]):
            pq.write_table(chunk, os.path.join(inbox, f"part{i}.parquet"))
            sj.start_daily_rollup(spark.readStream.schema(schema).parquet(inbox), table, ck).awaitTermination()
        assert_same(sj.read_daily_rollup(spark, table), duck(sf, DEDUP_DAILY_SQL))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sample_that_arrives_behind_newer_files_counts(spark, scratch):
    folder, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    for part, rows in enumerate([[(1, 1.0, "2024-01-05 10:00:00"), (2, 10.0, "2024-01-05 11:00:00")],
                                 [(3, 100.0, "2024-01-04 09:00:00"), (1, 1.0, "2024-01-06 00:00:00")]]):
        made = spark.createDataFrame(rows, "sample_id long, value double, at string").selectExpr(
            "sample_id", "value", "timestamp_ntz'2024-01-03 00:00:00' AS timestamp", "cast(at AS timestamp_ntz) AS ingested_at")
        made.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(made.schema).parquet(folder)
        sj.start_daily_rollup(stream, table, checkpoint).awaitTermination()
    got = sj.read_daily_rollup(spark, table).collect()
    assert [(r["sum"], r["count"]) for r in got] == [(111.0, 3)]


def test_daily_rollup_is_the_same_in_any_file_order(spark, scratch):
    """Made-up deliveries: earlier arrivals read later, ties in every column, NULL, NaN and a day left empty."""
    import datetime
    schema = "sample_id long, file_id string, timestamp timestamp_ntz, value double, ingested_at timestamp_ntz"

    def at(day, hour=0):
        return datetime.datetime(2024, 1, day, hour)

    files = [
        [(1, "f", at(3), 5.0, at(9)), (2, "f", at(3), 7.0, at(9)), (3, "g", at(4), 1.0, at(9)), (4, "a", at(5), math.nan, at(9)), (6, "f", None, 2.0, at(9))],
        [(1, "f", at(3), 50.0, at(8)), (2, "a", at(4), 70.0, at(9)), (3, "g", at(4), None, at(9)), (4, "a", at(5), 3.0, at(9)), (5, "f", at(6), 4.0, at(9))],
        [(1, "f", at(3), 5.0, at(9)), (2, "a", at(4), 70.0, at(10)), (5, "f", at(7), 8.0, at(2)), (6, "f", at(7), 1.0, at(2))],
    ]
    results = []
    for turn, order in enumerate([(0, 1, 2), (1, 0, 2), (2, 1, 0)]):
        base = f"{scratch}/{turn}"
        for i in order:
            spark.createDataFrame(files[i], schema).coalesce(1).write.mode("append").parquet(f"{base}/in")
            stream = spark.readStream.schema(schema).parquet(f"{base}/in")
            sj.start_daily_rollup(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
        results.append(sorted(map(str, sj.read_daily_rollup(spark, f"{base}/table").collect())))
    want = {"2024-01-03": (50.0, 1), "2024-01-04": (70.0, 1), "2024-01-05": (3.0, 1), "2024-01-07": (9.0, 2)}
    got = {str(r["date"]): (r["sum"], r["count"]) for r in sj.read_daily_rollup(spark, f"{scratch}/0/table").collect()}
    assert got == want and all(r == results[0] for r in results)


def test_daily_rollup_when_the_clock_goes_back(spark, scratch, monkeypatch):
    schema = "sample_id long, file_id string, timestamp timestamp_ntz, value double, ingested_at timestamp_ntz"
    rows = spark.createDataFrame([(1, "f", None, 5.0, None), (2, "f", None, 6.0, None)], schema)
    table = sj.DailyTable(spark, scratch)
    for batch, (ids, time) in enumerate([((1,), "2024-01-02"), ((1, 2), "2024-01-01")]):
        touched = rows.where(F.col("sample_id").isin(*ids)).select("sample_id", F.struct("timestamp", "value", F.lit(time).cast("timestamp").alias(
            "read_at")).alias("first"), F.lit(time).cast("timestamp").alias("known_since"), F.lit("2024-01-02").cast("timestamp").alias("touched_at"))
        table.update(touched, batch)
    assert [(r["sum"], r["count"]) for r in table.read().collect()] == [(11.0, 2)]

"""Streaming jobs: daily roll-up of arriving samples, live job state, and the upload manifest.

All three are Structured Streaming queries with a checkpoint location, so a
restart resumes from the last committed micro-batch: the source offsets, the
de-duplication and aggregation state, and the sink's record of committed
batches all live in the checkpoint.  ``trigger_once=True`` runs every available
input as micro-batches and stops (the ``availableNow`` trigger); otherwise the
query keeps running and picks up new files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablescope.functions.keys import admitted, extension, file_name, upload_file_id
from tablescope.operators import jobs as jobops
from tablescope.session import checkpoint_root
from tablescope.sources.versions import latest, new_version, read_if_written

MANIFEST_COLUMNS = ("path", "file_id", "filename", "extension", "size", "admitted", "modification_time")


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


# --- daily roll-up ------------------------------------------------------------

def first_arrivals_stream(samples: DataFrame) -> DataFrame:
    """Per ``sample_id``: its first arrival so far, and when it was first and last read.

    The first arrival has the smallest ``ingested_at``, then file_id, timestamp and value; ``read_at`` is the time of
    the micro-batch that read it.  The state store keeps one small row per sample, and each micro-batch emits the
    samples it touched.
    """
    ties = [c for c in ("file_id", "timestamp", "value") if c in samples.columns]
    return samples.withColumn("read_at", F.current_timestamp()).groupBy("sample_id").agg(
        F.min(F.struct("ingested_at", *ties, "read_at")).alias("first"),
        F.min("read_at").alias("known_since"), F.max("read_at").alias("touched_at"))


class DailyTable:
    """Per-day statistics as partial sums, and the samples behind them.

    Each micro-batch adds a folder ``batch_id=<n>/attempt=<id>`` to ``partials`` and ``samples``; readers take each
    batch's newest attempt, so a replayed batch counts once.  ``samples`` lists what a batch has counted, and with
    ``counts`` false what it has taken back.  A day that lost a sample is written whole; older partials of it are
    then out of date.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, name: str) -> DataFrame | None:
        found = read_if_written(self.spark, f"{self.path}/{name}")
        return None if found is None else latest(found, "attempt", ["batch_id"])

    def _counted(self, before: int) -> DataFrame | None:
        """The samples that count after all batches before this one."""
        found = self._read("samples")
        if found is None:
            return None
        found = found.where(F.col("batch_id") < before)
        back = found.where("NOT counts").select("sample_id", F.col("batch_id").alias("gone_at"))
        # A sample taken back in one batch counts with its new value from that batch on.
        return found.where("counts").join(back.groupBy("sample_id").agg(F.max("gone_at").alias("gone_at")), "sample_id", "left").where(
            F.col("gone_at").isNull() | (F.col("batch_id") >= F.col("gone_at"))).select("sample_id", "ts", "v")

    def update(self, touched: DataFrame, batch_id: int) -> None:
        """Count the samples whose first arrival is in this batch, and take back what an earlier batch counted for them."""
        attempt = new_version()
        folder = f"batch_id={batch_id}/attempt={attempt}"
        now = touched.agg(F.max("touched_at")).first()[0]
        parts = self._read("partials")
        last = parts.where(F.col("batch_id") < batch_id).agg(F.max("read_at")).first()[0] if parts is not None else None
        found = touched.select("sample_id", F.col("first.timestamp").alias("ts"), F.col("first.value").alias("v"),
                               (F.col("first.read_at") == F.col("touched_at")).alias("changed"),
                               (F.col("known_since") == F.col("touched_at")).alias("unknown"))
        # Should the clock have gone back, reading times tell nothing, and all touched samples are looked up.
        sure = last is None or now is None or now > last
        if sure:
            found = found.where("changed")
        again = found.where("NOT unknown") if sure else found
        counted = None if again.isEmpty() else self._counted(batch_id)
        new, back = found.select("sample_id", "ts", "v"), None
        if counted is not None:
            same = F.col("old.ts").eqNullSafe(F.col("new.ts")) & F.col("old.v").eqNullSafe(F.col("new.v"))
            pairs = counted.alias("old").join(again.alias("new"), "sample_id").select("sample_id", "old.ts", "old.v", same.alias("same")).persist()
            new = new.join(pairs.where("same").select("sample_id"), "sample_id", "left_anti")
            back = pairs.where("NOT same").select("sample_id", "ts", "v")
        rows = new.withColumn("counts", F.lit(True))
        if back is not None:
            rows = rows.unionByName(back.withColumn("counts", F.lit(False)))
        rows.write.parquet(f"{self.path}/samples/{folder}")
        written = self.spark.read.parquet(f"{self.path}/samples/{folder}")
        added = written.where("counts")
        partial = self._sums(added, False, now)
        if back is not None and not back.isEmpty():
            # One row per calendar day at most.
            days = F.broadcast(written.where("NOT counts").select(F.to_date("ts").alias("day")).distinct())
            of_lost = F.col("date").eqNullSafe(F.col("day"))
            gone = written.where("NOT counts").select("sample_id")
            every = counted.join(gone, "sample_id", "left_anti").unionByName(added.select("sample_id", "ts", "v"))
            whole = self._sums(every.join(days, F.to_date("ts").eqNullSafe(F.col("day")), "left_semi"), True, now)
            empty = days.join(whole, of_lost, "left_anti").select(
                F.col("day").alias("date"), F.lit(0).cast("long").alias("rows"), *[F.lit(None).cast("double").alias(c) for c in ("sum", "min", "max")],
                F.lit(0).cast("long").alias("count"), F.lit(True).alias("whole"), F.lit(now).cast("timestamp").alias("read_at"))
            partial = partial.join(days, of_lost, "left_anti").unionByName(whole).unionByName(empty)
        partial.write.parquet(f"{self.path}/partials/{folder}")

    @staticmethod
    def _sums(rows: DataFrame, whole: bool, now) -> DataFrame:
        return rows.groupBy(F.to_date("ts").alias("date")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("v").alias("sum"), F.min("v").alias("min"), F.max("v").alias("max"),
            F.count("v").alias("count")).select("*", F.lit(whole).alias("whole"), F.lit(now).cast("timestamp").alias("read_at"))

    def read(self) -> DataFrame:
        """Current statistics per day, merged from every batch's partials."""
        parts = self._read("partials")
        whole = parts.where("whole").groupBy("date").agg(F.max("batch_id").alias("from")).select(F.col("date").alias("day"), "from")
        merged = (parts.join(whole, F.col("date").eqNullSafe(F.col("day")), "left").where(F.col("from").isNull() | (F.col("batch_id") >= F.col("from")))
                  .groupBy("date").agg(F.sum("rows").alias("rows"), F.sum("sum").alias("sum"), F.sum("count").alias("count"),
                                       F.min("min").alias("min"), F.max("max").alias("max")).where("rows > 0"))
        return merged.select("date", "sum", F.try_divide(F.col("sum"), F.col("count")).alias("avg"), "min", "max", F.col("count").cast("bigint").alias("count"))


def start_daily_rollup(samples: DataFrame, table: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Keep per-day statistics of samples up to date as they arrive, each sample counted once.

    Files may come in any order: of several deliveries of a sample the first arrival counts, and if that is
    read after another one, the value counted before is taken back.  Late rows count in their own day.  Earlier
    samples are only read again for the days and samples that this concerns.
    """
    daily = DailyTable(samples.sparkSession, table)

    def update(batch: DataFrame, batch_id: int) -> None:
        # Read several times below; without this the stateful stage would run for each.
        checkpoint_root(batch.sparkSession)
        daily.update(batch.checkpoint(), batch_id)

    return _start(first_arrivals_stream(samples).writeStream.outputMode("update").foreachBatch(update), checkpoint, trigger_once)


def read_daily_rollup(spark: SparkSession, table: str) -> DataFrame:
    """Current per-day statistics of a table kept by ``start_daily_rollup``."""
    return DailyTable(spark, table).read()


# --- per-file sample quality --------------------------------------------------

def start_sample_quality(samples: DataFrame, table: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Keep per-(file, sample) delivery counts up to date as samples arrive.

    A streaming aggregate per (file_id, sample_id) holds the running counts and
    the first arrival; each micro-batch appends the keys it changed, with their
    running values, as a new ``attempt=<id>`` folder.  ``read_sample_quality``
    takes each key's newest row and sums per file.
    """
    bad = F.col("value").isNull() | F.isnan("value")
    per_key = samples.groupBy("file_id", "sample_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_ts"),
        F.count_if(bad).alias("bad"),
        F.min(F.struct("ingested_at", "timestamp")).alias("first"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table}/keys/batch_id={batch_id}/attempt={new_version()}")

    return _start(per_key.writeStream.outputMode("update").foreachBatch(append), checkpoint, trigger_once)


def read_sample_quality(spark: SparkSession, table: str, uploads: DataFrame,
                        max_delay_seconds: int = 86400) -> DataFrame:
    """Per file: rows, samples, repeats, NULL times, bad values, late samples, known upload."""
    from tablescope.operators.samples import seconds_between
    keys = latest(spark.read.parquet(f"{table}/keys").drop("batch_id"), "attempt", ["file_id", "sample_id"])
    late = (F.col("first.timestamp").isNotNull()
            & (seconds_between(F.col("first.ingested_at"), F.col("first.timestamp")) > max_delay_seconds))
    per_file = keys.groupBy("file_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("samples"),
        F.sum("null_ts").alias("null_timestamp"), F.sum("bad").alias("bad_value"), F.count_if(late).alias("late"))
    known = uploads.select("file_id").distinct().withColumn("known", F.lit(True))
    return (per_file.join(known, "file_id", "left")
                    .select("file_id", F.col("rows").cast("bigint"), F.col("samples").cast("bigint"),
                            (F.col("rows") - F.col("samples")).cast("bigint").alias("repeated"),
                            F.col("null_timestamp").cast("bigint"), F.col("bad_value").cast("bigint"),
                            F.col("late").cast("bigint"), F.coalesce("known", F.lit(False)).alias("known")))


# --- job state ----------------------------------------------------------------

def start_job_state(jobs: DataFrame, updates: DataFrame, table: str, checkpoint: str,
                    trigger_once: bool = True) -> StreamingQuery:
    """Merge each micro-batch of status updates into the job-state table.

    The batch id is the table's commit number, so a batch replayed after a
    restart is recognised and skipped; late, older updates never replace newer ones.
    """
    state = jobops.JobStateTable(updates.sparkSession, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.merge(jobs, batch, commit=batch_id)

    return _start(updates.writeStream.foreachBatch(merge), checkpoint, trigger_once)


def read_job_state(spark: SparkSession, jobs: DataFrame, table: str) -> DataFrame:
    return jobops.JobStateTable(spark, table).read(jobs).select(
        "job_id", "status", "progress", "last_update", "message", "terminal", "num_updates")


# --- upload manifest ----------------------------------------------------------

def manifest_stream(listing: DataFrame) -> DataFrame:
    """Manifest rows for a streaming file listing (``path, modification_time, length``).

    Only listing columns are selected, so file contents are never read.  Each path
    is emitted once, whenever it is first seen.
    """
    name = file_name(F.col("path"))
    ext = extension(name)
    rows = listing.select("path", "modification_time", "length").dropDuplicates(["path"])
    return rows.select("path", upload_file_id(name, F.col("modification_time")).alias("file_id"),
                       name.alias("filename"), ext.alias("extension"), F.col("length").alias("size"),
                       admitted(ext, F.col("length")).alias("admitted"), "modification_time")


def start_upload_manifest(listing: DataFrame, table: str, checkpoint: str,
                          trigger_once: bool = True) -> StreamingQuery:
    """Append manifest rows to a Parquet table; the file sink commits each batch exactly once."""
    writer = manifest_stream(listing).writeStream.format("parquet").outputMode("append").option("path", table)
    return _start(writer, checkpoint, trigger_once)


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A streaming listing of the files landing in ``folder`` (recursively)."""
    schema = StructType.fromDDL("path string, modificationTime timestamp, length bigint, content binary")
    return (spark.readStream.schema(schema).format("binaryFile").option("recursiveFileLookup", "true")
                 .load(folder).withColumnRenamed("modificationTime", "modification_time"))

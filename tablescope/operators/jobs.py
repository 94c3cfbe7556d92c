"""Job tracking from the append-only status log: current state, durations, usage.

The current update of a job is the maximum of a struct ordered by (updated_at,
status rank, progress, has message), so picking it is an ordinary mergeable
aggregate per job rather than a sort.  The persistent job-state table keeps, per
job, that current update and a count of distinct updates, plus a log of the
digests of update rows already applied, so merging the same updates again, or
updates that arrive late and out of order, gives the same state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablescope.functions.frames import local_frame
from tablescope.functions.columns import strip_space
from tablescope.operators.samples import seconds_between
from tablescope.sources.versions import new_version, read_if_written

# Status rank: later stages rank higher; the three final statuses share the top rank.
STATUS_RANK = {"submitted": 0, "pending": 1, "running": 2, "terminated": 3, "error": 3, "cancelled": 3}
FINAL_STATUSES = ("terminated", "error", "cancelled")
# Among final updates at the same instant: error first, then cancelled, then terminated.
FINAL_TIE_ORDER = {"error": 0, "cancelled": 1, "terminated": 2}
# Analyses the analysis job knows.
KNOWN_ANALYSES = ("linear_regression", "decision_tree_regression", "kmeans_clustering",
                  "time_series_aggregation", "fpgrowth_mining")


def _lookup(mapping: dict, c: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = F.when(c == k, F.lit(v)) if out is None else out.when(c == k, F.lit(v))
    return out


def normalized_updates(updates: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Distinct update rows of known jobs with ``status`` trimmed and lower-cased,
    its ``rank``, and ``update_key``, a digest identifying the raw update row."""
    u = updates.select("job_id", "status", "progress", "updated_at", "message").dropDuplicates()
    if jobs is not None:
        u = u.join(jobs.select("job_id"), "job_id", "left_semi")
    key = F.md5(F.to_json(F.struct("job_id", "status", "progress", "updated_at", "message")))
    status = F.lower(strip_space(F.col("status")))
    return u.select("job_id", status.alias("status"), "progress", "updated_at", "message",
                    _lookup(STATUS_RANK, status).alias("rank"), key.alias("update_key"))


def _candidate() -> Column:
    """Struct whose maximum is the current update."""
    return F.struct(F.col("updated_at").alias("updated_at"), F.col("rank").alias("rank"),
                    F.col("progress").alias("progress"), F.col("message").isNotNull().alias("has_message"),
                    F.col("status").alias("status"), F.col("message").alias("message"))


def state_from_updates(norm: DataFrame) -> DataFrame:
    """``job_id, current, num_updates`` from normalized distinct updates (one row per job).

    Both are mergeable aggregates (a maximum and a count), so a job with a huge
    share of the log is combined inside every task like any other.
    """
    return norm.groupBy("job_id").agg(F.max(_candidate()).alias("current"),
                                      F.count(F.lit(1)).alias("num_updates"))


def merge_states(prior: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert: the later current update wins and counts of new distinct updates add up."""
    if prior is None:
        return batch
    p, b = prior.alias("p"), batch.alias("b")
    joined = p.join(b, F.col("p.job_id") == F.col("b.job_id"), "full_outer")
    return joined.select(
        F.coalesce("p.job_id", "b.job_id").alias("job_id"),
        F.greatest(F.col("p.current"), F.col("b.current")).alias("current"),
        (F.coalesce("p.num_updates", F.lit(0)) + F.coalesce("b.num_updates", F.lit(0))).alias("num_updates"))


def job_state(jobs: DataFrame, state: DataFrame) -> DataFrame:
    """One row per job from its merged state; jobs with no update are 'submitted'."""
    s = state.select("job_id", "current", "num_updates")
    joined = jobs.select("job_id", "file_id", "job_type", "submitted_at").join(s, "job_id", "left")
    status = F.coalesce(F.col("current.status"), F.lit("submitted"))
    rank = F.coalesce(F.col("current.rank"), F.lit(0))
    return joined.select(
        "job_id", "file_id", "job_type", "submitted_at", status.alias("status"),
        F.coalesce(F.col("current.progress"), F.lit(0)).cast("int").alias("progress"),
        F.coalesce(F.col("current.updated_at"), F.col("submitted_at")).alias("last_update"),
        F.col("current.message").alias("message"),
        (rank == 3).alias("terminal"),
        F.coalesce(F.col("num_updates"), F.lit(0)).cast("bigint").alias("num_updates"))


def current_job_state(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Job state computed from the whole log in one pass."""
    return job_state(jobs, state_from_updates(normalized_updates(updates, jobs)))


class JobStateTable:
    """A job-state table keyed by job_id, kept as a sequence of commits.

    ``<path>/state/commit=<n>`` holds the whole merged state after merge ``n`` and
    ``<path>/applied/commit=<n>`` the digests of the update rows merge ``n`` applied,
    so an update seen before is never counted again.  Every write is a new
    ``attempt=<id>`` folder and nothing is deleted.  Once both are complete, one row in
    ``<path>/commits`` names them; readers take only what is named there, so a merge
    that stops half-way changes nothing and can be tried again.
    """

    def __init__(self, spark, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.path}/commits")

    def _newest(self) -> Row | None:
        """The last finished merge: commit and attempt."""
        commits = self._commits()
        return None if commits is None else commits.agg(F.max(F.struct("commit", "attempt"))).first()[0]

    def latest_commit(self) -> int | None:
        newest = self._newest()
        return None if newest is None else newest.commit

    def state(self) -> DataFrame | None:
        newest = self._newest()
        if newest is None:
            return None
        return self.spark.read.parquet(f"{self.path}/state/commit={newest.commit}/attempt={newest.attempt}")

    def merge(self, jobs: DataFrame, updates: DataFrame, commit: int | None = None) -> int:
        """Apply a batch of updates; returns the commit written (or found, for a replay)."""
        latest = self.latest_commit()
        if commit is not None and latest is not None and commit <= latest:
            return latest  # this batch was applied before a restart
        target = commit if commit is not None else (0 if latest is None else latest + 1)
        norm = normalized_updates(updates, jobs)
        if latest is not None:
            applied = self.spark.read.parquet(f"{self.path}/applied")
            seen = applied.join(self._commits(), ["commit", "attempt"], "left_semi").select("update_key")
            norm = norm.join(seen, "update_key", "left_anti")
        # ``norm`` is evaluated twice; both times it sees only finished merges.
        attempt = new_version()
        norm.select("update_key").write.parquet(f"{self.path}/applied/commit={target}/attempt={attempt}")
        merged = merge_states(self.state(), state_from_updates(norm))
        merged.write.parquet(f"{self.path}/state/commit={target}/attempt={attempt}")
        # A single row is a single file, which appears whole or not at all.
        self.spark.range(0, 1, 1, 1).select(F.lit(target).cast("int").alias("commit"), F.lit(attempt).alias("attempt")).write.mode(
            "append").parquet(f"{self.path}/commits")
        return target

    def read(self, jobs: DataFrame) -> DataFrame:
        state = self.state()
        if state is None:
            state = local_frame(self.spark, [], _STATE_SCHEMA)
        return job_state(jobs, state)


_STATE_SCHEMA = ("job_id string, current struct<updated_at: timestamp_ntz, rank: int, progress: int, "
                 "has_message: boolean, status: string, message: string>, num_updates bigint")


def job_durations(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Time from submission to each job's first final status (error, cancelled, terminated)."""
    status = F.lower(strip_space(F.col("status")))
    finals = (updates.select("job_id", status.alias("status"), "updated_at")
                     .where(F.col("status").isin(*FINAL_STATUSES))
                     .withColumn("tie", _lookup(FINAL_TIE_ORDER, F.col("status"))))
    first = finals.groupBy("job_id").agg(F.min(F.struct("updated_at", "tie", "status")).alias("f"))
    return (jobs.select("job_id", "submitted_at").join(first, "job_id")
                .select("job_id", F.col("f.status").alias("status"), "submitted_at",
                        F.col("f.updated_at").alias("finished_at"),
                        seconds_between(F.col("f.updated_at"), F.col("submitted_at")).alias("duration_seconds")))


def job_status_daily(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Jobs per submission day and current status."""
    state = current_job_state(jobs, updates)
    return state.groupBy(F.to_date("submitted_at").alias("date"), "status").agg(
        F.count(F.lit(1)).alias("jobs"))


def algorithm_usage(jobs: DataFrame) -> DataFrame:
    """Jobs requesting each analysis (names trimmed and lower-cased), and whether it is known."""
    names = F.explode(F.split(F.col("ml_algorithms"), ",", -1)).alias("raw")
    asked = (jobs.where(F.col("ml_algorithms").isNotNull()).select("job_id", names)
                 .select("job_id", F.lower(strip_space(F.col("raw"))).alias("algorithm"))
                 .where(F.col("algorithm") != "").dropDuplicates(["job_id", "algorithm"]))
    return asked.groupBy("algorithm").agg(F.count(F.lit(1)).alias("jobs")).withColumn(
        "known", F.col("algorithm").isin(*KNOWN_ANALYSES))


def queue_latency(jobs: DataFrame, updates: DataFrame) -> DataFrame:
    """Per job that started running: when it first ran and how long it waited after submission."""
    running = (updates.where(F.lower(strip_space(F.col("status"))) == "running")
                      .groupBy("job_id").agg(F.min("updated_at").alias("started_at")))
    return (jobs.select("job_id", "submitted_at").join(running, "job_id")
                .select("job_id", "submitted_at", "started_at",
                        seconds_between(F.col("started_at"), F.col("submitted_at")).alias("queue_seconds")))


TIME_LIMIT_SECONDS = 3600


def running_hourly(jobs: DataFrame, updates: DataFrame, limit_seconds: int = TIME_LIMIT_SECONDS) -> DataFrame:
    """``hour, max_running, busy_seconds`` for every clock hour in which a job runs.

    A job runs from its first 'running' update to its first final one from then on, or for ``limit_seconds``; its last
    moment no longer counts.  Runs are cut at the hours.  Starts and ends at one moment are summed before they are
    swept in order, so an hour's sweep is as long as its distinct moments.
    """
    known = updates.join(jobs.select("job_id"), "job_id", "left_semi").select("job_id", F.lower(strip_space(F.col("status"))).alias("status"), "updated_at")
    begun = known.where("status = 'running'").groupBy("job_id").agg(F.min("updated_at").alias("start"))
    ended = (known.where(F.col("status").isin(*FINAL_STATUSES)).join(begun, "job_id").where("updated_at >= start")
             .groupBy("job_id").agg(F.min("updated_at").alias("end")))
    limit = F.col("start") + F.make_dt_interval(secs=F.lit(limit_seconds))
    runs = begun.join(ended, "job_id", "left").select("start", F.coalesce("end", limit).alias("end")).where("end > start")
    hour, next_hour = F.col("hour"), F.col("hour") + F.expr("INTERVAL 1 HOUR")
    # Whole hours are counted on the wall clock, which zone-less times keep through clock changes.
    hours = F.sequence(F.date_trunc("hour", "start").cast("timestamp_ntz"), F.col("end"), F.expr("INTERVAL 1 HOUR"))
    parts = (runs.select("start", "end", F.explode(hours).alias("hour")).where("hour < end")
             .select("hour", F.greatest("start", hour).alias("start"), F.least("end", next_hour).alias("end")))
    busy = parts.groupBy("hour").agg(F.sum(F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))).alias("busy"))
    moments = parts.select("hour", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
                                                    F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))).groupBy("hour", "at").agg(F.sum("change").alias("change"))
    running = moments.withColumn("running", F.sum("change").over(Window.partitionBy("hour").orderBy("at")))
    most = running.groupBy("hour").agg(F.max("running").cast("bigint").alias("max_running"))
    return most.join(busy, "hour").select("hour", "max_running", (F.col("busy") / 1e6).alias("busy_seconds"))

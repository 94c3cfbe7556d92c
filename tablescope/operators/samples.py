"""Data quality of delivered samples: first arrivals, late arrivals and per-file profiles.

A sample is identified by ``sample_id``; repeated deliveries share it.  The
grouping by sample is a hash aggregate on a near-unique key, and the per-file
statistics are mergeable aggregates, so a file holding a large share of all rows
is split across tasks like any other (its rows are pre-aggregated per task and
spread over the shuffle by (file, sample)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86400
SALTS = 64  # parts that the rows of each group are joined in


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, with the microsecond fraction.

    For zone-less timestamps this is the wall-clock difference, whatever the
    session time zone (no daylight-saving shifts creep in).
    """
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(1e6)


def first_arrivals(df: DataFrame, key: str = "sample_id", arrival: str = "ingested_at") -> DataFrame:
    """One row per key: the row with the smallest arrival time, all columns unchanged.

    Copies that share key and arrival time are identical, so the choice is unique;
    the struct minimum orders by arrival first and compares the rest only to break
    such ties deterministically.
    """
    others = [c for c in df.columns if c not in (key, arrival)]
    first = F.min(F.struct(F.col(arrival).alias(arrival), *[F.col(c) for c in others])).alias("r")
    return (df.groupBy(key).agg(first)
              .select(F.col(key), *[F.col(f"r.{c}").alias(c) for c in df.columns if c != key])
              .select(*df.columns))


def late_samples(df: DataFrame, max_delay_seconds: int = DAY_SECONDS) -> DataFrame:
    """First arrivals that came more than ``max_delay_seconds`` after their measurement."""
    first = first_arrivals(df.select("sample_id", "file_id", "timestamp", "ingested_at"))
    delay = seconds_between(F.col("ingested_at"), F.col("timestamp"))
    return (first.where(F.col("timestamp").isNotNull())
                 .withColumn("delay_seconds", delay)
                 .where(F.col("delay_seconds") > max_delay_seconds))


def quality_by_file(samples: DataFrame, uploads: DataFrame,
                    max_delay_seconds: int = DAY_SECONDS) -> DataFrame:
    """Per file: rows, distinct samples, repeats, NULL times, NULL/NaN values, late samples
    (by each sample's first arrival in that file) and whether an upload record exists."""
    bad = F.col("value").isNull() | F.isnan("value")
    per_sample = samples.groupBy("file_id", "sample_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp").isNull()).alias("null_ts"),
        F.count_if(bad).alias("bad"),
        F.min(F.struct("ingested_at", "timestamp")).alias("first"))
    late = (F.col("first.timestamp").isNotNull()
            & (seconds_between(F.col("first.ingested_at"), F.col("first.timestamp")) > max_delay_seconds))
    per_file = per_sample.groupBy("file_id").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("samples"),
        F.sum("null_ts").alias("null_timestamp"), F.sum("bad").alias("bad_value"),
        F.count_if(late).alias("late"))
    known = uploads.select("file_id").distinct().withColumn("known", F.lit(True))
    return (per_file.join(known, "file_id", "left")
                    .select("file_id", F.col("rows").cast("bigint"), F.col("samples").cast("bigint"),
                            (F.col("rows") - F.col("samples")).cast("bigint").alias("repeated"),
                            F.col("null_timestamp").cast("bigint"), F.col("bad_value").cast("bigint"),
                            F.col("late").cast("bigint"),
                            F.coalesce("known", F.lit(False)).alias("known")))


def profile_per_file(df: DataFrame, key: str = "file_id", value: str = "value",
                     ts: str = "timestamp") -> DataFrame:
    """Per file: rows, NULL and NaN counts, range, mean, sample stddev of finite values, time span."""
    v = F.col(value)
    finite = F.when(v.isNotNull() & ~F.isnan(v), v)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(F.isnan(v)).alias("nan_values"),
        F.min(finite).alias("min"), F.max(finite).alias("max"),
        F.avg(finite).alias("mean"), F.stddev_samp(finite).alias("stddev"),
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))


def outliers_by_group(df: DataFrame, key: str = "file_id", value: str = "value", k: float = 1.5,
                      accuracy: int = 10000) -> DataFrame:
    """Per group: finite values, approximate quartiles, the fences q1 - k*IQR and
    q3 + k*IQR, and the exact number of finite values outside them.

    Quartiles come from per-group quantile sketches, which Spark merges across
    tasks, so a group holding a large share of the rows is spread like any other.
    The fence table (one row per group) is joined back for the exact count.
    """
    v = F.col(value)
    finite = df.where(v.isNotNull() & ~F.isnan(v)).select(F.col(key), v.cast("double").alias("v"))
    q = finite.groupBy(key).agg(F.count(F.lit(1)).alias("values"),
                                F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q"))
    fences = q.select(key, "values", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")).select(
        key, "values", "q1", "q3",
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("high_fence"))
    # Each fence is repeated per salt, so that the rows of a large group go to many tasks.
    salted = fences.select(key, "low_fence", "high_fence", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    outside = (finite.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
                     .join(salted, [key, "salt"])
                     .where((F.col("v") < F.col("low_fence")) | (F.col("v") > F.col("high_fence")))
                     .groupBy(key).agg(F.count(F.lit(1)).alias("outliers")))
    return (fences.join(outside, key, "left")
                  .select(key, F.col("values").cast("bigint"), "q1", "q3", "low_fence", "high_fence",
                          F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers")))

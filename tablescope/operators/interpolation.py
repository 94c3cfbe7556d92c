"""Missing readings, filled in time between the nearest known ones of the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing(df: DataFrame, group: str = "file_id", time: str = "timestamp", value: str = "value",
                 key: str = "sample_id") -> DataFrame:
    """(key, group, time, filled) for every different row whose value is NULL or NaN and whose time is known.

    The level of a group at a moment is the mean of its different finite values there.  A missing reading gets
    the level of its moment, else the point on the line between the nearest earlier and later levels, else the
    nearest level, else NULL.

    Rows are reduced to one per group and moment first.  Neighbours are looked for within a day; the levels that
    days begin and end with, a table of one row per group and day, carry them across days.  So no task
    has to order all moments of a large group.
    """
    number = F.col(value)
    missing = number.isNull() | F.isnan(number)
    finite = ~missing & (F.abs(number) != float("inf"))
    rows = df.where(F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(group).alias("group"), F.col(time).alias("time"),
        F.when(finite, number).alias("number"), missing.alias("missing"))
    moments = (rows.groupBy("group", "time", "number").agg(F.max("missing").alias("missing"))
               .groupBy("group", "time").agg(F.avg("number").alias("level"), F.max("missing").alias("missing"))
               .withColumn("day", F.to_date("time")).withColumn("known", F.when(F.col("level").isNotNull(), F.col("time"))))

    by_day = Window.partitionBy("group").orderBy("day")
    before, after = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = moments.groupBy("group", "day").agg(
        F.min("known").alias("t0"), F.min_by("level", "known").alias("v0"),
        F.max("known").alias("t1"), F.max_by("level", "known").alias("v1"))
    days = days.select("group", "day", *[F.last(c, ignorenulls=True).over(before).alias(f"day_{c}") for c in ("t1", "v1")],
                       *[F.first(c, ignorenulls=True).over(after).alias(f"day_{c}") for c in ("t0", "v0")])

    in_day = Window.partitionBy("group", "day").orderBy("time")
    until, since = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(0, Window.unboundedFollowing)
    near = moments.select(
        "group", "day", "time", "missing",
        *[F.last(c, ignorenulls=True).over(until).alias(f"last_{c}") for c in ("known", "level")],
        *[F.first(c, ignorenulls=True).over(since).alias(f"next_{c}") for c in ("known", "level")]).where("missing")
    near = near.join(days.withColumnRenamed("group", "g").withColumnRenamed("day", "d"),
                     F.col("group").eqNullSafe(F.col("g")) & (F.col("day") == F.col("d")), "left").select(
        F.col("group").alias("g"), F.col("time").alias("t"),
        F.coalesce("last_known", "day_t1").alias("t0"), F.coalesce("last_level", "day_v1").alias("v0"),
        F.coalesce("next_known", "day_t0").alias("t1"), F.coalesce("next_level", "day_v0").alias("v1"))

    share = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t")) / F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t1"))
    filled = (F.when(F.col("t0") == F.col("t1"), F.col("v0"))
              .otherwise(F.coalesce(F.col("v0") * (1 - share) + F.col("v1") * share, "v0", "v1")))
    wanted = rows.where("missing").select("key", "group", "time").distinct()
    return wanted.join(near.select("g", "t", filled.alias("filled")),
                       F.col("group").eqNullSafe(F.col("g")) & (F.col("time") == F.col("t"))).select(
        F.col("key").alias(key), F.col("group").alias(group), F.col("time").alias(time), "filled")

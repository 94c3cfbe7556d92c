"""Mix sources to target weights by hash thresholds found from histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import read_documents, staged, word_count

HASH_BITS = 60    # bits of the document hash that order documents within a source
BUCKET_BITS = 10  # bits resolved by one histogram


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Sources in code point order, NULL last, get ``weights`` in turn and share ``budget`` times the
    total size in proportion to them.  A target stops at ``max_repeats`` times its source's size and
    the excess goes to the others by weight, until no target is above its limit.  That ends with one
    common factor: every target is min(limit, weight * factor).
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turns = F.array(*[F.lit(float(w)) for w in weights])
    limits = sizes.withColumn("weight", F.get(turns, (F.row_number().over(order) - 1) % len(weights))).withColumn(
        "limit", max_repeats * F.col("source_size"))
    # Sources reach their limits in the order of limit / weight.  The factor if all sources before
    # one are at their limits falls from the first source on that can take it, so the largest fits.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    factor = (budget * total - full_before) / weight_left
    return (limits.withColumn("factor", factor)
            .withColumn("factor", F.max(F.when(F.col("factor") * F.col("weight") <= F.col("limit"), F.col("factor")))
                        .over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("factor") * F.col("weight"), F.col("limit")))
                    .alias("target")))


def hash_thresholds(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``copies`` and ``threshold`` to ``sources``: documents whose hash is below the threshold
    are taken ``copies + 1`` times, the others ``copies`` times.

    ``docs`` has source, size and hash.  One histogram per level sums sizes by source and hash
    bucket; the bucket in which a source's budget runs out is the only one the next level looks at.
    The search ends when that bucket is a single hash value, which is taken if that comes nearer to
    the budget.
    """
    start = sources.withColumn("copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                               .otherwise(0).cast("long"))
    state = staged(start.withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
                   .withColumn("prefix", F.lit(0).cast("long"))
                   .withColumn("threshold", F.when(F.col("left") <= 0, F.lit(0).cast("long"))),
                   "mix-level")
    for depth in range(BUCKET_BITS, HASH_BITS + 1, BUCKET_BITS):
        bits_left = HASH_BITS - depth
        open_sources = state.filter("threshold IS NULL").select(F.col("source").alias("s"), "prefix", "left")
        inside = docs.join(open_sources, F.col("source").eqNullSafe(F.col("s")) & (
            F.shiftright("hash", bits_left + BUCKET_BITS) == F.col("prefix")))
        histogram = inside.groupBy("s", F.shiftright("hash", bits_left).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"),
            F.first("left").alias("left"))
        before = F.sum("size").over(Window.partitionBy("s").orderBy("bucket")) - F.col("size")
        edge = (histogram.withColumn("before", before)
                .filter((F.col("before") <= F.col("left")) & (F.col("before") + F.col("size") > F.col("left"))))
        single = F.col("first") == F.col("last")
        take = F.col("before") + F.col("size") / 2 <= F.col("left")
        edge = edge.select("s", "bucket", (F.col("left") - F.col("before")).alias("rest"),
                           F.when(single, F.col("first") + F.when(take, 1).otherwise(0)).alias("found"))
        joined = state.join(edge, F.col("source").eqNullSafe(F.col("s")), "left")
        # A budget that no bucket exceeds takes every hash.
        passed = F.when(F.col("s").isNull(), F.lit(2 ** HASH_BITS)).otherwise(F.col("found"))
        state = staged(joined.select(
            "source", "source_size", "target", "copies", F.coalesce("rest", "left").alias("left"),
            F.coalesce("bucket", "prefix").alias("prefix"), F.coalesce("threshold", passed).alias("threshold")),
            "mix-level")
        if state.filter("threshold IS NULL").isEmpty():
            break
    return state.select("source", "source_size", "target", "copies", "threshold")


def _hash(id_col: str, text_col: str) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))), 64 - HASH_BITS)


def _with_copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the columns of ``sources`` and, by ``hash``, the number of copies to rows with a ``source``."""
    sources = sources.withColumnRenamed("source", "~source").withColumnRenamed("copies", "~copies")
    return rows.join(sources, F.col("source").eqNullSafe(F.col("~source"))).withColumn(
        "copies", F.col("~copies") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_repeats: float = 2,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan a mix: one row (id, size, source_size, target, copies) per document, and one per source.

    Sizes are words (NULL text: 0).  The choice depends on a hash of id and text alone, so reruns
    agree and a larger budget keeps all that a smaller one took.  Rows with equal id and text are
    taken together.  A NULL source is a source of its own; an empty table gives an empty plan.
    """
    rows = staged(docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                              word_count(F.col(f"`{text_col}`")).alias("size"), _hash(id_col, text_col).alias("hash")), "mix-documents")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = hash_thresholds(rows.select("source", "size", "hash"), source_targets(sizes, weights, budget, max_repeats))
    return _with_copies(rows, sources).select("id", "size", "source_size", "target", "copies"), sources


def mixed(docs: DataFrame, **options) -> DataFrame:
    """``docs`` (doc_id, text, source and any other columns) with each row as often as the mix takes it."""
    _, sources = mix(docs, **options)
    rows = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), F.col("source"), _hash("doc_id", "text").alias("hash"))
    return _with_copies(rows, sources).select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix of 1.5 times the corpus takes, with source weights 5, 2, 1 in turn."""
    plan, _ = mix(read_documents(spark, data_dir))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))

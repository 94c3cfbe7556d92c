"""Hard negatives: vectors of another label that score close to an anchor's positives, found by coordinate pruning.

Vectors lie in buckets of similar length, each with a sorted list per coordinate.  A vector can only reach a
score against an anchor if its value on each of the anchor's largest coordinates, the focus coordinates, falls
into a range.  The lists give the vectors in each range; those in all of them are scored exactly.  Whole buckets
too short for the score are never read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.llm.common import staged

ROWS = 4096            # vectors of a bucket, about
ANCHORS = 1024         # anchors compared with a bucket at a time, about
FOCUS = 3              # coordinates with a range
GLANCE = 128           # vectors scored first, to learn what the best ones reach at least
LENGTH_STEP = 0.05     # how much longer than the shortest vector of a bucket its longest one may be
MAX_LENGTH = 2.0 ** 26  # up to this length, scores are exact in double precision


def integer_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """(row, id, label, anchor, size, length, vec) for the usable rows of (id, label, anchor, v); ``vec`` holds each
    component times ``scale``, rounded down, as 32-bit integers."""
    def run(batches):
        for batch in batches:
            sizes, lengths, vectors = [], [], []
            for value in batch.column(3).to_pylist():
                vector = np.floor(np.array([np.nan if x is None else x for x in value], float) * scale)
                length = float(np.linalg.norm(vector))
                usable = length <= MAX_LENGTH  # not so for NaN and infinite components
                sizes.append(len(vector))
                lengths.append(length if usable else None)
                vectors.append(vector.astype("<i4").tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int32()), pa.array(lengths, pa.float64()),
                                              pa.array(vectors, pa.binary())], ["id", "label", "anchor", "size", "length", "vec"])

    found = rows.filter("id IS NOT NULL AND label IS NOT NULL AND v IS NOT NULL").mapInArrow(
        run, "id long, label string, anchor boolean, size int, length double, vec binary")
    return staged(found.filter("vec IS NOT NULL").withColumn("row", F.monotonically_increasing_id()), "integer-vectors")


def grouped(vectors: DataFrame, keys: list[str], rows: int, members: list[str], **more: Column) -> DataFrame:
    """Deal rows with equal ``keys`` into groups of about ``rows``: (group, keys, members, more)."""
    counts = vectors.groupBy(*keys).agg(F.ceil(F.count("*") / rows).alias("groups"))
    dealt = vectors.join(counts, keys).withColumn("part", F.pmod(F.xxhash64("row"), F.col("groups")))
    found = dealt.groupBy(*keys, "part").agg(F.collect_list(F.struct(*members)).alias("members"), *[c.alias(n) for n, c in more.items()])
    return found.withColumn("group", F.monotonically_increasing_id()).drop("part")


class Bucket:
    """Vectors of similar length, in the order of their ids, with a sorted list per coordinate."""

    def __init__(self, members: pa.StructArray):
        ids, rows = members.field("id").to_numpy(), members.field("row").to_numpy()
        order = np.lexsort((rows, ids))
        vectors = np.stack([np.frombuffer(v.as_py(), "<i4") for v in members.field("vec")])[order].astype(float)
        self.ids, self.rows, self.vectors = ids[order], rows[order], vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.top = lengths.max()
        self.units = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0)
        names: dict[str, int] = {}
        self.labels = np.array([names.setdefault(x, len(names)) for x in members.field("label").to_pylist()])[order]
        self.names = names

    def within(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """Places, in order, of the vectors that may score ``least`` or more."""
        length = np.linalg.norm(anchor)
        if least <= 0:
            return np.arange(len(self.ids))
        cosine = least / (length * self.top) if length * self.top > 0 else 2.0
        if cosine > 1 + 1e-9:
            return np.empty(0, int)
        cosine, unit = min(cosine, 1.0), anchor / length
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        spread = np.sqrt((1 - cosine ** 2) * np.maximum(0, 1 - unit[focus] ** 2)) + 1e-9
        low = np.where(unit[focus] > -cosine, cosine * unit[focus] - spread, -2)
        high = np.where(unit[focus] < cosine, cosine * unit[focus] + spread, 2)
        edges = [np.searchsorted(self.sorted[:, f], (a, b)) for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda i: edges[i][1] - edges[i][0])
        found = np.sort(self.order[edges[first][0]:edges[first][1], focus[first]])
        for i, f in enumerate(focus):
            if i != first:
                values = self.units[found, f]
                found = found[(values >= low[i]) & (values <= high[i])]
        return found

    def scores(self, anchor: np.ndarray, places: np.ndarray) -> np.ndarray:
        few = len(places) * 4 < len(self.ids)
        return (self.vectors[places] @ anchor if few else (self.vectors @ anchor)[places]).astype(np.int64)


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, equal ones in order."""
    if len(scores) > count:
        kept = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
        return kept[np.argsort(-scores[kept], kind="stable")][:count]
    return np.argsort(-scores, kind="stable")


def _search(look, names: list[str]):
    """Run ``look`` (a bucket, an anchor, its vector) over pairs of anchors and buckets; it yields rows of ``names``."""
    def run(batches):
        for batch in batches:
            rows = []
            for anchors, members in zip(batch.column(0), batch.column(1)):
                bucket = Bucket(members.values)
                for anchor in anchors.as_py():
                    vector = np.frombuffer(anchor["vec"], "<i4").astype(float)
                    rows += look(bucket, anchor, vector)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
    return run


def _first_positives(count: int):
    def look(bucket, anchor, vector):
        others = bucket.rows != anchor["row"]
        glance = bucket.scores(vector, np.flatnonzero(others[:GLANCE]))
        least = np.partition(glance, len(glance) - count)[len(glance) - count] if len(glance) >= count else -np.inf
        places = bucket.within(vector, least)
        places = places[others[places]]
        scores = bucket.scores(vector, places)
        return [(anchor["row"], anchor["id"], bucket.rows[p], bucket.ids[p], s)
                for i in best(scores, count) for p, s in [(places[i], scores[i])]]
    return look


def _first_negatives(count: int, low: int, high: int):
    def look(bucket, anchor, vector):
        positives = anchor["positives"]
        places = bucket.within(vector, min(p["score"] for p in positives) * low / 100)
        places = places[bucket.labels[places] != bucket.names.get(anchor["label"], -1)]
        scores = bucket.scores(vector, places)
        order = np.argsort(-scores, kind="stable")
        places, falling = places[order], -100 * scores[order]
        rows = []
        for p in positives:
            start, end = np.searchsorted(falling, -high * p["score"]), np.searchsorted(falling, -low * p["score"], "right")
            rows += [(anchor["row"], anchor["id"], p["row"], p["id"], p["score"], bucket.rows[places[i]], bucket.ids[places[i]],
                      -falling[i] // 100) for i in range(start, min(end, start + count))]
        return rows
    return look


def _pairs(anchors: DataFrame, buckets: DataFrame, keys: list[str], condition=None) -> DataFrame:
    """Each group of anchors with each bucket of equal ``keys``.  Groups are matched by name first, so that no key
    draws the vectors themselves into one task."""
    left = anchors.select(F.col("group").alias("anchors"), *keys, "needs")
    right = buckets.select(F.col("group").alias("bucket"), *keys, "top")
    matched = left.join(right, keys).filter("top * 1.000001 >= needs").select("anchors", "bucket")
    return (matched.join(buckets.select(F.col("group").alias("bucket"), "members"), "bucket")
            .join(anchors.select(F.col("group").alias("anchors"), F.col("members").alias("queries")), "anchors")
            .select("queries", "members"))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """Hard negatives for the anchors (rows with ``is_anchor``) among all rows.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded down;
    higher scores come first, ties by smaller id.  An anchor's positives are its first ``positives`` other rows of
    the same label.  For each of them, one row (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score) per negative: the first ``negatives`` rows of another label with a score between
    ``low_percent`` and ``high_percent`` of the positive's.

    Rows with a NULL id, label or vector, or a NULL or non-finite component take no part, nor do vectors over 2 ** 26
    long once scaled.  Vectors only meet vectors of as many components.  Rows that share an id are rows
    of their own.  An empty table gives no rows.
    """
    vectors = integer_vectors(rows.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("string").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col(f"`{vector_col}`").alias("v")), scale)
    vectors = vectors.withColumn("step", F.floor(F.log(F.greatest("length", F.lit(1.0))) / float(np.log1p(LENGTH_STEP))))
    member, top = ["row", "id", "label", "vec"], F.max("length")

    anchors = vectors.filter("anchor")
    queries = staged(grouped(anchors, ["size", "label"], ANCHORS, member, needs=F.lit(0.0)), "anchors")
    buckets = staged(grouped(vectors, ["size", "label", "step"], ROWS, member, top=top), "label-buckets")
    found = _pairs(queries, buckets, ["size", "label"]).mapInArrow(
        _search(_first_positives(positives), ["anchor", "anchor_id", "row", "id", "score"]),
        "anchor long, anchor_id long, row long, id long, score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row")
    chosen = (found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
              .filter("score >= 0")  # below zero, no score lies between the two shares
              .groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct("row", "id", "score")).alias("positives"), F.min("score").alias("least")))
    known = staged(anchors.join(chosen, "row"), "anchors-with-positives")

    needs = F.min(F.col("least") * low_percent / 100 / F.greatest("length", F.lit(1e-300)))
    queries = staged(grouped(known, ["size"], ANCHORS, [*member, "positives"], needs=needs), "anchors")
    buckets = staged(grouped(vectors, ["size", "step"], ROWS, member, top=top), "length-buckets")
    names = ["anchor", "anchor_id", "positive", "positive_id", "positive_score", "row", "negative_id", "negative_score"]
    found = _pairs(queries, buckets, ["size"]).mapInArrow(
        _search(_first_negatives(negatives, low_percent, high_percent), names), ", ".join(f"{n} long" for n in names))
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("negative_score"), "negative_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

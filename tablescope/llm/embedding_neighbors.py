"""Embedding near-duplicates by counting collisions of one-dimensional projections."""

from __future__ import annotations

from math import ceil, comb, erf, log, log2, pi, acos, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import components, local_components, staged

SEED = 11
PROJECTIONS = 16    # sorted projections per comparison
HALF_WINDOW = 2.0   # half width of a window, in standard deviations of a pair at the threshold
SORTED_HALF = 3.5   # the same on the sorted projection, which a pair must not miss: 1 in 2000 at the threshold does
BLOCK = 2048        # vectors compared at once
CELL = 1024         # vectors a cell should hold
MISSED = 0.005      # share of pairs at the threshold that no view may bring together


def views_for(size: int, threshold: float) -> tuple[int, int]:
    """Sign bits of a cell and number of views, so that pairs at the threshold share a cell in some view.

    One random hyperplane keeps a pair at angle a together with probability 1 - a / pi.
    """
    bits = max(0, ceil(log2(max(1, size) / CELL)))
    together = (1 - acos(threshold) / pi) ** bits
    return bits, 1 if not bits else ceil(log(MISSED) / log(1 - together))


def least_collisions(projections: int = PROJECTIONS, half_window: float = HALF_WINDOW, missed: float = 0.001) -> int:
    """The count that a pair at the threshold reaches but for a share of ``missed``."""
    p, tail = erf(half_window / sqrt(2)), 0.0
    for count in range(projections + 1):
        tail += comb(projections, count) * p ** count * (1 - p) ** (projections - count)
        if tail > missed:
            return count
    return projections


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of unit vectors with cosine >= threshold between a[i] and b[j].

    Both sides are projected on random lines.  On the first, sorted line only the rows of ``b`` within wide
    windows around a run of queries are looked at; on all lines, collisions with the window around each
    query are counted, and pairs with enough of them are verified in double precision.
    """
    lines = np.random.default_rng(SEED).standard_normal((a.shape[1], PROJECTIONS))
    left, right = (a @ lines), (b @ lines)
    order_a, order_b = np.argsort(left[:, 0]), np.argsort(right[:, 0])
    left, right = left[order_a].astype(np.float32), right[order_b].astype(np.float32)
    deviation = sqrt(2 - 2 * threshold)
    half, wide, least = np.float32(HALF_WINDOW * deviation), np.float32(SORTED_HALF * deviation), least_collisions()
    found_i, found_j = [np.empty(0, int)], [np.empty(0, int)]
    for start in range(0, len(left), 64):
        queries = left[start:start + 64]
        low, high = np.searchsorted(right[:, 0], [queries[0, 0] - wide, queries[-1, 0] + wide])
        hits = np.zeros((len(queries), high - low), np.uint8)
        for line in range(PROJECTIONS):
            hits += np.abs(queries[:, line, None] - right[low:high, line]) <= half
        i, j = np.nonzero(hits >= least)
        i, j = order_a[i + start], order_b[j + low]
        for part in range(0, len(i), 100_000):
            x, y = i[part:part + 100_000], j[part:part + 100_000]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
            found_i.append(x[near])
            found_j.append(y[near])
    return np.concatenate(found_i), np.concatenate(found_j)


def _compare(threshold: float):
    """Per pair of blocks: for each vector with links, how many there are and the group it falls in."""
    def vectors(block):
        block = block.values
        flat = block.field("vec")
        data = np.stack([np.frombuffer(v.as_py()) for v in flat]) if len(flat) else np.empty((0, 1))
        cells = block.field("cells")
        return (block.field("node").to_numpy(), block.field("copies").to_numpy(),
                np.array(cells.to_pylist(), np.int64).reshape(len(flat), -1), data)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                view, same = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                nodes_a, copies_a, cells_a, a = vectors(batch.column(2)[row])
                nodes_b, copies_b, cells_b, b = (nodes_a, copies_a, cells_a, a) if same else vectors(batch.column(3)[row])
                i, j = close_pairs(a, b, threshold)
                # A pair counts in the first view that brings it together, and once within a block.
                keep = ~(cells_a[i, :view] == cells_b[j, :view]).any(axis=1) & ((i < j) | (not same))
                i, j = i[keep], j[keep]
                both = np.concatenate([nodes_a, nodes_b])
                copies = np.concatenate([copies_a, copies_b])
                j = j + (0 if same else len(a))
                links = np.bincount(i, copies[j], len(both)) + np.bincount(j, copies[i], len(both))
                low = local_components(len(both), i, j)
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[some]), pa.array(links[some].astype(np.int64)), pa.array(both[low[some]])],
                    ["u", "links", "v"])
    return run


def unit_vectors(rows: DataFrame) -> DataFrame:
    """(id, vec): vectors scaled to length one, as bytes of doubles; NULL if they cannot be compared."""
    def run(batches):
        for batch in batches:
            out = []
            for value in batch.column(1).to_pylist():
                vector = np.array([np.nan if x is None else x for x in value or []], float)
                top = np.abs(vector).max(initial=0)
                usable = 0 < top < np.inf
                scaled = vector / top if usable else vector
                out.append((scaled / np.linalg.norm(scaled)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], ["id", "vec"])

    return rows.mapInArrow(run, "id long, vec binary")


def _with_cells(distinct: DataFrame, bits: int, views: int) -> DataFrame:
    """Add ``cells``: per view, the signs of ``bits`` random projections as a number."""
    def run(batches):
        for batch in batches:
            cells = []
            for value in batch.column("vec"):
                vector = np.frombuffer(value.as_py())
                lines = planes.get(len(vector))
                if lines is None:
                    lines = planes[len(vector)] = np.random.default_rng(SEED + 1).standard_normal((views * bits, len(vector)))
                signs = (lines @ vector > 0).reshape(views, bits)
                cells.append(signs @ (1 << np.arange(bits, dtype=np.int64)) if bits else np.zeros(views, np.int64))
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    planes: dict[int, np.ndarray] = {}
    return distinct.mapInArrow(run, "node long, copies long, vec binary, cells array<long>")


def near_vectors(rows: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row (id, n_links, component) per vector; two vectors are linked if their cosine is >= threshold.

    Equal vectors are compared once.  Each of several views deals the vectors into cells by the signs of
    random projections; vectors in a cell are compared by collision counting, in pairs of blocks, so a
    crowded cell is spread over tasks.  Every link found is verified; at most about half a percent of the
    pairs right at the threshold are missed, fewer of closer ones.  Only counts and one star per group
    leave a comparison, never all its pairs.

    NULL, empty and zero vectors and those with NULL or non-finite components link with nothing, nor do
    vectors of different lengths.  ``component`` is the smallest id reachable, the id itself without links.
    """
    vectors = staged(unit_vectors(rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")))
                     .withColumn("print", F.md5("vec")), "unit-vectors")
    distinct = staged(vectors.filter("vec IS NOT NULL").groupBy("print").agg(
        F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vec").alias("vec"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    bits, views = views_for(distinct.count(), threshold)
    dealt = staged(_with_cells(distinct.select("node", "copies", "vec"), bits, views), "vector-cells")
    placed = dealt.select(F.struct("node", "copies", "cells", "vec").alias("member"), F.length("vec").alias("size"),
                          F.posexplode("cells").alias("view", "cell"))
    cell = ["size", "view", "cell"]
    counts = (dealt.select(F.length("vec").alias("size"), F.posexplode("cells").alias("view", "cell"))
              .groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("blocks")))
    blocks = (placed.join(counts, cell).withColumn("block", F.pmod(F.xxhash64("member.node"), F.col("blocks")))
              .groupBy(*cell, "block").agg(F.collect_list("member").alias("members")))
    blocks = staged(blocks, "vector-blocks")
    pairs = blocks.withColumnRenamed("members", "a").join(
        blocks.select(*cell, F.col("block").alias("other"), F.col("members").alias("b")), cell).filter("block <= other")
    found = staged(pairs.select("view", (F.col("block") == F.col("other")).alias("same"), "a", "b")
                   .mapInArrow(_compare(threshold), "u long, links long, v long"), "vector-links")
    roots = components(found.select("u", "v"))
    named = (distinct.join(roots, "node", "left").join(
        found.groupBy("u").agg(F.sum("links").alias("links")).withColumnRenamed("u", "node"), "node", "left")
        .select("print", "first", F.coalesce("root", "node").alias("root"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    names = named.groupBy("root").agg(F.min("first").alias("component"))
    classes = staged(named.join(names, "root").select("print", "n_links", "component"), "vector-classes")
    return vectors.join(classes, "print", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every embedding; the first vector of a group is kept."""
    found = near_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))

"""SimHash near-duplicates: fingerprints joined with themselves by walking a binary trie in pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import (
    components, document_key, local_components, read_documents, small_batches, staged, text_bytes)

SEED = 42
STEP = 4          # bits the walk goes down at a time
NODE_SIZE = 2048  # fingerprints below a node from which on it is compared directly


def simhash(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text: bit i is set if it is set in over half of the shingle hashes.

    Shingles are runs of ``shingle`` lower-cased words with repeats; a shorter text is one shingle;
    a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """One row (id, key, fp) per document: ``document_key`` and the SimHash as a signed 64-bit integer."""
    def run(batches):
        for batch in small_batches(batches):
            prints = np.array([simhash(t, shingle) for t in text_bytes(batch.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             ["id", "key", "fp"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), document_key(id_col, text_col).alias("key"),
                       F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, "id long, key string, fp long")


def _node(fp, depth: int) -> F.Column:
    """The trie node at ``depth`` that a fingerprint lies below: its highest bits."""
    return F.shiftrightunsigned(fp, 64 - depth) if depth else F.lit(0).cast("long")


def _compare(max_bits: int):
    """Links between the fingerprints of two nodes, reduced to one star per connected group."""
    def run(batches):
        for batch in batches:
            out_u, out_v = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for left, right in zip(batch.column(0), batch.column(1)):
                a = left.values.to_numpy(zero_copy_only=False)
                b = right.values.to_numpy(zero_copy_only=False)
                i, j = np.nonzero(np.bitwise_count(a.view(np.uint64)[:, None] ^ b.view(np.uint64)) <= max_bits)
                both = np.concatenate([a, b])
                low = local_components(len(both), i, j + len(a))
                moved = np.flatnonzero(low != np.arange(len(both)))
                out_u.append(both[moved])
                out_v.append(both[low[moved]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out_u)), pa.array(np.concatenate(out_v))],
                                             ["u", "v"])
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = 2, node_size: int = NODE_SIZE) -> DataFrame:
    """Links (u, v) that connect the same distinct fingerprints as all pairs within ``max_bits`` bits do.

    ``prints`` holds distinct values in a column ``fp``.  The walk starts with the pair (root, root)
    and takes both nodes down together.  A pair is dropped as soon as its known leading bits differ
    in more than ``max_bits`` places, and compared directly once both nodes are small.  Distinct
    fingerprints part at the last bit at the latest, so no node stays large.
    """
    size = prints.count()
    pairs = prints.sparkSession.range(1).select(
        *[F.lit(v).cast("long").alias(c) for c, v in (("p", 0), ("q", 0), ("differ", 0), ("np", size), ("nq", size))])
    found = None
    for depth in range(0, 65, STEP):
        if depth:
            nodes = prints.groupBy(_node(F.col("fp"), depth).alias("node")).count()
            up = F.shiftrightunsigned("node", STEP)
            left = nodes.select(F.col("node").alias("a"), up.alias("p"), F.col("count").alias("na"))
            right = nodes.select(F.col("node").alias("b"), up.alias("q"), F.col("count").alias("nb"))
            pairs = staged(
                large.join(left, "p").join(right, "q")
                .withColumn("differ", F.col("differ") + F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(
                    F.lit(2 ** STEP - 1))))
                .filter((F.col("differ") <= max_bits) & ((F.col("p") != F.col("q")) | (F.col("a") <= F.col("b"))))
                .select(F.col("a").alias("p"), F.col("b").alias("q"), "differ",
                        F.col("na").alias("np"), F.col("nb").alias("nq")), "trie")
        small = (F.col("np") <= node_size) & (F.col("nq") <= node_size)
        ready, large = pairs.filter(small), pairs.filter(~small)
        members = _small_nodes(prints, depth, node_size)
        compared = (ready.join(members.select(F.col("node").alias("p"), F.col("fps").alias("left")), "p")
                    .join(members.select(F.col("node").alias("q"), F.col("fps").alias("right")), "q")
                    .select("left", "right").mapInArrow(_compare(max_bits), "u long, v long"))
        found = compared if found is None else found.union(compared)
        if large.isEmpty():
            return found
    return found


def _small_nodes(prints: DataFrame, depth: int, node_size: int) -> DataFrame:
    """Fingerprints listed per node, for the nodes that hold at most ``node_size`` of them."""
    keyed = prints.select(_node(F.col("fp"), depth).alias("node"), "fp")
    small = keyed.groupBy("node").count().filter(F.col("count") <= node_size).select("node")
    return keyed.join(small, "node").groupBy("node").agg(F.collect_list("fp").alias("fps"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row (id, key, fp, root, component) per document; ``root`` is one fingerprint of its group.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component`` is the
    smallest id reachable over links.  NULL and empty texts have fingerprint 0 and are linked like any
    other.  Rows with a NULL id take part but never name a component; a component of such rows only
    has a NULL name.  Repeated rows each keep their row.  An empty table gives an empty result.
    """
    rows = staged(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    prints = staged(rows.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(prints.select("fp"), max_bits))
    named = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    names = named.groupBy("root").agg(F.min("first").alias("component"))
    classes = staged(named.join(names, "root").select("fp", "root", "component"), "fingerprint-classes")
    return rows.join(classes, "fp").select("id", "key", "fp", "root", "component")


def first_of_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with one row of each near-duplicate group: that with the
    smallest id (NULL first), one of them if rows repeat."""
    found = near_duplicates(docs, shingle=shingle, max_bits=max_bits)
    keys = found.groupBy("root", "id", "key").agg(F.count("*").alias("copies"))
    kept = staged(keys.groupBy("root").agg(F.min(F.struct("id", "key", "copies")).alias("k")).select("k.key", "k.copies"),
                  "kept-documents").withColumnRenamed("key", "~key")
    keyed = docs.withColumn("~key", document_key())
    single = keyed.join(kept.filter("copies = 1").select("~key"), "~key", "left_semi")
    repeated = keyed.join(kept.filter("copies > 1").select("~key"), "~key", "left_semi").dropDuplicates(["~key"])
    return single.union(repeated).select(*[f"`{c}`" for c in docs.columns])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))

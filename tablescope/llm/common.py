"""Helpers shared by the training-data operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.session import work_path

# Words are runs of anything but ASCII white space.  bytes.split() cuts at exactly these
# characters, and bytes.lower() changes A-Z only, so Python code works on UTF-8 bytes.
WORD = r"[^\x20\x09-\x0D]+"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Cuts the lineage, so lost executors never force earlier steps to run again, and gives the
    optimizer measured sizes to choose joins by.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared(spark: SparkSession, value) -> Callable:
    """A function that gives tasks a copy of ``value``, an object of this package; they need not have the package."""
    data = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(data.value)


def word_count(text) -> F.Column:
    """Number of words in a text column, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """The texts of an Arrow column one by one as UTF-8 bytes, empty for NULL."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary of a byte-level tokenizer: printable ones for
    themselves, the others from code point 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def small_batches(batches, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices, so that what is derived from a slice stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and links (left[i], right[i]), the smallest node reachable from each."""
    labels = np.arange(size)
    while True:
        low = np.minimum(labels[left], labels[right])
        new = labels.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star step, then one small-star step."""
    around = _both_ways(links)
    lowest = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    large = around.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    large = large.filter("u != v").distinct()
    lowest = large.groupBy("u").agg(F.min("v").alias("low"))
    small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return small.filter("u != v").union(lowest.select("u", F.col("low").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (u long, v long): one row (node, root) per linked node.

    ``root`` is the smallest node of the component.  Alternates large-star and small-star steps,
    which keep the number of links and end in one star per component; the rounds grow with the
    logarithm of the largest component.  Links never leave the executors.
    """
    summary = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    current = staged(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                     .distinct(), "links")
    before = current.agg(*summary).first()
    while before[0]:
        current = staged(_star_round(current), "links")
        after = current.agg(*summary).first()
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def document_key(id_col: str = "doc_id", text_col: str = "text") -> F.Column:
    """A name for a row that outlives its place in a table: a digest of id and text, NULLs included."""
    return F.md5(F.concat(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("null")), F.lit(":"),
                          F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))


class WordHasher:
    """64-bit hashes of words, computed once per distinct word; ``clean`` maps a word to what is hashed,
    and words cleaned to nothing are left out."""

    def __init__(self, clean=None, limit: int = 500_000):
        self.clean, self.limit, self.memo = clean, limit, {}

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self.memo) > self.limit:
            self.memo.clear()
        for word in set(words).difference(self.memo):
            kept = self.clean(word) if self.clean else word
            self.memo[word] = (xxhash.xxh64_intdigest(kept) or 1) if kept else 0
        hashes = np.fromiter(map(self.memo.__getitem__, words), np.uint64, len(words))
        return hashes[hashes != 0]


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` word hashes, in constant time per run and doubling step."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    factor, total, done = 0x9E3779B97F4A7C15, None, 0
    power, width = hashes, 1
    while True:  # runs of 1, 2, 4, ... words, put together by the binary digits of length
        if length & width:
            if total is None:
                total = power
            else:
                size = len(power) - done
                total = total[:size] * np.uint64(pow(factor, width, 2 ** 64)) + power[done:]
            done += width
        if width * 2 > length:
            return total[:len(hashes) - length + 1]
        size = len(power) - width
        power = power[:size] * np.uint64(pow(factor, width, 2 ** 64)) + power[width:]
        width *= 2

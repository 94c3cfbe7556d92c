"""Benchmark decontamination by greedy string tiling, which also finds passages put in another order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import WordHasher, document_key, read_documents, run_hashes, small_batches, staged, text_bytes

TILE = 5           # words of the shortest tile, and of a seed
COVERAGE = 0.5     # share of an item's words that tiles must cover
FILTER_BITS = 26   # size of the filter that documents' seeds pass first: 8 MB whatever the benchmark's size
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def bare(word: bytes) -> bytes:
    return word.strip(PUNCTUATION)


def tile(item: np.ndarray, text: np.ndarray, shortest: int = TILE) -> np.ndarray:
    """Greedy string tiling: mark the longest common runs of free words first, down to ``shortest`` words.

    Runs of the current length are found by their Karp-Rabin hashes and compared word by word before
    they are marked; each word belongs to one tile at most.  Returns which words of ``item`` are covered.
    """
    free_item, free_text = np.ones(len(item), bool), np.isin(text, item)
    length = _longest(item, text, free_item, free_text, shortest, min(len(item), len(text)))
    while length:
        runs_item, runs_text = run_hashes(item, length), run_hashes(text, length)
        open_item = np.flatnonzero(_free_runs(free_item, length))
        open_text = np.flatnonzero(_free_runs(free_text, length))
        order = open_text[np.argsort(runs_text[open_text], kind="stable")]
        keys = runs_text[order]
        for i in open_item:
            if not free_item[i:i + length].all():
                continue
            at = np.searchsorted(keys, runs_item[i])
            while at < len(keys) and keys[at] == runs_item[i]:
                j = order[at]
                if free_text[j:j + length].all() and np.array_equal(item[i:i + length], text[j:j + length]):
                    free_item[i:i + length] = free_text[j:j + length] = False
                    break
                at += 1
        length = _longest(item, text, free_item, free_text, shortest, length - 1)
    return ~free_item


def _free_runs(free: np.ndarray, length: int) -> np.ndarray:
    """For each run of ``length`` places, whether all of it is free."""
    total = np.concatenate([[0], np.cumsum(free)])
    return total[length:] - total[:-length] == length


def _longest(item, text, free_item, free_text, shortest: int, most: int) -> int:
    """Length of the longest common free run, at most ``most``; 0 if it has under ``shortest`` words."""
    low, high = shortest - 1, most
    while low < high:  # a common run of n words holds one of n - 1
        middle = (low + high + 1) // 2
        a = run_hashes(item, middle)[_free_runs(free_item, middle)]
        b = run_hashes(text, middle)[_free_runs(free_text, middle)]
        if np.isin(a, b).any():
            low = middle
        else:
            high = middle - 1
    return low if low >= shortest else 0


def _hashed(texts: DataFrame, seeds_only_of: np.ndarray | None = None) -> DataFrame:
    """(key, words, seeds) of a table (key, text): hashes of all words, and of all runs of TILE words.

    With a filter given, only distinct seeds that pass it, and only texts with any.
    """
    def run(batches):
        hasher = WordHasher(bare)
        for batch in small_batches(batches):
            keys, words, seeds = [], [], []
            for key, text in zip(batch.column(0), text_bytes(batch.column(1))):
                hashes = hasher(text.lower().split())
                found = run_hashes(hashes, TILE)
                if passing is not None:
                    place = found >> np.uint64(64 - FILTER_BITS)
                    found = found[(passing.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0]
                    if not len(found):
                        continue
                    found = np.unique(found)
                keys.append(key.as_py())
                words.append(hashes.view(np.int64))
                seeds.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.column(0).type), pa.array(words, pa.list_(pa.int64())),
                                              pa.array(seeds, pa.list_(pa.int64()))], ["key", "words", "seeds"])

    passing = None if seeds_only_of is None else texts.sparkSession.sparkContext.broadcast(seeds_only_of)
    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(run, f"key {kind}, words array<long>, seeds array<long>")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bit set with a bit for each seed: its words are put together by Spark, at most 2 ** 20 of them."""
    place = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = seeds.groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(2 ** (FILTER_BITS - 6), np.uint64)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return bits


def _tiled(batches):
    for batch in batches:
        covered = []
        for item, text in zip(batch.column("item_words"), batch.column("words")):
            item, text = (x.values.to_numpy().view(np.uint64) for x in (item, text))
            covered.append(int(tile(item, text).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), batch.column("item"), batch.column("size"), pa.array(covered, pa.int32())],
            ["key", "item", "size", "covered"])


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                 text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs (key, item, size, covered) of documents and benchmark items of whose words ``coverage`` or more are tiled.

    ``key`` is ``document_key`` of the document.  Words are lower-cased and bare of punctuation.  Items and
    documents that share a seed of five words are joined, pairs with too few seeds for the coverage are
    dropped, and the others tiled.  Items of under five words, NULL and empty texts match nothing; equal
    rows give one pair; NULL item ids are kept.
    """
    items = staged(_hashed(benchmark.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text")))
                   .select(F.monotonically_increasing_id().alias("place"), F.col("key").alias("item"),
                           F.col("words").alias("item_words"), F.size("words").alias("size"), "seeds"), "benchmark-items")
    seeds = (items.select("place", "size", F.explode("seeds").alias("seed")).groupBy("place", "size", "seed")
             .agg(F.count("*").alias("times")))
    found = staged(_hashed(docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")),
                           seed_filter(seeds)), "seeded-documents")
    # Every tiled word lies in a shared seed, so seeds that occur n times in an item cover 5 n of its words at most.
    pairs = (found.select("key", F.explode("seeds").alias("seed")).distinct().join(seeds, "seed")
             .groupBy("key", "place").agg(F.sum("times").alias("shared"), F.first("size").alias("size"))
             .filter(F.col("shared") * TILE >= coverage * F.col("size")).select("key", "place"))
    texts = found.select("key", "words").dropDuplicates(["key"])
    tiled = (pairs.join(texts, "key").join(items.drop("seeds"), "place").select("key", "item", "size", "item_words", "words")
             .mapInArrow(_tiled, f"key string, item {items.schema['item'].dataType.simpleString()}, size int, covered int"))
    return tiled.filter(F.col("covered") >= coverage * F.col("size"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; needs doc_id and text, keeps all columns."""
    bad = staged(contaminated(docs, benchmark, coverage).select("key").distinct(), "contaminated")
    return docs.join(bad, document_key() == bad["key"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold half of a benchmark item or more, with the share of its words found."""
    docs = read_documents(spark, data_dir)
    pairs = contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))
    names = docs.select("doc_id", document_key().alias("key"))
    return pairs.join(names, "key").select("doc_id", F.col("item").alias("item_id"), F.col("size").alias("item_words"),
                                           (F.col("covered") / F.col("size")).alias("coverage"))

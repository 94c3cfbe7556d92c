"""Quality classifier: perplexity under a Kneser-Ney model of trusted text, and the passage that reads most like
toxic text, each with a limit per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import document_key, read_documents, shared, small_batches, staged, text_bytes
from tablescope.llm.ppm import Scorer, find, lowest_bytes, windows

ORDER = 4             # bytes of context
MAX_TRUSTED = 20_000  # trusted documents the model is trained on at most, and toxic ones; bounds its size
QUANTILE = 0.99       # share of trusted documents within their language's limit, before the margin
MARGIN = 1.25         # how far above that quantile the limit lies
STEADY = 200          # bytes of average text that every document is credited with, as short ones vary


def plain(text: bytes) -> bytes:
    """The bytes that are predicted: words in their own case with single spaces, and a newline as the end."""
    return b" ".join(text.split()) + b"\n"


@dataclass
class Level:
    """Contexts of one length: discounted shares of the symbols seen, and the weight of the shorter context."""
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more, from the counts of counts."""
    ones, twos, threes, fours = (max(1, int((counts == n).sum())) for n in (1, 2, 3, 4))
    y = ones / (ones + 2 * twos)
    found = np.array([0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes])
    return np.clip(found, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


class KneserNey:
    """Interpolated modified Kneser-Ney model over byte windows, as sorted arrays."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, order: int):
        """``codes``: distinct windows of ``order`` bytes and a symbol, with their counts."""
        tables = [(codes, counts)]
        for length in range(order, 0, -1):
            # A shorter window counts the distinct bytes seen before it.
            tables.append(np.unique(lowest_bytes(tables[-1][0], length), return_counts=True))
        self.levels = []
        for grams, counts in reversed(tables):
            sort = np.argsort(grams)
            grams, counts = grams[sort], counts[sort]
            contexts, first, place = np.unique(grams >> np.uint64(8), return_index=True, return_inverse=True)
            taken = discounts(counts)[np.minimum(counts, 3)]
            total = np.bincount(place, counts, len(contexts))
            self.levels.append(Level(grams, (counts - taken) / total[place], contexts,
                                     np.bincount(place, taken, len(contexts)) / total))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each symbol after its context; a symbol never seen has a share of the 256 bytes."""
        chance = np.full(len(codes), 1 / 256)
        for length, level in enumerate(self.levels):
            grams = lowest_bytes(codes, length + 1)
            context, known = find(level.contexts, grams >> np.uint64(8))
            gram, seen = find(level.grams, grams)
            if len(level.grams):
                chance = np.where(known, level.rest[context] * chance + np.where(seen, level.shares[gram], 0), chance)
        return np.log10(chance)


def train(texts: DataFrame, order: int = ORDER) -> KneserNey:
    """Train on a one-column table of texts.  Windows are counted in the tasks, summed by Spark in shards
    of the window space, and put together as one model; the number of texts must be bounded."""
    def run(batches):
        for batch in small_batches(batches, 2000):
            if batch.num_rows:
                codes, counts = np.unique(windows([plain(t) for t in text_bytes(batch.column(0))], order)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))], ["code", "n"])

    table = texts.mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    codes, counts = (table.column(c).to_numpy() for c in ("code", "n"))
    return KneserNey(codes.view(np.uint64), counts, order)


def highest_passage(ratios: np.ndarray) -> float:
    """The largest sum over a run of neighbours, 0 for no run."""
    total = np.concatenate([[0], np.cumsum(ratios)])
    return float((total - np.minimum.accumulate(total)).max())


def costs(docs: DataFrame, model: KneserNey, toxic: KneserNey | None = None) -> DataFrame:
    """(key, lang, size, cost, suspicion) for a table (key, lang, text): bytes predicted and their cost in digits.

    ``suspicion`` is by how many digits the most suspicious passage is likelier under the model ``toxic``, so a
    few words count as much in a long text as in a short one; 0 without that model.
    """
    models = [(m, m.levels[-1].grams, m.log10(m.levels[-1].grams).astype(np.float32)) for m in (model, toxic) if m]
    order, given = len(model.levels) - 1, shared(docs.sparkSession, models)

    def run(batches):
        scorer, *others = (Scorer(*m) for m in given())
        for batch in small_batches(batches, 500):
            if batch.num_rows:
                texts = [plain(t) for t in text_bytes(batch.column(2))]
                codes, starts = windows(texts, order)
                found, suspicion = scorer(codes), np.zeros(len(texts))
                for other in others:
                    suspicion = np.array([highest_passage(r) for r in np.split(other(codes) - found, starts[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array(-np.add.reduceat(found, starts)), pa.array(suspicion)], ["key", "lang", "size", "cost", "suspicion"])

    return docs.mapInArrow(run, "key string, lang string, size long, cost double, suspicion double")


def judge(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED, quantile: float = QUANTILE,
          margin: float = MARGIN, toxic: DataFrame | None = None) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text, lang): key, lang, size, perplexity and its limit, suspicion
    and its limit, accepted.

    ``trusted`` lists the doc_id of documents known to be good.  Of at most ``max_trusted`` of them, picked by
    a hash, two thirds train the model.  All other trusted documents set the limit of their language: a
    quantile of their perplexity with a margin.  A language without any, and a NULL language, gets the
    quantile over all languages; with no trusted documents at all, everything is accepted.  A NULL or
    empty text is judged as an empty one.  ``toxic`` lists documents known to be toxic; two thirds of them, at
    most ``max_trusted``, train a second model, and the passage of a document that speaks most for it against
    the first model has a limit set in the same way.  ``key`` is ``document_key``; repeated rows each keep their row.
    """
    pick = F.pmod(F.xxhash64("doc_id", F.lit("pick")), F.lit(3))
    good = trusted.select("doc_id").filter("doc_id IS NOT NULL").distinct()

    def picked(known, name):
        return staged(known.filter(pick < 2).orderBy(F.xxhash64("doc_id")).limit(max_trusted), name)

    def trained(learn):
        return train(docs.join(F.broadcast(learn), "doc_id", "left_semi").select("text"))  # max_trusted ids at most

    learn = picked(good, "trusted-documents")
    model, bad = trained(learn), None
    if toxic is not None:
        bad = trained(picked(toxic.select("doc_id").filter("doc_id IS NOT NULL").distinct(), "toxic-documents"))
        bad = bad if len(bad.levels[-1].grams) else None
    scored = staged(costs(docs.select(document_key().alias("key"), "lang", "text"), model, bad), "perplexities")
    # Only ids and keys are joined, never texts.
    keys = docs.select("doc_id", document_key().alias("key")).join(
        good.join(learn, "doc_id", "left_anti"), "doc_id", "left_semi").select("key")
    known = staged(scored.join(keys, "key", "left_semi"), "trusted-perplexities")
    average = known.agg(F.sum("cost") / F.sum("size")).first()[0] or 0.0
    perplexity = F.pow(F.lit(10.0), (F.col("cost") + STEADY * average) / (F.col("size") + STEADY))
    limit = [(F.percentile_approx(value, quantile, 10_000) * margin).alias(name)
             for value, name in ((perplexity, "limit"), (F.col("suspicion"), "suspicion_limit"))]
    overall = known.agg(*limit).first()
    limits = known.groupBy("lang").agg(*limit).filter("lang IS NOT NULL")

    def limit_of(name):
        return F.coalesce(name, F.lit(overall[name]).cast("double"), F.lit(float("inf"))).alias(name)

    return scored.withColumn("perplexity", perplexity).join(F.broadcast(limits), "lang", "left").select(
        "key", "lang", "size", "perplexity", limit_of("limit"), "suspicion", limit_of("suspicion_limit")
    ).withColumn("accepted", (F.col("perplexity") <= F.col("limit")) & (F.col("suspicion") <= F.col("suspicion_limit")))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter("quality = 1 AND toxic = 0").select("doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as toxic."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").filter("toxic = 1").select("doc_id")


def accepted(docs: DataFrame, trusted: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents whose perplexity or suspicion is above their language's limit."""
    bad = staged(judge(docs, trusted, toxic=toxic).filter("NOT accepted").select("key").distinct(), "rejected")
    return docs.join(bad, document_key() == bad["key"], "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity, suspicion, their limits, and the verdict for every document."""
    docs = read_documents(spark, data_dir)
    found = judge(docs, trusted_documents(spark, data_dir), toxic=toxic_documents(spark, data_dir)).dropDuplicates(["key"])
    return docs.select("doc_id", document_key().alias("key")).join(found, "key").drop("key")

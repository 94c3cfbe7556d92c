"""Prediction by partial matching: code length of texts under a byte-context trie learned from the corpus."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import read_documents, shared, small_batches, staged, text_bytes

ORDER = 5                # bytes of context
MAX_NODES = 2_000_000    # longest trie nodes whose costs are sent to every executor; others are joined
MAX_WORDS = 500_000      # words whose counts are sent to every executor
SLOTS = np.uint64(42)    # 64 minus the bits of a slot number in the table of direct lookups
SPREAD = np.uint64(0x9E3779B97F4A7C15)
TOGETHER = 1_000_000     # windows a task looks at together, but for larger groups


def normalized(text: bytes) -> tuple[list[bytes], bytes]:
    """The lower-cased words of a text, and the bytes that are predicted: the words with a space after
    each but the last, then a newline as the end."""
    words = text.lower().split()
    return words, b" ".join(words) + b"\n"


def windows(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text, the byte and the ``order`` bytes before it as one integer, and where
    each text starts.  Before a text stand newlines."""
    pad = b"\n" * order
    data = np.frombuffer(pad + pad.join(texts), np.uint8)
    codes = np.zeros(len(data) - order, np.uint64)
    for i in range(order + 1):
        codes = (codes << np.uint64(8)) | data[i:len(data) - order + i]
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths + order)[:-1]]).astype(np.int64)
    inside = np.ones(len(codes), bool)
    for i in range(order):  # the padding between texts is not predicted
        inside[starts[1:] - 1 - i] = False
    return codes[inside], np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def lowest_bytes(codes, count: int):
    return codes & np.uint64(2 ** (8 * count) - 1)


@dataclass
class Level:
    """Contexts of one length and the symbols seen after them."""
    grams: np.ndarray      # sorted context-and-symbol codes
    counts: np.ndarray
    contexts: np.ndarray   # sorted context codes
    total: np.ndarray      # occurrences per context
    symbols: np.ndarray    # distinct symbols per context
    shorter: np.ndarray    # occurrences of the same symbols after the context without its first byte


def find(table: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(codes), int), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return at, table[at] == codes


class Trie:
    """A byte-context trie as sorted arrays, one level per context length."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]], base: Trie | None = None):
        """``tables[k]``: codes of k context bytes and a symbol, with counts; k goes on from the levels of ``base``."""
        self.levels: list[Level] = list(base.levels) if base else []
        for order, (codes, counts) in enumerate(tables, len(self.levels)):
            sort = np.argsort(codes)
            grams, counts = codes[sort], counts[sort].astype(float)
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            sums = (lambda x: np.add.reduceat(x, first) if len(x) else x)
            shorter = np.zeros(len(grams))
            if order:
                at, known = find(self.levels[-1].grams, lowest_bytes(grams, order))
                shorter[known] = self.levels[-1].counts[at[known]]
            self.levels.append(Level(grams, counts, contexts, sums(counts), sums(np.ones(len(grams))), sums(shorter)))

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Log probability of each symbol after its context.

        From the longest context down, a symbol seen there takes its share of the counts less one half;
        otherwise the coder escapes, which has one half for each distinct symbol.  Symbols seen in a
        longer context are excluded from the counts of the shorter ones.
        """
        result, open_ = np.zeros(len(codes)), np.ones(len(codes), bool)
        gone_total, gone_symbols = np.zeros(len(codes)), np.zeros(len(codes))
        for order in range(len(self.levels) - 1, -1, -1):
            level, grams = self.levels[order], lowest_bytes(codes, order + 1)
            if not len(level.grams):
                continue
            context, known = find(level.contexts, grams >> np.uint64(8))
            live = np.flatnonzero(open_ & known)
            context = context[live]
            symbols = level.symbols[context] - gone_symbols[live]
            space = level.total[context] - gone_total[live]
            gram, seen = find(level.grams, grams[live])
            choice = np.where(seen, level.counts[gram] - 0.5, symbols / 2)
            useful = symbols > 0  # with all symbols excluded, the escape is certain
            result[live[useful]] += np.log10(choice[useful] / space[useful])
            open_[live[seen]] = False
            gone_total[live], gone_symbols[live] = level.shorter[context], level.symbols[context]
        alphabet = self.levels[0].symbols.sum() if self.levels else 0
        result[open_] -= np.log10(256 - alphabet)
        return result


class Lookup:
    """Costs of windows in a table of slots; of the windows that share a slot, the last one is held."""

    def __init__(self, codes: np.ndarray, costs: np.ndarray):
        self.keys = np.full(1 << int(64 - SLOTS), 2 ** 64 - 1, np.uint64)
        self.costs = np.zeros(len(self.keys), costs.dtype)
        slots = (codes * SPREAD) >> SLOTS
        self.keys[slots], self.costs[slots] = codes, costs

    def __call__(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each code, and the places of those that are not held."""
        slots = (codes * SPREAD) >> SLOTS
        return self.costs[slots].astype(float), np.flatnonzero(self.keys[slots] != codes)


class Scorer:
    """Scores windows with a trie; the costs of its longest nodes are looked up directly."""

    def __init__(self, trie: Trie, codes: np.ndarray, costs: np.ndarray):
        self.trie, self.lookup = trie, Lookup(codes, costs)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        """The log probability of each window."""
        costs, rest = self.lookup(codes)
        distinct, place = np.unique(codes[rest], return_inverse=True)
        costs[rest] = self.trie.log10(distinct)[place]
        return costs


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.concatenate([c for c, _ in parts])
    sort = np.argsort(codes, kind="stable")
    codes, first = np.unique(codes[sort], return_index=True)
    return codes, np.add.reduceat(np.concatenate([n for _, n in parts])[sort], first)


def gram_counts(texts: DataFrame, order: int) -> DataFrame:
    """Count windows of ``order`` + 1 bytes over a one-column table of texts: (code, n), one row or more per window."""
    def run(batches):
        parts, size = [], 0
        for batch in small_batches(batches, 1000):
            if batch.num_rows:
                codes, _ = windows([normalized(t)[1] for t in text_bytes(batch.column(0))], order)
                parts.append(np.unique(codes, return_counts=True))
                size += len(parts[-1][0])
            if size > 4_000_000:
                parts = [_merged(parts)]
                size = 0
        if parts:
            codes, counts = _merged(parts)
            for i in range(0, len(codes), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(codes[i:i + 100_000].view(np.int64)),
                                                  pa.array(counts[i:i + 100_000].astype(np.int64))], ["code", "n"])

    return texts.mapInArrow(run, "code long, n long")


def word_counts(texts: DataFrame) -> DataFrame:
    """Count words over a one-column table of texts: (word as XXH64, n), combined in the tasks."""
    def run(batches):
        counts: Counter[bytes] = Counter()

        def rows():
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, counts), np.uint64, len(counts)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in small_batches(batches, 1000):
            for text in text_bytes(batch.column(0)):
                counts.update(text.lower().split())
            if len(counts) > 500_000:
                yield rows()
                counts.clear()
        yield rows()

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows of highest ``n``, at most ``limit`` of them: all rows above a threshold read off a histogram."""
    step = F.floor(F.log2("n") * 16)
    histogram = counts.groupBy(step.alias("step")).count().collect()
    kept, least = 0, None
    for row in sorted(histogram, reverse=True):
        kept += row["count"]
        if kept > limit:
            break
        least = row["step"]
    return counts.filter(step >= least) if least is not None else counts.limit(0)


def shorter_counts(codes: np.ndarray, counts: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each of ``orders``, the distinct codes of that many context bytes and a symbol, with summed counts."""
    tables = []
    for order in orders:
        found, place = np.unique(lowest_bytes(codes, order + 1), return_inverse=True)
        tables.append((found, np.bincount(place, counts, len(found))))
    return tables


def window_costs(counted: DataFrame, order: int = ORDER) -> DataFrame:
    """(code, n, cost) for a table (code, n, learned) of distinct windows: log10 probabilities under the whole trie.

    The trie of all windows with a count of ``learned`` is never put together in one place.  Its levels of short
    contexts go to every task.  Longer contexts that end in the same bytes are dealt to the same task, which
    then has every count that the costs of its windows depend on.  With three such bytes of the five, neither
    the shared levels nor a group can have more than 2 ** 24 rows, whatever the size of the corpus.
    """
    ending = (order + 1) // 2
    short = (counted.filter("learned > 0").groupBy(F.expr(f"code & {2 ** (8 * ending) - 1}").alias("code"))
             .agg(F.sum("learned").alias("n")).toArrow())
    base = shared(counted.sparkSession, Trie(shorter_counts(
        short.column("code").to_numpy().view(np.uint64), short.column("n").to_numpy(), range(ending))))

    def priced(parts, short):
        codes, uses, learned = (np.concatenate(column) for column in zip(*parts))
        known = learned > 0
        trie = Trie(shorter_counts(codes[known], learned[known], range(ending, order + 1)), short)
        costs = trie.log10(codes)
        for i in range(0, len(codes), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(x[i:i + 100_000]) for x in (codes.view(np.int64), uses, costs)],
                                             ["code", "n", "cost"])

    def run(batches):
        parts, size, short = [], 0, base()
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, uses, learned = (column.to_numpy() for column in batch.columns)
            codes = codes.view(np.uint64)
            group = lowest_bytes(codes >> np.uint64(8), ending)
            cut = int(np.searchsorted(group, group[-1]))  # where the last group of the batch begins
            if cut and size > TOGETHER:
                yield from priced([*parts, (codes[:cut], uses[:cut], learned[:cut])], short)
                codes, uses, learned = codes[cut:], uses[cut:], learned[cut:]
                parts, size = [], 0
            parts.append((codes, uses, learned))
            size += len(codes)
        if parts:
            yield from priced(parts, short)

    group = F.expr(f"shiftright(code, 8) & {2 ** (8 * ending) - 1}")
    return (counted.select("code", "n", "learned").repartition(group).sortWithinPartitions(group)
            .mapInArrow(run, "code long, n long, cost double"))


def score(docs: DataFrame, learn_from, order: int = ORDER, max_nodes: int = MAX_NODES, max_words: int = MAX_WORDS,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score all documents with models learned from the rows for which ``learn_from`` (a column) is true.

    One row per document: id, learned, n_tokens (words and one end), n_known (tokens seen in
    learning), train_tokens, base_score (log10 probability under word counts with one added) and
    score (log10 probability of the lower-cased words under the trie).  NULL and empty texts are just an
    end; repeated rows each keep their row; a NULL ``learn_from`` counts as false.

    Counts of frequent words and costs of frequent windows, two bounded tables, go to every executor; the
    other words and windows of a document are joined with theirs, and as none of them is frequent, no task
    gets too many.  ``max_nodes`` and ``max_words`` bound these tables and do not change the scores.
    """
    spark = docs.sparkSession
    learned = F.coalesce(learn_from, F.lit(False))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), learned.alias("learned"), F.col(text_col).alias("text"))
    training = rows.filter("learned").select("text")
    counted = staged(gram_counts(training, order).withColumn("learned", F.col("n"))
                     .union(gram_counts(rows.filter("NOT learned").select("text"), order).withColumn("learned", F.lit(0)))
                     .groupBy("code").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")), "byte-windows")
    costs = staged(window_costs(counted, order), "window-costs")
    counts = staged(word_counts(training), "word-counts")
    ends = training.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = most_frequent(counts, max_words).toArrow().sort_by("word")
    common = most_frequent(costs, max_nodes).toArrow().sort_by("code")
    tables = spark.sparkContext.broadcast((
        common.column("code").to_numpy().view(np.uint64), common.column("cost").to_numpy(),
        np.argsort(common.column("n").to_numpy()), frequent.column("word").to_numpy(), frequent.column("n").to_numpy()))

    def run(batches):
        top, prices, by_use, words, numbers = tables.value
        lookup, memo = Lookup(top[by_use], prices[by_use]), {}
        for batch in small_batches(batches, 300):
            if not batch.num_rows:
                continue
            split, texts = zip(*map(normalized, text_bytes(batch.column(2))))
            new = list(set().union(*split).difference(memo))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, new), np.uint64, len(new)).view(np.int64)
            at, known = find(words, hashes)
            memo.update(zip(new, np.where(known, numbers[at] if len(numbers) else 0, 0).tolist()))
            sums, seen, rare = [], [], []
            for ws in split:
                found = np.fromiter(map(memo.__getitem__, ws), np.int64, len(ws))
                sums.append(float(np.log10(found + 1).sum()))
                seen.append(int(np.count_nonzero(found)))
                rare.append([xxhash.xxh64_intdigest(ws[i]) for i in np.flatnonzero(found == 0)])
            if len(memo) > 500_000:
                memo.clear()
            flat = np.array([h for hs in rare for h in hs], np.uint64).view(np.int64)
            edges = np.concatenate([[0], np.cumsum([len(hs) for hs in rare])]).astype(np.int32)
            codes, starts = windows(texts, order)
            found, rest = lookup(codes)
            at, known = find(top, codes[rest])
            found[rest[known]] = prices[at[known]]
            far = rest[~known]
            found[far] = 0
            far_edges = np.searchsorted(far, [*starts, len(codes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(ws) + 1 for ws in split], pa.int64()), pa.array(seen, pa.int64()),
                 pa.array(sums), pa.array(np.add.reduceat(found, starts)), pa.ListArray.from_arrays(edges, pa.array(flat)),
                 pa.ListArray.from_arrays(far_edges, pa.array(codes[far].view(np.int64)))],
                ["id", "learned", "n_tokens", "seen", "sum", "score", "rare", "far"])

    scored = staged(rows.mapInArrow(run, "id long, learned boolean, n_tokens long, seen long, sum double, score double, "
                                         "rare array<long>, far array<long>").withColumn("row", F.monotonically_increasing_id()), "ppm-scores")
    others = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
              .agg(F.count("*").alias("more_seen"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    windows_left = (scored.select("row", F.explode("far").alias("code")).join(costs.select("code", "cost"), "code").groupBy("row")
                    .agg(F.sum("cost").alias("more_score")))
    # The end is a token too, as frequent as there are texts.
    floor = float(np.log10(total + distinct + 1))
    return scored.drop("rare", "far").join(others, "row", "left").join(windows_left, "row", "left").select(
        "id", "learned", "n_tokens",
        (F.col("seen") + F.coalesce("more_seen", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("sum") + F.coalesce("more", F.lit(0.0)) + float(np.log10(ends + 1)) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in seven, by a checksum of its id, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(read_documents(spark, data_dir), ~held_out).withColumn("held_out", ~F.col("learned")).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")

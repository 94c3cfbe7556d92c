"""Line de-duplication: an exact set-similarity join of lines; later matches are removed."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.llm.common import read_documents, small_batches, staged, text_bytes

SIMILARITY = Fraction(4, 5)
SLOT_BITS = 20  # first bits of a word's hash, by which its rarity is looked up
HASH_BITS = 31  # further bits that tell words apart
MOST_LINES = 1 << (64 - SLOT_BITS - HASH_BITS)  # lines whose words are sorted together
MAX_SORTED = 2 ** 20 - 1  # sizes up to this one are sorted by Spark, greater ones in the tasks
LONG_WORD = 1024  # letters
LETTERS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)  # the first n letters of eight
FIRST_OTHERS = 4  # sets compared at first with each set under a key; the rest follow only for sets that none of them settles
HOT_COUNT = 100_000  # sets that share a word more frequent than this are told apart by one more word
PARITY = ["parity", "parity_2"]  # 64 bits each
LINE = f"id long, print long, line int, set long, size int, {' long, '.join(PARITY)} long, prefix array<long>"


def shared_words(size, other, similarity: Fraction = SIMILARITY):
    """The words two sets of these sizes must share to be similar enough."""
    return -(-(size + other) * similarity.numerator // (similarity.numerator + similarity.denominator))


def prefix_keys(words: np.ndarray, owner: np.ndarray, place: np.ndarray, length: np.ndarray, hot: int) -> tuple[np.ndarray, np.ndarray]:
    """What sets are found by: the first words of each in order of rarity, with their place in the low byte, and the owners.

    ``words`` holds the words of one set after another, ``owner`` and ``place`` their set and place in it, and ``length``
    how many of its words each set is found by.  A word from ``hot`` on is joined with each word after it, one word
    further than that.  Similar sets whose rarest common word is hot also share the next common one, and it lies that near.
    """
    low = np.minimum(place, 255).astype(np.uint64)  # a lower place only weakens the positional filter
    first = place < length[owner]
    cool, at, step = np.flatnonzero(first & (words < hot)), np.flatnonzero(first & (words >= hot)), 1
    keys, owners = [words[cool] & ~np.uint64(255) | low[cool]], [owner[cool]]
    while len(at := at[(at + step < len(words)) & (place[at] + step <= length[owner[at]])]):
        at = at[owner[at + step] == owner[at]]
        keys.append(words[at] * np.uint64(0x9E3779B97F4A7C15) + words[at + step] & ~np.uint64(255) | low[at])
        owners.append(owner[at])
        step += 1
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(keys)[order], owners[order]


def _mixed(codes: np.ndarray) -> np.ndarray:
    """Codes spread over 64 bits, so that the sum over a set names it."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        codes = (codes ^ (codes >> np.uint64(shift))) * np.uint64(factor)
    return codes ^ (codes >> np.uint64(31))


def line_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all texts in order; and for each line its text, its number there and
    how many words it has."""
    data = b"\n".join((b"", *texts, b" " * 8)).lower()
    letters = np.frombuffer(data, np.uint8)
    white = (letters - np.uint8(9) < 5) | (letters == 32)
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    start, length = edges[::2], edges[1::2] - edges[::2]
    # Eight letters at a time; words of very many letters one by one.
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = _mixed(eights[start] & LETTERS[np.minimum(length, 8)] ^ (length.astype(np.uint64) << np.uint64(56)))
    at, done = np.flatnonzero((length > 8) & (length <= LONG_WORD)), 8
    while len(at):
        hashes[at] = _mixed(hashes[at] + (eights[start[at] + done] & LETTERS[np.minimum(length[at] - done, 8)]))
        done += 8
        at = at[length[at] > done]
    for i in np.flatnonzero(length > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[start[i]:start[i] + length[i]])
    breaks = np.flatnonzero(letters == 10)
    first = np.searchsorted(breaks, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return hashes, text, np.arange(len(text)) - first[text], np.diff(np.searchsorted(start, breaks))


def word_ranks(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The places of all slots of words in order of rarity, and how often words of each slot occur.

    The first bits of a word's hash are its slot, so the table has one size whatever the number of words.  Slots that a
    task meets once only are left out of its counts.
    """
    def run(batches):
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in small_batches(batches, 1000):
            slots = line_words(list(text_bytes(batch.column(0))))[0] >> np.uint64(64 - SLOT_BITS)
            total += np.bincount(slots.view(np.int64), minlength=len(total))
        slots = np.flatnonzero(total > 1)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    found = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[found.column("slot").to_numpy()] = found.column("n").to_numpy()
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks, counts


def line_sets(docs: DataFrame, similarity: Fraction = SIMILARITY, hot_count: int = HOT_COUNT) -> DataFrame:
    """One row per line with words of a table (id, print, text).

    ``set`` names the line's set of lower-cased words and ``size`` counts them.  ``prefix`` holds the keys of
    its rarest words: two similar sets share one.  Each task gives it at the first place where it meets the set, and
    again where it meets the set at an earlier one; it is empty for sets so small that only equal ones are similar.
    Each word flips one bit of the ``PARITY`` columns, so sets differ in at least as many words as bits.
    Any one order of all words gives the same result; rarity makes it fast.
    """
    ranks, counts = word_ranks(docs)
    # Up to a similarity of one half, sets may be similar by one common word alone.
    hot = np.uint64(int((counts <= hot_count).sum()) << HASH_BITS if 2 * similarity > 1 else 2 ** 64 - 1)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    word_bits = np.uint64(SLOT_BITS + HASH_BITS)

    def run(batches):
        ranks, known = shared.value, {}
        for batch in small_batches(batches, 300):
            hashes, text, number, length = line_words(list(text_bytes(batch.column(2))))
            codes = ranks[hashes >> np.uint64(64 - SLOT_BITS)] << np.uint64(HASH_BITS) | hashes & np.uint64(2 ** HASH_BITS - 1)
            lines, ends = np.flatnonzero(length), np.append(0, np.cumsum(length[length > 0]))
            ids = batch.column(0).to_pylist()
            for begin in range(0, len(lines), MOST_LINES):
                part = lines[begin:begin + MOST_LINES]
                # Sorted by line, then by rarity; the line stands above the bits of the word.
                words = np.repeat(np.arange(len(part), dtype=np.uint64), length[part]) << word_bits
                words = np.sort(words | codes[ends[begin]:ends[begin + len(part)]])
                words = words[np.append(True, words[1:] != words[:-1])]
                owner = (words >> word_bits).view(np.int64)
                words &= np.uint64((1 << int(word_bits)) - 1)
                size = np.bincount(owner)
                start = np.cumsum(size) - size
                name = np.add.reduceat(_mixed(words), start).view(np.int64)
                given = size * (similarity.denominator - similarity.numerator) >= similarity.numerator
                row, place = text[part], number[part]
                for line in np.flatnonzero(given).tolist():
                    this, at = int(name[line]), (ids[row[line]], place[line])
                    if this in known and known[this] <= at:
                        given[line] = False
                    else:
                        known[this] = at
                bit, column = np.uint64(1) << (words & np.uint64(63)), (words >> np.uint64(6)) % np.uint64(len(PARITY))
                parity = [np.where(given, np.bitwise_xor.reduceat(bit * (column == i), start), 0) for i in range(len(PARITY))]
                found_by = np.where(given, size - -(-size * similarity.numerator // similarity.denominator) + 1, 0)
                keys, owners = prefix_keys(words, owner, np.arange(len(words)) - start[owner], found_by, hot)
                offsets = np.append(0, np.cumsum(np.bincount(owners, minlength=len(size))))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(place, pa.int32()),
                     pa.array(name), pa.array(size, pa.int32()), *(pa.array(p.view(np.int64)) for p in parity), lists],
                    ["id", "print", "line", "set", "size", *PARITY, "prefix"])
            if len(known) > 1_000_000:
                known.clear()

    return docs.select("id", "print", "text").mapInArrow(run, LINE)


def _candidates(similarity: Fraction, every: bool):
    """Compare sets (key, set, size, id, line, open, parity...), sorted by word and size as ``candidate_pairs`` does.

    Pairs (set, other) under a word, ``other`` the earlier one, pass the length filter, the positional one (the words
    from the shared one on must suffice) and the parity one.  With ``every``, all pairs whose ``set`` is open are
    given; else for each set the pairs with the earliest other one and with the ``FIRST_OTHERS`` of nearest size, and in
    ``more`` whether there were others.
    Memory holds only sets of one key whose sizes still allow a match.
    """
    top, bottom = similarity.numerator, similarity.denominator

    def compare(chunk, old):
        key, name, size, doc, line, is_open, *parity = chunk
        parity = [p.view(np.uint64) for p in parity]  # of a negative number, numpy counts the bits of its absolute value
        turn = np.empty(len(key), np.int64)
        turn[np.lexsort((name, line, doc))] = np.arange(len(key))
        lead, met = np.full(len(key), len(key)), np.zeros(len(key), np.int64)
        left = size - (key & 255)
        word, right, step, nearest = key << 12 >> 20, np.arange(old, len(key)), 1, []
        while True:
            right = right[right >= step]
            near = (word[right - step] == word[right]) & (size[right - step] * bottom >= size[right] * top)
            right = right[near]
            if not len(right):
                break
            a, b = right - step, right
            total = size[a] + size[b]
            need = shared_words(size[a], size[b], similarity)
            hit = np.minimum(left[a], left[b]) >= need
            a, b, most = a[hit], b[hit], (total - 2 * need)[hit]
            hit = sum(np.bitwise_count(p[a] ^ p[b]).astype(int) for p in parity) <= most
            a, b = a[hit], b[hit]
            for later, earlier in ((b, a), (a, b)):
                kept = turn[earlier] < turn[later]
                later, earlier = later[kept], earlier[kept]
                if every:
                    kept = is_open[later]
                    if kept.any():
                        yield name[later[kept]], name[earlier[kept]], np.zeros(kept.sum(), bool), word[later[kept]]
                else:
                    lead[later] = np.minimum(lead[later], turn[earlier])
                    first = met[later] < FIRST_OTHERS
                    nearest.append((later[first], earlier[first]))
                    met[later] += 1
            step += 1
        found = np.flatnonzero(met)
        if len(found):
            # Beyond the nearest ones, the earliest other one is given too.
            far = found[met[found] > FIRST_OTHERS]
            later, earlier = map(np.concatenate, zip(*nearest, (far, np.argsort(turn)[lead[far]])))
            yield name[later], name[earlier], met[later] > FIRST_OTHERS, word[later]

    def run(batches):
        kept, waiting = None, []

        def flush(end):
            nonlocal kept, waiting
            new = [np.concatenate(c) for c in zip(*waiting)]
            order = new[0] << 12 >> 20 << 20 | np.minimum(new[2], MAX_SORTED)
            # Rows that tie with the last one wait for the others that do.
            ready = len(order) if end else np.searchsorted(order, order[-1])
            waiting = [[c[ready:] for c in new]]
            if not ready:
                return
            name, size, doc, line = (c[:ready] for c in new[1:5])
            sort = np.lexsort((line, doc, name, size, order[:ready] >> 20))
            old = len(kept[0]) if kept else 0
            chunk = [np.concatenate([k, c[sort]]) for k, c in zip(kept or [c[:0] for c in new], new)]
            word, name, size = chunk[0] << 12 >> 20, chunk[1], chunk[2]
            # A set that several tasks have met counts at its first place.
            fresh = np.append(True, (word[1:] != word[:-1]) | (name[1:] != name[:-1]))
            fresh[:old] = True
            last = (word == word[-1]) & (size * bottom >= size[-1] * top)
            for columns in compare([c[fresh] for c in chunk], old):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["set", "other", "more", "word"])
            kept = [c[fresh & last] for c in chunk]

        held = 0
        for batch in batches:
            if batch.num_rows:
                waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                if sum(len(w[0]) for w in waiting) >= 100_000 + held:
                    yield from flush(False)
                    held = len(waiting[0][0])
        if waiting:
            yield from flush(True)
    return run


def _word() -> F.Column:
    """The word of a ``key``: all but its low byte, as far as it fits above a size."""
    return F.shiftright(F.shiftleft("key", 12), 20)


def candidate_pairs(keys: DataFrame, similarity: Fraction, every: bool) -> DataFrame:
    """(set, other, more, word) for a table (key, set, size, id, line, open) of sets by key, with one or more of the ``PARITY``
    columns; one shuffle, by key."""
    # One number to sort by is much faster than several columns.
    order = F.shiftleft(_word(), 20).bitwiseOR(F.least(F.col("size").cast("long"), F.lit(MAX_SORTED)))
    return (keys.select("key", "set", F.col("size").cast("long"), "id", F.col("line").cast("long"), "open", *(c for c in PARITY if c in keys.columns))
            .repartition(_word()).sortWithinPartitions(order)
            .mapInArrow(_candidates(similarity, every), "set long, other long, more boolean, word long"))


def _similar(similarity: Fraction):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(text_bytes(batch.column("text")), text_bytes(batch.column("other_text"))):
                a, b = set(a.lower().split()), set(b.lower().split())
                keep.append(len(a & b) * similarity.denominator >= len(a | b) * similarity.numerator)
            yield batch.select(["set"]).filter(pa.array(keep, pa.bool_()))
    return run


def verified(pairs: DataFrame, firsts: DataFrame, docs: DataFrame, similarity: Fraction) -> DataFrame:
    """The sets of ``pairs`` (set, other) whose Jaccard similarity, of the lines themselves, is high enough."""
    needed = pairs.select("set").union(pairs.select("other")).distinct()
    places = staged(firsts.join(needed, "set").groupBy("id", "print").agg(
        F.collect_list(F.struct("set", "line")).alias("lines")), "compared-places")
    lines = staged(docs.join(places, ["id", "print"])
                   .select(F.split("text", "\n").alias("text"), F.explode("lines").alias("l"))
                   .select("l.set", F.get("text", F.col("l.line")).alias("text")).dropDuplicates(["set"]), "compared-lines")
    other = lines.select(F.col("set").alias("other"), F.col("text").alias("other_text"))
    return staged(pairs.join(lines, "set").join(other, "other").select("set", "text", "other_text")
                  .mapInArrow(_similar(similarity), "set long").distinct(), "later-sets")


def later_sets(lines: DataFrame, firsts: DataFrame, docs: DataFrame, similarity: Fraction = SIMILARITY) -> DataFrame:
    """The sets that are similar to another set which begins at an earlier place.

    Each set is first compared with a few candidates under each of its keys, the earliest among them, which settles the
    many variants of a line that is copied a lot; only sets that are still open are compared with all, under those of
    their keys that had more candidates.
    """
    sets = lines.filter(F.size("prefix") > 0)
    keys = sets.select(F.explode("prefix").alias("key"), "set", "size", "id", "line", *PARITY)
    found = staged(candidate_pairs(keys.withColumn("open", F.lit(False)), similarity, every=False)
                   .select("set", "other", F.when(F.col("more"), F.col("word")).alias("word")).distinct(), "line-pairs")
    settled = verified(found.select("set", "other").distinct(), firsts, docs, similarity)
    still_open = staged(found.filter("word is not null").select("set", "word").distinct().join(settled, "set", "left_anti"), "open-sets")
    if still_open.isEmpty():
        return settled
    again = (keys.withColumn("word", _word()).join(staged(still_open.select("word").distinct(), "open-words"), "word", "left_semi")
             .join(still_open.withColumn("open", F.lit(True)), ["set", "word"], "left").fillna(False, ["open"]))
    rest = staged(candidate_pairs(again, similarity, every=True).select("set", "other").distinct(), "line-pairs")
    return settled.union(verified(rest, firsts, docs, similarity))


def drop_repeated_lines(docs: DataFrame, similarity: Fraction = SIMILARITY, id_col: str = "doc_id",
                        text_col: str = "text", hot_count: int = HOT_COUNT) -> DataFrame:
    """``docs`` with the later ones of similar lines cut from the text, and columns n_lines and n_removed.

    A line goes if an earlier one, by id (NULL first) and line number, has a set of words with a Jaccard similarity
    of ``similarity`` or more.  Lines that tie, in rows that share an id, are put in order by hash.  Lines without words stay.  Rows with equal id and text are
    treated alike; a NULL text stays NULL.  An empty table stays empty.  Columns of ``docs`` that are called n_lines or
    n_removed are replaced.
    """
    first_id = -2 ** 63
    keyed = docs.withColumns({"~id": F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(first_id)),
                              "~print": F.xxhash64(F.col(f"`{text_col}`"))})
    texts = keyed.select(F.col("~id").alias("id"), F.col("~print").alias("print"), F.col(f"`{text_col}`").alias("text"))
    lines = staged(line_sets(texts, similarity, hot_count=hot_count), "lines")
    firsts = staged(lines.groupBy("set").agg(F.min(F.struct("id", "line", "print")).alias("first"))
                    .select("set", "first.*"), "first-lines")
    later = later_sets(lines, firsts, texts, similarity).withColumn("later", F.lit(True))
    firsts = firsts.join(later, "set", "left").select("set", F.struct("id", "line", "print").alias("first"), "later")
    gone = (lines.select("id", "print", "line", "set").join(firsts, "set")
            .filter(F.col("later") | (F.struct("id", "line", "print") != F.col("first")))
            .groupBy(F.col("id").alias("~id"), F.col("print").alias("~print")).agg(F.collect_set("line").alias("~gone")))
    parts = F.split(F.col(f"`{text_col}`"), "\n")
    kept = F.filter(parts, lambda _, i: ~F.array_contains("~gone", i))
    return keyed.join(staged(gone, "removed-lines"), ["~id", "~print"], "left").select(
        *[F.when(F.col("~gone").isNull(), F.col(f"`{c}`")).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(f"`{c}`")
          for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size(parts), F.lit(0)).alias("n_lines"), F.coalesce(F.size("~gone"), F.lit(0)).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that came before in the corpus."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))

"""Periodic runs: stretches of text that repeat a phrase over and over, found with a suffix automaton.

The automaton holds every phrase of a text; its links form a tree in which the phrases that end at a word lie on
one path.  Word by word, that path is recoloured with the word's place, as the access operation of a link-cut
tree does.  A segment of the path in one older colour tells where its phrases last ended.  If that is nearer than
they are long, the phrase and its last occurrence make a square, and the squares of a period that follow
each other are one run.  All links are known before the first access, so the segments lie on heavy paths and
need no rebalancing; recolouring takes a logarithmic number of steps per word on average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.llm.common import small_batches, text_bytes

REPEATS = 4   # how often a phrase must follow itself
SHORTEST = 6  # words of the shortest run
RUN = "struct<start:long,length:long,period:long>"


def automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: each state's link and longest phrase, and the state of each prefix."""
    step: list[dict[int, int]] = [{}]
    link, longest, prefixes, last = [-1], [0], [], 0
    for word in words:
        new = len(link)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in step[state]:
            step[state][word] = new
            state = link[state]
        if state >= 0:
            target = step[state][word]
            if longest[target] != longest[state] + 1:  # the shorter phrases of the target become a state of their own
                copy = len(link)
                step.append(step[target].copy())
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = copy
                while state >= 0 and step[state].get(word) == target:
                    step[state][word] = copy
                    state = link[state]
                target = copy
            link[new] = target
        prefixes.append(new)
        last = new
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """Divide the tree of links into paths down to the largest subtree; each state's path is named by its top."""
    order = np.argsort(longest, kind="stable").tolist()  # parents come first
    below, heavy, top = [1] * len(link), [-1] * len(link), list(range(len(link)))
    for state in reversed(order[1:]):
        parent = link[state]
        below[parent] += below[state]
        if heavy[parent] < 0 or below[state] > below[heavy[parent]]:
            heavy[parent] = state
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def repetitions(words: list[int], repeats: int = 2) -> list[tuple[int, int, int]]:
    """All maximal runs (start, length, smallest period) of ``words`` in which the period fits ``repeats`` times, 2 at least."""
    link, longest, prefixes = automaton(words)
    top = heavy_paths(link, longest)
    # Per path, its segments of one colour from the deepest to the highest: (longest phrase, place it last ended).
    segments: list[list[tuple[int, int]] | None] = [None] * len(link)
    current: dict[int, list[int]] = {}  # period: start and end of the latest run
    runs = []
    for place, state in enumerate(prefixes):
        while state > 0:
            reach, head = longest[state], top[state]
            stack = segments[head]
            if stack is None:
                stack = segments[head] = []
            while stack:
                deepest, before = stack[-1]
                shared, period = min(deepest, reach), place - before
                if shared >= (repeats - 1) * period:
                    start = before - shared + 1
                    run = current.get(period)
                    if run is None or run[1] < place - 1:
                        if run:
                            runs.append((run[0], run[1] - run[0] + 1, period))
                        current[period] = [start, place]
                    else:
                        run[0], run[1] = min(run[0], start), place
                if deepest <= reach:
                    stack.pop()
                if deepest >= reach:  # the rest of the path lies below this state
                    break
            stack.append((reach, place))
            state = link[head]
    runs += [(start, end - start + 1, period) for period, (start, end) in current.items()]
    return sorted(runs)


def crowded(words: np.ndarray, repeats: int) -> list[tuple[int, int]]:
    """Stretches that can hold the later periods of a run: there each word recurs within a ``repeats - 1``th of the stretch.

    Every run lies in one stretch, but for its first period, so all other text needs no automaton.
    """
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), len(words))
    same = words[order[1:]] == words[order[:-1]]
    distance[order[1:][same]] = (order[1:] - order[:-1])[same]
    starts, ends = np.array([0]), np.array([len(words)])
    while True:
        sizes = ends - starts
        inside = np.repeat(np.cumsum(sizes) - sizes, sizes)
        places = np.arange(len(inside)) - inside + np.repeat(starts, sizes)
        near = distance[places] * (repeats - 1) <= np.repeat(sizes, sizes)
        if near.all():
            return list(zip(starts.tolist(), ends.tolist()))
        places = places[near]
        if not len(places):
            return []
        cuts = np.flatnonzero(np.diff(places) > 1)
        starts, ends = places[np.concatenate([[0], cuts + 1])], places[np.concatenate([cuts, [len(places) - 1]])] + 1


def text_runs(words: list[bytes], repeats: int = REPEATS, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """The runs (start, length, smallest period) of a text, by start and then period."""
    if len(words) < shortest:
        return []
    names: dict[bytes, int] = {}
    codes = [names.setdefault(w, len(names)) for w in words]
    runs = []
    for start, end in crowded(np.array(codes), repeats):
        begin = max(0, start - (end - start) // (repeats - 1))
        # A run whose later periods begin before this stretch belongs to an earlier one, which sees all of it.
        runs += [(begin + s, n, p) for s, n, p in repetitions(codes[begin:end], repeats) if n >= shortest and begin + s + p >= start]
    return sorted(runs)


def collapse_runs(docs: DataFrame, repeats: int = REPEATS, shortest: int = SHORTEST, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row (doc_id, runs, collapsed) per document: its periodic runs, and its words with each run cut to one period.

    A run is a stretch of at least ``shortest`` words that repeats its smallest period ``repeats`` times or more and
    cannot be extended; ``start`` counts words from 0.  A word goes if it lies in any run after that run's first
    period; the others are joined by single spaces.  A NULL or empty text has no runs and collapses to an empty
    text; repeated rows each keep their row.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period at least twice")

    def run(batches):
        for batch in small_batches(batches, 200):
            found, kept = [], []
            for text in text_bytes(batch.column(1)):
                words = text.split()
                runs = text_runs(words, repeats, shortest)
                if runs:
                    start, length, period = np.array(runs).T
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, start + period, 1)
                    np.add.at(change, start + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, runs_type), pa.array(kept, pa.binary()).cast(pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        run, f"doc_id long, runs array<{RUN}>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``: the number of runs, the longest one (NULLs without any), and checksums
    of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))

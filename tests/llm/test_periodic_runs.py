"""Periodic runs against a search over all periods; all texts are made up."""

import hashlib
import random
import time

import pytest

from tablescope.llm import periodic_runs


def every_run(words, repeats, shortest):
    """Maximal stretches of each period, without those that have a smaller one."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length, stretch = i - start, words[start:i]
                if length >= max(shortest, repeats * period) and not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, length, period))
                start = i - period + 1
    return sorted(found)


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_equal_a_search_over_all_periods(repeats):
    rng = random.Random(repeats)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 3)):  # repeat a phrase, whole or in part, somewhere
            at, size = rng.randint(0, len(words)), rng.randint(1, 6)
            phrase = words[at:at + size]
            words[at:at] = (phrase * 6)[:rng.randint(0, 5 * size)]
        want = every_run(words, repeats, 0)
        assert periodic_runs.repetitions(words, repeats) == want
        text = [b"%d" % w for w in words]
        assert periodic_runs.text_runs(text, repeats, 6) == [r for r in want if r[1] >= 6]


def test_long_texts_take_time_in_proportion():
    rng = random.Random(1)
    phrase = [b"%d" % rng.randrange(50) for _ in range(20_000)]
    start = time.perf_counter()
    assert periodic_runs.text_runs(phrase * 5) == [(0, 100_000, 20_000)]
    assert periodic_runs.text_runs([b"far"] * 100_000) == [(0, 100_000, 1)]
    assert time.perf_counter() - start < 30


def test_runs_are_cut_to_one_period(spark):
    texts = {1: "a b  a b\na b a b c", 2: None, 3: "", 4: "x x x x x", 5: "no no no no no no yes", 6: "é ü é ü é ü é ü"}
    docs = spark.createDataFrame([(i, t, 7) for i, t in texts.items()] + [(5, texts[5], 7), (None, "one", 7)],
                                 "doc_id long, text string, runs int").repartition(2)
    found = periodic_runs.collapse_runs(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert found.count() == 8
    assert {i: r.collapsed for i, r in rows.items()} == {
        1: "a b c", 2: "", 3: "", 4: "x x x x x", 5: "no yes", 6: "é ü", None: "one"}
    assert [tuple(r) for r in rows[1].runs] == [(0, 8, 2)]
    summary = {r.doc_id: r for r in periodic_runs.run_summary(found).collect()}
    assert tuple(summary[5])[1:6] == (1, 0, 6, 1, 6000) and tuple(summary[2])[1:6] == (0, None, None, None, None)
    assert summary[1].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert summary[6].collapsed_sha256 == hashlib.sha256("é ü".encode()).hexdigest()
    assert summary[2].runs_sha256 == summary[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0

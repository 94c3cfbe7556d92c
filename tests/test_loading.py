"""Typed loading of stored files, column types, predicted labels and recommendations; all odd files are made up."""

import csv
import datetime
import io
import json
import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablescope.operators import recommendations
from tablescope.plans import analysis, files


def parquet(table):
    sink = io.BytesIO()
    pq.write_table(pa.table(table), sink)
    return sink.getvalue()


def blobs(spark, contents):
    now = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in contents.items()],
                                 "path string, modification_time timestamp_ntz, length long, content binary")


T = datetime.datetime(2024, 2, 29, 10, 20, 30)
ODD = {
    "uploads/a.JSON": b'{"value": 1, "timestamp": "2024-02-29T10:20:30.5"}\n\n{"value": "1"}\n[1]\nbroken\n{"transactions": "a,b", "other": [1]}',
    "uploads/b.json": b'[{"timestamp": "2023-02-29T10:20:30"}, {"timestamp": "2024-02-29 10:20:30"}, {"value": true}, {"value": 1e999}, {}, 3]',
    "uploads/c.parquet": parquet({"value": [1, None], "timestamp": [T, None]}),
    "uploads/d.parquet": parquet({"label": [math.nan, 2.0], "transactions": ["x", None]}),
    "uploads/e.parquet": b"PAR1 not whole",
    "uploads/f.csv": b"value\n1\n",
}


def kind_of(values):
    """The narrowest type of (text, is text in the file) pairs."""
    values = [(t.strip(), quoted) for t, quoted in values if t is not None and t.strip()]
    if values and all(not q and re.fullmatch("[+-]?[0-9]+", t) and -2 ** 63 <= int(t) < 2 ** 63 for t, q in values):
        return "bigint"
    if values and all(not q and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) for t, q in values):
        return "double"
    if values and all(not q and t.lower() in ("true", "false") for t, q in values):
        return "boolean"
    moment = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return "timestamp" if values and all(re.fullmatch(moment, t) for t, _ in values) else "string"


def test_recommended_items(spark, sf):
    rows = [(r["sample_id"], sorted({i for i in (r["transactions"] or "").split(",") if i}))
            for r in pq.read_table(f"{sf}/samples.parquet", columns=["sample_id", "transactions"]).to_pylist()]
    made = [(i, b) for i, b in enumerate(["ab", "ab", "abc", "abcd", "bd", "d", "acd", "x", "bcd", "ab"])]
    for baskets, found in (([r for r in rows if r[1]], analysis.recommend_items(spark, sf)),
                           ([(i, list(b)) for i, b in made], recommendations.recommend(spark.createDataFrame(
                               [(i, list(b)) for i, b in made], "sample_id long, items array<string>")).select("sample_id", "recommended"))):
        common = {i for i, n in Counter(i for _, b in baskets for i in b).items() if n >= math.ceil(0.2 * len(baskets))}
        counts = Counter(s for _, b in baskets for n in range(1, len(common) + 1) for s in combinations([i for i in b if i in common], n))
        rules = [(set(s) - {y}, y) for s, n in counts.items() for y in s if len(s) > 1 and n >= math.ceil(0.2 * len(baskets))
                 and 2 * n >= counts[tuple(i for i in s if i != y)]]
        want = Counter((i, tuple(sorted({y for x, y in rules if y not in b and x <= set(b)}))) for i, b in baskets)
        assert rules and Counter((r.sample_id, tuple(r.recommended)) for r in found.collect()) == want


def test_baskets_are_not_shuffled_for_their_recommendations(spark, capsys):
    rows = [(i, ["a", "b", f"rare {i}"] if i % 3 else ["a", f"rare {i}"]) for i in range(60)]
    found = recommendations.recommend(spark.createDataFrame(rows, "sample_id long, items array<string>"))
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {r.sample_id: r.recommended for r in found.collect()} == {i: [] if i % 3 else ["b"] for i, _ in rows}

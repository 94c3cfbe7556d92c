"""Hard negatives against the scores of all pairs; all vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row long, score string"


def by_all_pairs(table, scale, positives, negatives, low, high):
    rows = [(i, [math.floor(scale * float(np.float32(x))) for x in v], label) for i, v, label in table
            if None not in (i, v, label) and None not in v and all(map(math.isfinite, v))]
    want = []
    for a, (anchor, vector, label) in enumerate(rows):
        if anchor % 10 == 0:
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, b, other) for b, (i, v, other) in enumerate(rows)
                            if b != a and len(v) == len(vector))
            for s, i, *_ in [x for x in scored if x[3] == label][:positives]:
                found = [x for x in scored if x[3] != label and low * -s <= 100 * -x[0] <= high * -s][:negatives]
                want += [(anchor, i, rank, x[1], -s, -x[0]) for rank, x in enumerate(found, 1)]
    return sorted(want)


@pytest.mark.parametrize("rows, spread", [(4096, 0.3), (50, 1.0)])
def test_negatives_equal_those_by_all_pairs(spark, monkeypatch, rows, spread):
    monkeypatch.setattr(hard_negatives, "ROWS", rows)
    monkeypatch.setattr(hard_negatives, "ANCHORS", rows)
    rng = np.random.default_rng(rows)
    centres = rng.standard_normal((6, 12))
    table = []
    for i in range(400):
        vector = (centres[i % 6] + spread * rng.standard_normal(12)) * rng.choice([0.1, 1, 1, 5])
        table.append((i, vector.tolist(), int(rng.integers(4)) if i % 5 else i % 3))
    table += [(1000 + i, table[7][1], i % 4) for i in range(60)]  # one common vector, many ties
    table += [(2000, None, 1), (2010, [None] * 12, 1), (2020, [math.nan] * 12, 1), (2030, [math.inf] * 12, 1), (2040, [0.0] * 12, 1),
              (2050, table[0][1], None), (2060, [1.0, 2.0], 1), (2061, [1.0, 2.0], 1), (2062, [1.0, 1.0], 2), (None, table[0][1], 1), (2070, [], 1)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in table], SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == by_all_pairs(table, 256, 5, 10, 30, 90)


def test_ranges_hold_every_vector_that_reaches_a_score():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_normal((2000, 4)) * rng.uniform(90, 100, (2000, 1)))
    members = hard_negatives.pa.StructArray.from_arrays(
        [hard_negatives.pa.array(c) for c in (range(2000), range(2000), ["a"] * 2000, [v.astype("<i4").tobytes() for v in vectors])],
        ["row", "id", "label", "vec"])
    bucket, pruned = hard_negatives.Bucket(members), 0
    for anchor in vectors[:50]:
        for share in (0.2, 0.7, 0.95):
            least = share * np.linalg.norm(anchor) * bucket.top
            found = bucket.within(anchor, least)
            assert set(np.flatnonzero(vectors @ anchor >= least)) <= set(found)
            pruned += len(found) < 1000
    assert pruned > 50


def test_no_vectors_give_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0

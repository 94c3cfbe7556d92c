"""Filled readings against SQL and the word index against plain Python."""

import math
import re
import unicodedata
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tablescope.operators.interpolation import fill_missing
from tablescope.plans import files, service
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_missing_values_are_filled(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(service.fill_missing_values(spark, folder), duck(folder, service.FILL_MISSING_SQL))


def test_neighbours_count_however_far_away(spark):
    at = lambda month, day, hour=0: datetime(2024, month, day, hour)
    rows = [(1, "a", at(1, 1), 10.0), (2, "a", at(1, 3), None), (3, "a", at(1, 5), 30.0), (4, "a", at(9, 1), float("nan")),
            (5, "b", at(1, 3), None), (6, "c", at(1, 3), None), (7, "c", at(1, 3), 1.0), (8, "c", at(1, 3), 3.0), (9, "c", None, None)]
    df = spark.createDataFrame(rows, "sample_id long, file_id string, timestamp timestamp_ntz, value double")
    assert {r.sample_id: r.filled for r in fill_missing(df).collect()} == {2: 20.0, 4: 30.0, 5: None, 6: 2.0}
    assert fill_missing(df.limit(0)).count() == 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_words_of_text_files(spark, request, which):
    folder = request.getfixturevalue(which)
    held = {}
    for r in pq.read_table(f"{folder}/file_blobs.parquet").to_pylist():
        if r["path"] and re.search(r"\.txt$", r["path"], re.I):
            text = (r["content"] or b"").decode("utf-8", "replace")
            marked = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
            if marked.split():
                held[r["path"]] = Counter(w.lower() for w in marked.split())
    count = Counter(w for words in held.values() for w in words)
    want = {(p, w): (n, count[w], n * math.log(len(held) / count[w])) for p, words in held.items() for w, n in words.items()}
    got = {(r.path, r.word): (r.occurrences, r.files, r.weight) for r in files.text_word_index(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and math.isclose(got[k][2], want[k][2], abs_tol=1e-9) for k in want)

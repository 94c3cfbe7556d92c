import itertools
import math
import os
import random

import numpy as np
import pytest
from tablescope.plans import analysis as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.linear_regression, plans.LINEAR_REGRESSION_SQL),
    (plans.linear_regression_per_file, plans.LINEAR_REGRESSION_PER_FILE_SQL),
    (plans.ridge_regression, plans.RIDGE_REGRESSION_SQL),
    (plans.frequent_itemsets_columns, plans.FREQUENT_ITEMSETS_COLUMNS_SQL),
    (plans.association_rules_columns, plans.ASSOCIATION_RULES_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_analysis_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), rel=1e-6)


def test_tree_laws_on_samples(spark, sf):
    r = plans.decision_tree_regression(spark, sf).collect()[0]
    assert 0 <= r.max_depth <= 5 and r.num_nodes % 2 == 1 and r.num_nodes <= 2 ** (r.max_depth + 1) - 1
    lin = plans.linear_regression(spark, sf).collect()[0]
    assert (r.training_samples, r.test_samples) == (lin.training_samples, lin.test_samples)


def _check_kmeans_laws(points, table):
    centers = np.array([row.center for row in sorted(table, key=lambda r: r.cluster)])
    assert [r.cluster for r in sorted(table, key=lambda r: r.cluster)] == [0, 1, 2]
    assert sorted(map(tuple, centers)) == list(map(tuple, centers))
    d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    sizes = {r.cluster: r.size for r in table}
    assert sum(sizes.values()) == len(points)
    for k in range(3):
        mine = points[nearest == k]
        assert len(mine) == sizes[k]
        assert np.allclose(mine.mean(axis=0), centers[k], rtol=1e-4)
    return centers, nearest


def test_kmeans_scaled_laws(spark, sf):
    points = np.array(plans.scaled_points(spark, sf).collect())
    _check_kmeans_laws(points, plans.kmeans_clustering(spark, sf).collect())


def test_kmeans_unscaled_laws_and_sum_sq(spark, sf):
    points = np.array(plans.unscaled_points(spark, sf).collect())
    table = plans.kmeans_unscaled(spark, sf).collect()
    centers, nearest = _check_kmeans_laws(points, table)
    for r in table:
        mine = points[nearest == r.cluster]
        assert math.isclose(r.sum_sq, ((mine - centers[r.cluster]) ** 2).sum(), rel_tol=1e-6)


def _brute_silhouette(points, labels):
    d = ((points[:, None, :] - points[None, :, :]) ** 2).sum(axis=2)
    s = []
    for i in range(len(points)):
        own = labels == labels[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == k].mean() for k in set(labels) if k != labels[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n - 1e-9)
    sets = [frozenset(b) for b in baskets]
    out, size = {}, 1
    candidates = {frozenset([i]) for b in sets for i in b}
    while candidates:
        counts = {c: sum(1 for b in sets if c <= b) for c in candidates}
        level = {c: k for c, k in counts.items() if k >= need}
        out.update(level)
        size += 1
        items = sorted({i for c in level for i in c})
        candidates = {frozenset(c) for c in itertools.combinations(items, size)
                      if all(frozenset(s) in level for s in itertools.combinations(c, size - 1))}
    return out, n


def test_itemsets_and_rules_on_samples_match_enumeration(spark, sf):
    baskets = [r["items"] for r in plans.sample_baskets(spark, sf).collect()]
    want, n = _brute_itemsets(baskets, 0.3)
    got = {frozenset(r["items"]): r for r in plans.frequent_itemsets(spark, sf).collect()}
    assert set(got) == set(want)
    assert all(got[k].freq == v and got[k].num_transactions == n for k, v in want.items())
    assert all(list(r["items"]) == sorted(r["items"]) for r in got.values())
    freq, n = _brute_itemsets(baskets, 0.2)
    rules = {}
    for s, f in freq.items():
        for y in s:
            x = s - {y}
            if x and f / freq[x] >= 0.5:
                rules[(tuple(sorted(x)), y)] = (f / freq[x], f / freq[x] * n / freq[frozenset([y])], f / n)
    got_rules = {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift, r.support)
                 for r in plans.association_rules(spark, sf).collect()}
    assert set(got_rules) == set(rules)
    for k, v in rules.items():
        assert np.allclose(got_rules[k], v)

import math

import pytest
from tablescope.plans import features as fplans
from tablescope.plans import profiling as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.basic_stats, plans.BASIC_STATS_SQL),
    (plans.numeric_summary, plans.NUMERIC_SUMMARY_SQL),
    (plans.numeric_quartiles_exact, plans.EXACT_QUARTILES_SQL),
    (plans.distinct_counts, plans.DISTINCT_COUNTS_SQL),
    (plans.categorical_stats, plans.CATEGORICAL_STATS_SQL),
    (plans.top_values, plans.TOP_VALUES_SQL),
    (plans.column_correlations, plans.COLUMN_CORRELATIONS_SQL),
    (plans.missing_by_column, plans.MISSING_BY_COLUMN_SQL),
    (plans.missing_by_column_nan, plans.MISSING_BY_COLUMN_NAN_SQL),
    (plans.missing_overall, plans.MISSING_OVERALL_SQL),
    (plans.size_estimate, plans.SIZE_ESTIMATE_SQL),
    (fplans.filter_missing, fplans.FILTER_MISSING_SQL),
    (fplans.pad_columns, fplans.PAD_COLUMNS_SQL),
    (fplans.preview, fplans.PREVIEW_SQL),
    (fplans.train_test_split, fplans.TRAIN_TEST_SPLIT_SQL),
    (fplans.assemble_features, fplans.ASSEMBLE_FEATURES_SQL),
    (fplans.scale_features, fplans.SCALE_FEATURES_SQL),
    (fplans.baskets_from_string, fplans.BASKETS_FROM_STRING_SQL),
    (fplans.baskets_from_columns, fplans.BASKETS_FROM_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_profiling_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql))


def test_column_roles_and_time_columns(spark, sf):
    roles = {r.column_name: r for r in plans.column_roles(spark, sf).collect()}
    assert len(roles) == 17 and roles["age"].role == "NUMERIC" and roles["age"].role_count == 7
    assert roles["job"].role == "STRING" and roles["job"].role_count == 10
    assert [r.position for r in sorted(roles.values(), key=lambda r: r.position)] == list(range(1, 18))
    tc = plans.time_columns(spark, sf).collect()
    firsts = {r.table_name: r.column_name for r in tc if r.is_first}
    assert firsts["samples"] == "timestamp" and firsts["bank_calls"] == "day"
    assert firsts["file_blobs"] == "modification_time"


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_quartiles_are_column_values_within_rank_error(spark, request, which):
    sf = request.getfixturevalue(which)
    got = {r.column_name: r for r in plans.numeric_quartiles(spark, sf).collect()}
    exact = {r.column_name: r for r in plans.numeric_quartiles_exact(spark, sf).collect()}
    assert set(got) == set(plans.SAMPLES_NUMERIC)
    samples = spark.read.parquet(f"{sf}/samples.parquet")
    for name, r in got.items():
        vals = sorted((v[0] for v in samples.select(name).collect() if v[0] is not None),
                      key=lambda x: (math.isnan(x), x))
        n = len(vals)
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            target = math.ceil(p * n)
            lo, hi = max(1, target - int(0.0001 * n) - 1), min(n, target + int(0.0001 * n) + 1)
            assert q in vals[lo - 1:hi] or (math.isnan(q) and any(math.isnan(x) for x in vals[lo - 1:hi]))
        assert not (r.q1 > r.median or r.median > r.q3)
        e = exact[name]
        assert not (e.q1 > e.median or e.median > e.q3)


def test_preview_as_text_and_random_split(spark, sf):
    from tablescope.operators import features as feat
    samples = spark.read.parquet(f"{sf}/samples.parquet")
    text = feat.preview(samples, ["sample_id", "ingested_at"], 5, as_text=True)
    assert text.count() == 5 and all(t == "string" for c, t in text.dtypes if c != "rank")
    train, test = feat.random_split(samples.select("sample_id"), 0.7, 42)
    assert train.count() + test.count() == samples.count()

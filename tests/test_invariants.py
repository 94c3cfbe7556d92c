import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tablescope.operators import features as feat

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32),
                            st.integers(-5, 5).map(float)), min_size=1, max_size=60)


@SETTINGS
@given(st.lists(st.integers(0, 10_000), min_size=1, max_size=80))
def test_split_is_disjoint_complete_and_partition_free(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "sample_id long")
    a = {r.sample_id: r.split for r in feat.split_table(df, "sample_id").collect()}
    b = {r.sample_id: r.split for r in feat.split_table(df.repartition(7), "sample_id").collect()}
    assert a == b and set(a) == set(keys) and set(a.values()) <= {"train", "test"}


rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)),
                                   st.one_of(st.none(), st.just(float("nan")), st.integers(-3, 3).map(float))),
                         min_size=1, max_size=40)

import datetime

import pytest
from tablescope.plans import timeseries as plans
from tests.oracle import assert_same, duck

CASES = [
    (plans.rollup_daily, plans.DAILY_ROLLUP_SQL),
    (plans.rollup_weekly, plans.WEEKLY_ROLLUP_SQL),
    (plans.rollup_weekly_by_year, plans.WEEKLY_BY_YEAR_ROLLUP_SQL),
    (plans.rollup_monthly, plans.MONTHLY_ROLLUP_SQL),
    (plans.daily_rollup_per_file, plans.DAILY_ROLLUP_PER_FILE_SQL),
    (plans.rollup_auto, plans.AUTO_ROLLUP_SQL),
    (plans.busiest_periods, plans.BUSIEST_PERIODS_SQL),
    (plans.rollup_first_column, plans.FIRST_COLUMN_ROLLUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_rollups_match_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql))

import os

import pytest

from tablescope import __main__ as cli


def test_every_registered_job_is_listed():
    jobs = cli.jobs()
    assert {"rollup_daily", "profile_dataset", "stream_daily_rollup", "validate_files"} <= set(jobs)
    assert all(fn.__doc__ for fn in jobs.values())


def test_runs_a_job_into_a_new_folder(spark, data_root, scratch, capsys):
    out = os.path.join(scratch, "monthly")
    assert cli.main(["rollup_monthly", os.path.join(data_root, "sf0.001"), out, "--format", "csv"]) == 0
    assert spark.read.csv(out, header=True).count() > 0
    with pytest.raises(Exception):
        cli.main(["rollup_monthly", os.path.join(data_root, "sf0.001"), out])

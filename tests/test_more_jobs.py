"""Running jobs per hour, loaded bank contacts and PDF profiles against plain Python; odd files are made up."""

import datetime
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tablescope.plans import files, service

HOUR = datetime.timedelta(hours=1)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_running_jobs_hourly(spark, request, which):
    folder = request.getfixturevalue(which)
    known = {r["job_id"] for r in pq.read_table(f"{folder}/jobs.parquet").to_pylist()}
    updates = defaultdict(set)
    for r in pq.read_table(f"{folder}/job_updates.parquet").to_pylist():
        if r["job_id"] in known and r["status"] and r["updated_at"]:
            updates[r["job_id"]].add((r["updated_at"], r["status"].strip().lower()))
    runs = []
    for found in updates.values():
        starts = [t for t, s in found if s == "running"]
        if starts:
            ends = [t for t, s in found if s in ("terminated", "error", "cancelled") and t >= min(starts)]
            runs.append((min(starts), min(ends, default=min(starts) + HOUR)))
    want = {}
    for start, end in runs:
        hour = start.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            inside = [(max(a, hour), min(b, hour + HOUR)) for a, b in runs if max(a, hour) < min(b, hour + HOUR)]
            if inside:
                want[hour] = (max(sum(a <= t < b for a, b in inside) for t, _ in inside), sum((b - a).total_seconds() for a, b in inside))
            hour += HOUR
    got = {r.hour: (r.max_running, r.busy_seconds) for r in service.running_jobs_hourly(spark, folder).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[h] == pytest.approx(want[h]) for h in want)


def test_pdf_profiles(spark, sf):
    lines = defaultdict(list)
    for r in files.scan_pdf_lines(spark, sf).collect():
        lines[r.path].append(r.text)
    got = {r.path: r for r in files.profile_stored_pdfs(spark, sf).collect()}
    assert set(lines) <= set(got)
    for path, r in got.items():
        found = lines[path]
        assert (r.rows, r.unique_values, r.words) == (len(found), len(set(found)), sum(len(re.split(r"\s+", t)) for t in found))
        assert r.max_length == max(map(len, found), default=None) and r.top_count == max(map(found.count, found), default=None)

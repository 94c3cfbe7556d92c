"""Named jobs that keep tables: with a folder for them set, a second run goes on where the first one ended."""

import pytest
from pyspark.sql import Observation

from tablescope.plans import features, files


def test_dropped_rows_are_counted_by_the_scan_itself(spark, sf):
    seen = Observation("dropped")
    kept = features.assemble_features(spark, sf, seen).collect()
    assert seen.get["dropped_rows"] == spark.read.parquet(f"{sf}/samples.parquet").count() - len(kept) > 0

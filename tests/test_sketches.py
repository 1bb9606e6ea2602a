"""Sketch estimates against exact counts, within the stated error bound."""

import os

from pyspark.sql import functions as F

from playlens.plans import audience
from tests.conftest import DATA_DIR


def test_sketch_estimates_stay_within_bound(spark):
    base = os.path.join(DATA_DIR, "sf0.1")
    exact = audience.active_users_exact(spark, base)
    approx = audience.active_users_sketch(spark, base)
    joined = exact.join(approx, ["window_start", "window_end"], "full_outer")
    assert joined.where(F.col("active_users").isNull() | F.col("estimated_users").isNull()).count() == 0
    err = F.abs(F.col("estimated_users") - F.col("active_users"))
    allowed = F.when(F.col("active_users") < 34, F.lit(1.0)).otherwise(F.col("active_users") * 0.03)
    assert joined.where(err > allowed).count() == 0
    assert joined.count() > 2000

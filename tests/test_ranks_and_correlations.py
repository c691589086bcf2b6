"""Ranks over many tasks and correlations of awkward columns, on small made-up rows."""

import math
import random

import numpy as np

from dealflow.functions.frames import with_rank
from dealflow.operators import profile


def test_ranks_equal_one_global_order(spark):
    rng = random.Random(1)
    rows = [(f"u{i:03}", rng.choice([0.0, 0.5, 1.0, None, rng.random()])) for i in range(300)]
    got = {r["id"]: r["place"] for r in with_rank(spark.createDataFrame(rows, "id string, rate double").repartition(7), "place", "rate", "id", 20).collect()}
    assert got == {u: n for n, (u, _) in enumerate(sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])), 1)}


def test_correlations_of_constants_and_large_values(spark):
    rng = np.random.default_rng(2)
    x = rng.random(500)
    data = {"x": x, "constant": np.full(500, 0.3), "far": 1e9 + x, "noisy": x + rng.random(500)}
    df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*data.values(), strict=True)] + [(None, 0.3, 7e8, None)], list(data)).repartition(5)
    got = {(r["feature_a"], r["feature_b"]): r["r"] for r in profile.correlation_matrix(df.filter("x IS NOT NULL"), list(data)).collect()}
    assert got["x", "constant"] is got["constant", "far"] is None
    assert math.isclose(got["x", "far"], 1, abs_tol=1e-6) and math.isclose(got["x", "noisy"], np.corrcoef(x, data["noisy"])[0, 1], abs_tol=1e-9)
    assert {r["r"] for r in profile.correlation_matrix(df, ["x", "constant"]).collect()} == {None}

"""Operators on small hand-built inputs with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from segmint.functions.columns import rnd
from segmint.functions.dates import parse_iso_timestamp, whole_days_until
from segmint.operators import cleaning, reports
from segmint.operators.quantiles import approx_quantiles, exact_quantiles


def test_round_half_even_on_the_double(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (1.015,), (0.285,), (1.005,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got == [2.68, 0.12, 1.01, 0.28, 1.0]


def test_parse_iso_timestamp(spark):
    rows = [("2019-01-10",), (" 2019-01-10 ",), ("2019-01-10 12:30:00",), ("junk",), (None,),
            ("2019-02-30",), ("10-01-2019",), ("2019/01/10",), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_iso_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2019, 1, 10)
    assert got[1] == dt.datetime(2019, 1, 10)
    assert got[2] == dt.datetime(2019, 1, 10, 12, 30)
    assert got[3:] == [None] * 6


def test_whole_days_round_down(spark):
    as_of = dt.datetime(2020, 1, 2, 6, 0)
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 12),), (dt.datetime(2020, 1, 2, 12),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(whole_days_until("t", as_of)).collect()] == [0, -1]


def test_drop_corrupted_ids_keeps_null(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "ID bigint")
    assert sorted(cleaning.drop_corrupted_ids(df).collect(), key=lambda r: (r[0] is None, r[0])) == [(1,), (None,)]


def test_impute_median(spark):
    df = spark.createDataFrame([(0.0,), (None,), (10.0,), (20.0,), (float("nan"),)], "Income double")
    m = cleaning.fit_median(df)
    assert m == 15.0
    assert [r[0] for r in cleaning.impute_median(df, m).collect()] == [15.0, 15.0, 10.0, 20.0, 15.0]


def test_constant_columns(spark):
    df = spark.createDataFrame([(7, None, 7), (7, None, None)], "a int, b int, c int")
    assert cleaning.constant_columns(df) == ["a", "b"]
    assert cleaning.constant_columns(df.limit(0)) == []


def test_drop_duplicates_nulls_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    assert cleaning.drop_duplicates(df).count() == 2


def test_iqr_fences_and_clip(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None]], "x double")
    fences = cleaning.fit_iqr_fences(df, ["x"])
    assert fences["x"] == (-1.5, 8.5)
    got = [r[0] for r in cleaning.apply_fences(df, fences).collect()]
    assert got == [1.0, 2.0, 3.0, 4.0, 5.0, 8.5, None]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_equal_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    # Heavy ties and a long tail, so ranges hold repeated values.
    values = np.concatenate([rng.integers(0, 50, 3000).astype(float), rng.pareto(1.5, 500) * 100])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]
    got = exact_quantiles(df, ["x"], probs)["x"]
    want = np.quantile(values, probs, method="linear")
    assert np.allclose(got, want, rtol=1e-12, atol=1e-12)


def test_exact_quantiles_of_values_of_any_size(spark):
    """Every rank is found among neighbouring doubles, the smallest and largest ones, and both zeros."""
    near_one = [1.0]
    for _ in range(20):
        near_one.append(math.nextafter(near_one[-1], 2))
    extremes = [-math.inf, -1.7e308, -1.2e308, -5e-324, -0.0, 0.0, 5e-324, 1e-323, 2.2e-308, 1.5e308, 1.7e308, math.inf]
    values = sorted(near_one + extremes + [-x for x in near_one])
    rows = [(x, None) for x in values[::-1]] + [(None, None), (math.nan, None)]
    probs = [i / (len(values) - 1) for i in range(len(values))]
    ranks = [i for i, q in enumerate(probs) if (len(values) - 1) * q == i]
    got = exact_quantiles(spark.createDataFrame(rows, "x double, nothing double"), ["x", "nothing"], [probs[i] for i in ranks])
    assert len(ranks) > 40
    assert got == {"x": [values[i] for i in ranks], "nothing": [None] * len(ranks)}


def test_approx_quantiles_within_rank_bound(spark):
    values = np.arange(10_000, dtype=float)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = approx_quantiles(df, ["x"], [0.5])["x"][0]
    assert abs(got - 4999.5) <= 0.001 * len(values) + 1


def test_category_distribution_fixed_columns(spark):
    df = spark.createDataFrame([("s", "a"), ("s", "b"), ("s", None)], "Cluster_Name string, g string")
    row = reports.category_distribution(df, "g", ["a", "c"]).collect()[0]
    assert (row["a"], row["c"]) == (0.5, 0.0)


SIX_POINTS = [(0.0, 0.0, 0), (0.0, 2.0, 0), (2.0, 0.0, 0), (6.0, 6.0, 1), (6.0, 8.0, 1), (3.0, 2.0, 1)]

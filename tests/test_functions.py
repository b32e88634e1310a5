"""Column functions: numeric parsing, derived features, quantiles, positions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunlit.functions import quantiles as Q
from sunlit.functions.features import derived_feature_columns
from sunlit.functions.parsing import parse_number_text
from sunlit.functions.positions import contiguous_fold, with_positions


def test_parse_number_text(spark):
    texts = ["1.5", " 2 ", "1e3", "abc", "", "NaN", "1_000", "1d", "-0.5", "1.0123e+03", "inf", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number_text(F.col("t"))).collect()]
    assert got == [1.5, 2.0, 1000.0, None, None, None, None, None, -0.5, 1012.3, None, None]


FEATURE_ROW = dict(temperature=25.0, irradiance=800.0, humidity=50.0, panel_age=4.0,
                   maintenance_count=2.0, soiling_ratio=0.5, voltage=30.0, current=2.0,
                   module_temperature=39.0, cloud_coverage=10.0, wind_speed=4.0, pressure=1000.0)


def _features(spark, rows):
    cols = list(FEATURE_ROW)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               ", ".join(f"{c} double" for c in cols))
    exprs = derived_feature_columns()
    return [r.asDict() for r in df.select(*[e.alias(n) for n, e in exprs.items()]).collect()]


def test_derived_features(spark):
    got = _features(spark, [FEATURE_ROW])[0]
    expected = [60, 14, 0.075, 400, 0.5, 2, 1250, 56, 0.015, 2, 12500, 0.1, 0.06]
    for (name, value), want in zip(got.items(), expected):
        assert value == pytest.approx(want), name


def test_zero_guards_and_division_by_zero(spark):
    zeros = dict(FEATURE_ROW, irradiance=0.0, panel_age=0.0, pressure=0.0)
    got = _features(spark, [zeros])[0]
    assert got["power_irradiance_ratio"] == pytest.approx(60000)
    assert got["maintenance_frequency"] == pytest.approx(20000)
    assert got["pressure_normalized_power"] == pytest.approx(60)
    hot = _features(spark, [dict(FEATURE_ROW, module_temperature=-1.0),
                            dict(FEATURE_ROW, module_temperature=-1.0, wind_speed=0.0)])
    assert hot[0]["wind_chill_effect"] == math.inf
    assert hot[1]["wind_chill_effect"] is None


def _numpy_quantile(values, p):
    v = np.sort(np.array([x for x in values if x is not None], dtype=float))
    if len(v) == 0:
        return None
    pos = p * (len(v) - 1)
    lo = int(math.floor(pos))
    frac = pos - lo
    if frac == 0 or lo + 1 >= len(v):
        return v[lo]
    a, b = v[lo], v[lo + 1]
    if a == b:
        return a
    if math.isinf(b) or math.isinf(a):
        return b if b == math.inf else a
    return a + frac * (b - a)


@pytest.mark.parametrize("budget", [10**9, 7])
def test_exact_quantiles_match_numpy(spark, monkeypatch, budget):
    # A tiny collect budget forces several histogram refinement passes.
    monkeypatch.setattr(Q, "COLLECT_BUDGET", budget)
    rng = np.random.default_rng(3)
    n = 2000
    a = rng.lognormal(0, 3, n).tolist()
    a[:5] = [math.inf, math.inf, -math.inf, None, None]
    b = np.round(rng.normal(0, 1, n), 1).tolist()          # heavy ties
    c = [5.0] * (n - 1) + [9.0]                             # one dominant value
    d = [None] * n                                          # no values
    df = spark.createDataFrame(list(zip(a, b, c, d)), "a double, b double, c double, d double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = Q.exact_quantiles(df, ["a", "b", "c", "d"], probs)
    for col, values in zip("abcd", (a, b, c, d)):
        for p, g in zip(probs, got[col]):
            want = _numpy_quantile(values, p)
            if want is None:
                assert g is None
            elif math.isinf(want):
                assert g == want
            else:
                assert g == pytest.approx(want, rel=1e-12, abs=1e-12), (col, p)


def test_quantile_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "x double")
    q = Q.exact_quantiles(df, ["x"], [0.01, 0.25, 0.5, 0.75, 0.99])["x"]
    assert q[1] - 1.5 * (q[3] - q[1]) == pytest.approx(-1)
    assert q[3] + 1.5 * (q[3] - q[1]) == pytest.approx(7)
    assert q[0] == pytest.approx(1.04)
    assert q[4] == pytest.approx(96.16)


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(0, 10, 20000)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = Q.approx_quantiles(df, ["x"], [0.01, 0.5, 0.99], relative_error=1e-4)["x"]
    s = np.sort(values)
    for p, v in zip([0.01, 0.5, 0.99], got):
        rank = np.searchsorted(s, v, side="right")
        assert (p - 0.001) * len(s) <= rank <= (p + 0.001) * len(s) + 1


def test_positions_follow_the_order(spark):
    rows = [(i % 7, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int")
    positioned, n = with_positions(df, ["a", "b"], num_partitions=5)
    got = positioned.orderBy("position").collect()
    assert n == 500
    assert [r["position"] for r in got] == list(range(500))
    keys = [(r["a"], r["b"]) for r in got]
    assert keys == sorted(keys)


def test_contiguous_fold_sizes(spark):
    df = spark.range(12).select(contiguous_fold(F.col("id"), 12, 5).alias("fold"))
    sizes = sorted((r["fold"], r["count"]) for r in df.groupBy("fold").count().collect())
    assert [s for _f, s in sizes] == [3, 3, 2, 2, 2]
    few = spark.range(3).select(contiguous_fold(F.col("id"), 3, 5).alias("fold")).collect()
    assert [r["fold"] for r in few] == [0, 1, 2]


def test_wrong_seed_brackets_are_corrected(spark, monkeypatch):
    # Seed every bracket far from its rank; the counting pass must still find it.
    def bad_seed(t, _probs, _sketch):
        t.lo, t.hi, t.seeded = t.hi, t.hi, True
    monkeypatch.setattr(Q, "_seed", bad_seed)
    monkeypatch.setattr(Q, "COLLECT_BUDGET", 50)
    rng = np.random.default_rng(11)
    values = rng.exponential(5, 3000).tolist()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.01, 0.3, 0.5, 0.99]
    got = Q.exact_quantiles(df, ["x"], probs)["x"]
    for p, g in zip(probs, got):
        assert g == pytest.approx(_numpy_quantile(values, p), rel=1e-12)


def test_quantiles_of_many_chunks_in_any_order(spark, monkeypatch):
    monkeypatch.setattr(Q, "CHUNK", 100)
    monkeypatch.setattr(Q, "SAMPLE", 16)
    rng = np.random.default_rng(7)
    a, b = np.sort(rng.lognormal(0, 2, 5000)).tolist(), [None, -0.0, 0.0, -3.5, 1e300] * 1000
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double").coalesce(3)
    got = Q.exact_quantiles(df, ["a", "b"], [0.01, 0.5, 0.99])
    assert got == {c: [pytest.approx(_numpy_quantile(v, p), rel=1e-12) for p in (0.01, 0.5, 0.99)] for c, v in (("a", a), ("b", b))}

"""Exact quantiles and global ranks against brute force, including the large-column search path."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harrow.operators.quantiles import exact_quantiles, target_rank
from harrow.operators.ranking import with_global_rank


def brute(values, p):
    ordered = sorted(values)
    return ordered[max(1, math.ceil(round(p * len(ordered), 9))) - 1]


def test_target_rank_uses_decimal_probability():
    assert target_rank(0.05, 60) == 3
    assert target_rank(0.25, 0) == 1


def test_exact_quantiles_of_few_values(spark):
    values = [float(v) for v in [5, 1, 1, 9, 3, 3, 3, 7, 2, 8, 8, 10]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    n, qs = exact_quantiles(df, "x", [0.05, 0.25, 0.5, 0.75, 0.95, 1.0])
    assert n == len(values)
    assert qs == [brute(values, p) for p in [0.05, 0.25, 0.5, 0.75, 0.95, 1.0]]


def test_exact_quantiles_by_sampling_with_heavy_repeats(spark):
    rng = random.Random(7)
    # One value holds a third of the rows; the rest are spread out.
    values = [42.0] * 4000 + [rng.uniform(-1e6, 1e6) for _ in range(8000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(8)
    probs = [0.05, 0.25, 0.33, 0.5, 0.75, 0.95]
    n, qs = exact_quantiles(df, "x", probs, sample=200)
    assert n == len(values)
    assert qs == [brute(values, p) for p in probs]


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.25]) == (0, [None])


def test_exact_quantiles_ignore_nan_and_keep_infinity(spark):
    values = [3.0, math.nan, 1.0, 2.0, None, 5.0, 4.0, math.inf]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.5, 1.0]) == (6, [2.0, 3.0, math.inf])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-5, 5), min_size=1, max_size=60), st.sampled_from([0.05, 0.25, 0.75, 0.95]))
def test_exact_quantile_property(spark, values, p):
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    assert exact_quantiles(df, "x", [p])[1][0] == brute([float(v) for v in values], p)


def test_global_rank_matches_sorted_order(spark):
    keys = [f"k{random.Random(i).randint(0, 10**6):07d}-{i}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "key string").repartition(6)
    ranked = with_global_rank(df, [F.col("key")], "r")
    got = sorted((r.r, r.key) for r in ranked.collect())
    assert got == list(enumerate(sorted(keys), start=1))


def test_cascade_bounds_are_within_the_rank_error(spark, sf001):
    from harrow.plans import crops

    steps = {r.step: r for r in crops.approx_feature_band_bounds(spark, sf001).collect()}
    rows = crops.prepare_training_rows(spark, sf001).toPandas()
    columns = {1: "Yield", 2: "Production", 3: "Area", 4: "Temperature"}
    for step in (1, 2, 3, 4):
        s = steps[step]
        values = sorted(rows[columns[step]])
        n = len(values)
        assert s.rows_in == n
        if step == 1:
            # Fences come from q1 and q3: recover them and check they are observed values near their ranks.
            iqr = (s.upper - s.lower) / 4
            q1 = s.lower + 1.5 * iqr
            q3 = s.upper - 1.5 * iqr
            checks = [(q1, 0.25), (q3, 0.75)]
        else:
            checks = [(s.lower, 0.05), (s.upper, 0.95)]
        for value, p in checks:
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) <= 1e-9 * max(1.0, abs(value))]
            assert ranks, (step, value)
            target = target_rank(p, n)
            assert min(abs(r - target) for r in ranks) <= n / 10_000
        col = rows[columns[step]]
        keep = (col >= s.lower) & (col <= s.upper) & (col > 0)
        rows = rows[keep]
        assert s.rows_out == len(rows)


def test_ranks_without_broadcasting_offsets(spark, monkeypatch, workdir):
    import harrow.sources.tables as tables
    from harrow.sources.tables import with_stored_row_number

    monkeypatch.setattr(tables, "BROADCAST_OFFSET_ROWS", 0)
    keys = [f"k{i:05d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in reversed(keys)], "key string").repartition(5)
    ranked = with_global_rank(df, [F.col("key")], "r")
    assert "BroadcastExchange" not in ranked._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.r, r.key) for r in ranked.collect()) == list(enumerate(keys, start=1))
    path = f"{workdir}/t"
    spark.createDataFrame([(i,) for i in range(100)], "k long").repartition(3).write.parquet(path)
    numbered = with_stored_row_number(spark.read.parquet(path), "row").collect()
    assert sorted(r.row for r in numbered) == list(range(100))

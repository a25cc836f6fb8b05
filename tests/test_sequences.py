"""Split previous-row lookup and split exact median against plain Python."""

import datetime as dt
import random
import re
import statistics

from pyspark.sql import functions as F

from fundscreen.operators.sequences import grouped_median, with_previous


def _rows(seed=7):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    # One hot key with most rows, spread over many weeks, plus a long run of one repeated value.
    for i in range(3000):
        rows.append(("HOT", base + dt.timedelta(hours=i * 3), float(rng.choice([24.0, 24.0, 24.0, rng.uniform(0, 100)]))))
    for key in ("A", "B", "C"):
        for i in range(rng.randint(1, 40)):
            rows.append((key, base + dt.timedelta(days=rng.randint(0, 400), minutes=i), rng.uniform(-5, 5)))
    rows.append(("ONE", base, 3.5))
    rows.append(("EVEN", base, 1.0))
    rows.append(("EVEN", base + dt.timedelta(days=30), 4.0))
    rows.append(("NULLS", base, None))
    rows.append(("NULLS", base + dt.timedelta(days=1), float("nan")))
    rows.append(("NULLS", base + dt.timedelta(days=2), 2.0))
    return rows


def test_with_previous_matches_sorted_scan(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = {
        (r["k"], r["t"]): (r["_prev"]["t"] if r["_prev"] else None, r["_prev"]["v"] if r["_prev"] else None)
        for r in with_previous(df, ["k"], "t", ["v"], bucket_hours=24).collect()
    }
    expected = {}
    by_key = {}
    for k, t, v in rows:
        by_key.setdefault(k, []).append((t, v))
    for k, items in by_key.items():
        items.sort(key=lambda x: x[0])
        prev = (None, None)
        for t, v in items:
            expected[(k, t)] = prev
            prev = (t, v)
    assert got.keys() == expected.keys()
    for key, (pt, pv) in expected.items():
        gt, gv = got[key]
        assert gt == pt
        assert (gv is None and pv is None) or gv == pv or (gv != gv and pv != pv)


def test_grouped_median_is_exact(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = {r["k"]: r["m"] for r in grouped_median(df, ["k"], "v", "m", pieces=16).collect()}
    values = {}
    for k, _, v in rows:
        if v is not None and v == v:
            values.setdefault(k, []).append(v)
    assert got.keys() == values.keys()
    for k, vs in values.items():
        assert abs(got[k] - statistics.median(vs)) <= 1e-12, k


def test_grouped_median_matches_spark_median(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 5).cast("string").alias("k"), (F.pmod(F.col("id") * 7919, F.lit(1013)) / 7.0).alias("v")
    )
    exact = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.median("v").alias("m")).collect()}
    got = {r["k"]: r["m"] for r in grouped_median(df, ["k"], "v", "m").collect()}
    assert got == exact


def test_grouped_median_spreads_a_large_group(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 'a', 'b') AS k", "double(id % 700) AS v")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = grouped_median(df, ["k"], "v", "m")._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # Values meet the cut points by slice, and are counted by range after an exchange of their own.
    assert re.search(r"hashpartitioning\(k#\d+, _slice#\d+", plan)
    assert re.search(r"hashpartitioning\(k#\d+, _piece#\d+", plan)

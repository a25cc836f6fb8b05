"""Streaming jobs end equal to their batch counterparts, across stops and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import same_value
from fundscreen.operators import earnings, quotes, statements
from fundscreen.plans import market
from fundscreen.sources.landed import read_landed
from fundscreen.streaming import alerts, jobs
from fundscreen.streaming.versioned import VersionedTable

SLICES = 5


def land(spark, data_dir, table, folder, order="landed_at", only=None):
    """Write the table as landing files, one per ``order`` slice, oldest first."""
    df = read_landed(spark, data_dir, table)
    bounds = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / SLICES
    paths = []
    for i in range(SLICES) if only is None else only:
        cond = F.col(order) >= F.lit(lo + step * i)
        if i < SLICES - 1:
            cond = cond & (F.col(order) < F.lit(lo + step * (i + 1)))
        path = os.path.join(folder, f"slice-{i}")
        df.where(cond).write.parquet(path)
        paths.append(path)
    return paths


def rows(df, keys):
    return {tuple(r[k] for k in keys): tuple(r) for r in df.collect()}


def assert_equal_tables(a, b, keys):
    ra, rb = rows(a.select(*b.columns), keys), rows(b, keys)
    assert ra.keys() == rb.keys()
    for k in ra:
        assert all(same_value(x, y) for x, y in zip(ra[k], rb[k])), (k, ra[k], rb[k])


def test_latest_quotes_stream_with_restart(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # A first run sees two landed slices and stops; the restart finds the rest.
    land(spark, sf001, "quote_snapshots", landing, only=[0, 1])
    jobs.stream_latest_quotes(spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1).awaitTermination()
    land(spark, sf001, "quote_snapshots", landing, only=range(2, SLICES))
    jobs.stream_latest_quotes(
        spark, os.path.join(landing, "*"), table, ckpt, files_per_batch=1, full_every=3
    ).awaitTermination()
    assert VersionedTable(spark, table).current_version() % 3 == 0
    result = jobs.read_latest_quotes(spark, table)
    expected = quotes.latest_quote_per_ticker(read_landed(spark, sf001, "quote_snapshots"))
    assert_equal_tables(result, expected, ["ticker"])


def test_statement_upserts_stream(spark, sf001, scratch):
    for table in ("income_lines", "balance_lines"):
        landing = os.path.join(scratch, f"landing-{table}")
        land(spark, sf001, table, landing)
        out, ckpt = os.path.join(scratch, f"out-{table}"), os.path.join(scratch, f"ckpt-{table}")
        jobs.stream_statement_upserts(spark, os.path.join(landing, "*"), table, out, ckpt, files_per_batch=1).awaitTermination()
        assert VersionedTable(spark, out).current_version() is None  # only the batches' own rows were written
        result = jobs.read_statement_lines(spark, out)
        expected = statements.merge_lines(read_landed(spark, sf001, table))
        assert_equal_tables(result, expected, ["ticker", "period_end", "item"])


def test_flatten_earnings_stream_drops_relanded_documents(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, sf001, "earnings_docs", landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.stream_flatten_earnings(spark, os.path.join(landing, "*"), out, ckpt, files_per_batch=1).awaitTermination()
    result = spark.read.parquet(out)
    expected = earnings.flatten_earnings_docs(read_landed(spark, sf001, "earnings_docs"))
    assert result.count() == expected.count()
    assert_equal_tables(result, expected, ["ticker", "fetched_at", "position"])


def test_hourly_counts_stream(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    land(spark, sf001, "quote_snapshots", landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.stream_hourly_fetch_counts(spark, os.path.join(landing, "*"), out, ckpt, files_per_batch=1).awaitTermination()
    result = jobs.read_hourly_fetch_counts(spark, out)
    snaps = read_landed(spark, sf001, "quote_snapshots").where(
        F.col("landed_at") <= F.col("fetched_at") + F.expr("INTERVAL 10 days")
    ).select("ticker", "fetched_at").distinct()
    expected = snaps.groupBy(F.date_trunc("hour", "fetched_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("ticker").alias("tickers")
    )
    assert_equal_tables(result, expected, ["window_start"])


def test_a_snapshot_counts_until_ten_days_after_its_fetch(spark, scratch):
    fetched = dt.datetime(2024, 1, 1, 5, 30)
    late = fetched + dt.timedelta(days=10)
    batches = [
        [("A", late, late)], [("B", fetched, late), ("B", fetched, late)], [("B", fetched, late), ("C", fetched, late + dt.timedelta(microseconds=1))],
    ]
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, "ticker string, fetched_at timestamp, landed_at timestamp").write.parquet(f"{scratch}/landing/{i}")
        jobs.stream_hourly_fetch_counts(spark, f"{scratch}/landing/*", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    hour = lambda t: t.replace(minute=0)
    found = jobs.read_hourly_fetch_counts(spark, f"{scratch}/out").collect()
    assert sorted(map(tuple, found)) == [(hour(fetched), 1, 1), (hour(late), 1, 1)]


def plain_alerts(spark, data_dir):
    """The alerts of all snapshots at once, one ticker after the other."""
    slots = market.eps_history(spark, data_dir)
    judged = alerts.entry_ranges(read_landed(spark, data_dir, "quote_snapshots"), slots).distinct().orderBy("ticker", "fetched_at").collect()
    return {
        tuple(r)[:4] for before, r in zip([None, *judged], judged)
        if r.in_range and not (before and before.ticker == r.ticker and before.in_range)
    }


@pytest.mark.parametrize("order", ["landed_at", "fetched_at", "currentPrice"])
def test_alerts_do_not_depend_on_landing_order_or_stops(spark, sf001, scratch, order):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "table", "ckpt"))
    documents = read_landed(spark, sf001, "earnings_docs")
    quotes_table = read_landed(spark, sf001, "quote_snapshots").withColumn("slice", F.ntile(4).over(Window.orderBy(order)))
    for i in (2, 1, 4, 3):  # each slice is one run, so every run but the first is a restart
        quotes_table.where(F.col("slice").isin(i, i % 4 + 1)).drop("slice").write.parquet(f"{landing}/{i}")
        alerts.stream_entry_alerts(spark, f"{landing}/*", documents, table, ckpt).awaitTermination()
    found = alerts.read_entry_alerts(spark, table).collect()
    expected = plain_alerts(spark, sf001)
    assert set(map(tuple, found)) == expected and len(found) == len(expected) > 0

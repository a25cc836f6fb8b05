"""Summaries and exports of scored requests, and scorecard history, against plain Python over the scorecards."""

import uuid

import pytest
from pyspark.sql import functions as F

from fundscreen.plans import market
from fundscreen.sources.landed import read_landed, read_landed_path


def test_gaps_earn_points_only_in_the_compatible_mode(spark, sf001):
    strict, compat = ({r.ticker: r.test_points for r in job(spark, sf001).collect()} for job in (market.market_scorecard, market.scorecard_compat))
    expected = {(t, strict[t], compat[t], compat[t] - strict[t]) for t in strict if compat[t] != strict[t]}
    assert set(map(tuple, market.missing_data_points(spark, sf001).collect())) == expected and all(r[3] > 0 for r in expected)


def test_a_column_that_a_batch_lacks_is_null(spark, sf001, scratch):
    quotes = read_landed(spark, sf001, "quote_snapshots")
    early = F.year("fetched_at") == 2023
    quotes.where(early).write.parquet(f"{scratch}/a")
    quotes.where(~early).drop("payoutRatio", "currency").write.parquet(f"{scratch}/b")
    expected = quotes.withColumns({c: F.when(early, F.col(c)) for c in ("payoutRatio", "currency")})
    found = read_landed_path(spark, [f"{scratch}/a", f"{scratch}/b"], "quote_snapshots")
    assert found.columns == quotes.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))

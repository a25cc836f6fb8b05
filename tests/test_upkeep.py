"""Fetch planning, scorecards in one currency, and refreshing only what changed."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fundscreen.config import USD_RATES
from fundscreen.plans import ingest, market, upkeep
from fundscreen.sources.landed import Sources, read_landed

RUNS = ["2023-07-01", "2024-01-01", "2024-07-01", "2025-02-01"]


def by_ticker(card):
    return {r.ticker: r.asDict() for r in card.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fetch_plan_equals_a_plain_sort(spark, request, which):
    data_dir = request.getfixturevalue(which)
    asked, newest = defaultdict(set), {}
    for r in ingest.parse_screen_requests(spark, data_dir).collect():
        asked[r.ticker].add(r.request_id)
    for name in upkeep.FETCHED:
        for r in read_landed(spark, data_dir, name).select("ticker", "fetched_at").collect():
            newest[r.ticker, name] = max(newest.get((r.ticker, name), r.fetched_at), r.fetched_at)
    oldest = dt.datetime(2025, 1, 1) - dt.timedelta(days=90)
    stale = [(t, s, newest.get((t, s)), len(ids)) for t, ids in asked.items() for s in upkeep.FETCHED if newest.get((t, s), dt.datetime.min) < oldest]
    stale.sort(key=lambda r: (-r[3], r[2] or dt.datetime.min, r[0], r[1]))
    found = upkeep.plan_vendor_fetches(spark, data_dir).orderBy("position").collect()
    assert [tuple(r) for r in found] == [(*r, i) for i, r in enumerate(stale, 1)] and stale


def test_usd_scorecard_converts_amounts_only(spark, sf001):
    plain, found = by_ticker(market.market_scorecard(spark, sf001)), by_ticker(market.usd_scorecard(spark, sf001))
    assert plain.keys() == found.keys() and {r["currency"] for r in found.values()} >= {"USD", "GBP"}
    money = ["total_revenue_m", "pretax_income_m", "total_assets_m", "current_assets_m", "current_liabilities_m", "long_term_debt_m"]
    judged = {"market_cap_bn", *money, "net_current_assets_m", "preconditions", "test0", "test1", "test2_2", "test_points"}
    for ticker, row in found.items():
        rate, own = USD_RATES.get(row.pop("currency")), plain[ticker]
        if rate == 1:
            assert row == own
        assert all(row[c] == own[c] for c in row if c not in judged)
        assert all(row[c] == (None if rate is None or own[c] is None else pytest.approx(own[c] * rate)) for c in money)
        assert (row["market_cap_bn"] is None) == (rate is None)
        assert row["test1"] == (None if row["total_revenue_m"] is None else row["total_revenue_m"] >= 600)


def test_refresh_scores_what_changed_and_ends_like_a_full_run(spark, sf001, scratch):
    src, stored = Sources.load(spark, sf001), upkeep.StoredScorecards(spark, f"{scratch}/stored")
    for run in RUNS[:-1]:
        stored.refresh(src, run)
    halfway = stored.read().count()
    upkeep.StoredScorecards(spark, f"{scratch}/stored").refresh(src, RUNS[-2])  # a repeated run changes nothing
    assert stored.read().count() == halfway > 0
    stored.refresh(src, RUNS[-1], everything=True)

    found, expected = by_ticker(stored.read()), by_ticker(market.market_scorecard(spark, sf001))
    landed = [getattr(src, n).groupBy("ticker").agg(F.max("landed_at").alias("at")) for n in src.__dataclass_fields__ if n != "actions"]
    last = defaultdict(lambda: dt.datetime.min)
    for table in (*landed, src.actions.groupBy("ticker").agg(F.max(F.col("action_date").cast("timestamp")).alias("at"))):
        for r in table.collect():
            last[r.ticker] = max(last[r.ticker], r.at)
    runs = [dt.datetime.fromisoformat(r) for r in RUNS]
    for ticker, row in found.items():
        assert row.pop("last_update") == next((r for r in runs if last[ticker] <= r), runs[-1])
        expected[ticker].pop("last_update")
    assert found == expected
    assert stored.read().count() == len(found)

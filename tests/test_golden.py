"""Hand-worked scorecards of one company and variants that each change one input."""

import datetime as dt

import pytest

from fundscreen.operators.valuation import COMPAT, STRICT
from fundscreen.plans.scorecard import build_scorecard, scorecard_parts
from fundscreen.sources.landed import Sources
from fundscreen.sources.schemas import (
    DIVIDEND_ACTIONS,
    EARNINGS_DOCS,
    QUOTE_SNAPSHOTS,
    SCREENER_SNAPSHOTS,
    STATEMENT_LINES,
)

# A made-up company used only by these tests.
FETCH = dt.datetime(2024, 6, 1, 12, 0, 0)
LANDED = dt.datetime(2024, 6, 1, 12, 5, 0)
GOOD_QUOTE = dict(
    ticker="GOOD", fetched_at=FETCH, landed_at=LANDED, shortName="Good Co", sectorDisp="Industrials",
    industryDisp="Tools", country="Canada", currency="CAD", marketCap=25_000_000_000, priceToBook=1.5,
    dividendYield=0.025, payoutRatio=0.2, trailingEps=5.0, returnOnEquity=0.18, currentRatio=2.5,
    debtToEquity=45.0, currentPrice=40.0,
)
GOOD_EPS = {2023: "5.0", 2022: "4.5", 2021: "4.0", 2020: "3.5", 2019: "3.2", 2018: "3.0",
            2017: "2.6", 2016: "2.2", 2015: "2.0", 2014: "1.8"}


def _income():
    return [
        ("Total Revenue", dt.date(2023, 12, 31), 9.0e9), ("Total Revenue", dt.date(2022, 12, 31), 8.0e9),
        ("Pretax Income", dt.date(2023, 12, 31), 1.2e9), ("Pretax Income", dt.date(2022, 12, 31), None),
    ]


def _balance():
    d = dt.date(2023, 12, 31)
    return [("Total Assets", d, 20e9), ("Current Assets", d, 5e9), ("Current Liabilities", d, 2e9), ("Long Term Debt", d, 1.5e9)]


def _actions():
    return [(dt.date(1990, 3, 15), 0.1), (dt.date(2023, 3, 15), 0.5), (dt.date(1998, 6, 1), 0.0)]


def _eps_elements(eps: dict):
    return [(f"{y}-12-31" if isinstance(y, int) else y, v) for y, v in sorted(eps.items(), key=lambda kv: str(kv[0]), reverse=True)]


def build(spark, quote=None, income=None, balance=None, actions=None, eps=None, extra_elements=()):
    quote = {**GOOD_QUOTE, **(quote or {})}
    q = spark.createDataFrame([tuple(quote[f.name] for f in QUOTE_SNAPSHOTS.fields)], QUOTE_SNAPSHOTS)
    s = spark.createDataFrame([("GOOD", FETCH, LANDED, {"EPS past 5Y": "32.50%", "LT Debt/Eq": "0.40"})], SCREENER_SNAPSHOTS)

    def lines(rows):
        return [("GOOD", FETCH, LANDED, d, item, v) for item, d, v in rows]

    inc = spark.createDataFrame(lines(_income() if income is None else income), STATEMENT_LINES)
    bal = spark.createDataFrame(lines(_balance() if balance is None else balance), STATEMENT_LINES)
    act = spark.createDataFrame([("GOOD", d, v, 0.0) for d, v in (_actions() if actions is None else actions)], DIVIDEND_ACTIONS)
    elements = [{"fiscalDateEnding": d, "reportedEPS": v} for d, v in _eps_elements(GOOD_EPS if eps is None else eps)]
    elements += [{"fiscalDateEnding": d, "reportedEPS": v} for d, v in extra_elements]
    docs = spark.createDataFrame([("GOOD", FETCH, LANDED, elements)], EARNINGS_DOCS)
    return Sources(q, s, inc, bal, act, docs)


def card(spark, mode=STRICT, **changes):
    rows = build_scorecard(scorecard_parts(build(spark, **changes)), 2023, missing=mode).collect()
    assert len(rows) == 1
    return rows[0]


def test_good_company(spark):
    r = card(spark)
    expected = dict(
        pe=8.0, earnings_yield_pct=12.5, price_to_assets=12.99, net_current_assets_m=3000.0,
        first_dividend_year=1990, dividends_since_year=1999, recent_eps_avg=4.5, older_eps_avg=2.0,
        growth=2.5, growth_pct=125.0, intrinsic_value=136.36, margin_of_safety=3.41, max_entry_price=75.0,
        preconditions=True, test_points=10, market_cap_bn=25.0, dividend_yield_pct=2.5, eps_growth_5y_pct=32.5,
        lt_debt_equity=0.4, total_debt_equity=0.45, last_update=dt.datetime(2025, 1, 1),
    )
    for k, v in expected.items():
        assert r[k] == v, (k, r[k], v)


def _without(eps, year):
    return {y: v for y, v in eps.items() if y != year}


VARIANTS = {
    "NO_STATEMENTS": (dict(income=[], balance=[]), 7, 9),
    "NO_LIABILITIES": (dict(balance=[x for x in _balance() if x[0] != "Current Liabilities"]), 9, 10),
    "SHORT_EPS": (dict(eps={**_without(GOOD_EPS, 2014), 2013: "1.8"}), 7, 9),
    "BAD_EPS": (dict(eps={**GOOD_EPS, 2019: "None"}), 9, 9),
    "ZERO_BASE": (dict(eps={**GOOD_EPS, 2014: "0", 2015: "0", 2016: "0"}), 8, 8),
    "NEGATIVE_BASE": (dict(eps={**GOOD_EPS, 2014: "-1.8", 2015: "-2.0", 2016: "-2.2"}), 7, 7),
    "LOSS": (dict(quote=dict(trailingEps=-2.0)), 9, 9),
    "ZERO_EPS": (dict(quote=dict(trailingEps=0.0)), 9, 9),
    "NO_PB": (dict(quote=dict(priceToBook=None)), 10, 10),
    "NO_ACTIONS": (dict(actions=[]), 9, 9),
    "LATE_SPLIT": (dict(actions=_actions() + [(dt.date(2020, 8, 1), 0.0)]), 9, 9),
    "NEWER_PERIOD": (dict(income=_income() + [("Net Income", dt.date(2024, 12, 31), 1e9)]), 8, 10),
    "FUTURE_EPS": (dict(eps={**GOOD_EPS, 2024: "9.0"}), 10, 10),
    "TWO_REPORTS": (dict(extra_elements=[("2023-06-30", "1.0")]), 10, 10),
}


@pytest.mark.parametrize("name", sorted(VARIANTS))
def test_variant_points(spark, name):
    changes, strict_points, compat_points = VARIANTS[name]
    assert card(spark, STRICT, **changes)["test_points"] == strict_points
    assert card(spark, COMPAT, **changes)["test_points"] == compat_points


def test_variant_details(spark):
    r = card(spark, eps={**GOOD_EPS, 2014: "-1.8", 2015: "-2.0", 2016: "-2.2"})
    assert (r["growth_pct"], r["intrinsic_value"], r["test3"], r["test5"], r["test8"]) == (-325.0, -313.64, False, False, False)
    r = card(spark, quote=dict(trailingEps=-2.0))
    assert (r["pe"], r["test6"], r["price_to_assets"], r["test7"], r["max_entry_price"]) == (-20.0, True, None, None, -30.0)
    r = card(spark, quote=dict(trailingEps=0.0))
    assert (r["pe"], r["test6"], r["test7"]) == (None, None, True)
    r = card(spark, quote=dict(priceToBook=None))
    assert (r["pb"], r["price_to_assets"]) == (0.0, 0.0)
    short = {**_without(GOOD_EPS, 2014), 2013: "1.8"}
    assert card(spark, eps=short)["max_entry_price"] is None
    assert card(spark, COMPAT, eps=short)["max_entry_price"] == 75.0
    r = card(spark, actions=_actions() + [(dt.date(2020, 8, 1), 0.0)])
    assert (r["dividends_since_year"], r["test4"]) == (2021, False)
    r = card(spark, actions=[])
    assert (r["first_dividend_year"], r["dividends_since_year"], r["test4"]) == (None, None, None)
    r = card(spark, income=_income() + [("Net Income", dt.date(2024, 12, 31), 1e9)])
    assert (r["total_revenue_m"], r["test0"], r["test1"]) == (None, None, None)
    assert card(spark, extra_elements=[("2023-06-30", "1.0")])["eps_y0"] == 5.0


def test_compat_points_never_below_strict(spark, sf001):
    from pyspark.sql import functions as F

    src = Sources.load(spark, sf001)
    parts = scorecard_parts(src)
    strict = build_scorecard(parts).select("ticker", F.col("test_points").alias("s"))
    compat = build_scorecard(parts, missing=COMPAT).select("ticker", F.col("test_points").alias("c"))
    joined = strict.join(compat, "ticker")
    assert joined.count() == strict.count()
    assert joined.where(F.col("c") < F.col("s")).count() == 0
    assert joined.where((F.col("s") < 0) | (F.col("c") > 10)).count() == 0

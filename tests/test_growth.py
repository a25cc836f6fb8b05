"""Steps whose cost must follow the number of tickers and fetches, not grow faster than the tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from fundscreen.operators import dividends, models, statements
from fundscreen.operators.sequences import grouped_median
from fundscreen.plans import market, resume
from fundscreen.plans.scorecard import market_scorecard_from
from fundscreen.sources.landed import Sources
from fundscreen.sources.schemas import LANDED_SCHEMAS


def plan_of(df):
    """The plan with its scans last."""
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("newest", [statements.latest_income_items, statements.latest_balance_items])
def test_statement_lines_are_reduced_before_any_sort(spark, newest):
    plan = plan_of(newest(spark.createDataFrame([], LANDED_SCHEMAS["income_lines"])))
    assert plan.rindex("HashAggregate") > plan.rindex("Sort ")


def test_actions_are_dealt_out_before_copies_are_sought(spark):
    day = dt.date(2024, 3, 1)
    rows = [("A", day, 0.5, None), ("A", day, 0.5, None), ("B", day, None, 2.0), (None, day, 0.5, None)]
    curated = dividends.ingest_dividend_actions(spark.createDataFrame(rows, LANDED_SCHEMAS["dividend_actions"]))
    plan = plan_of(curated)
    assert plan.rindex("Exchange") > plan.rindex("HashAggregate")
    assert curated.count() == 3


def test_small_groups_get_no_cut_points(spark):
    df = spark.range(60).selectExpr("id % 20 AS k", "double(id) AS v")
    medians = grouped_median(df, ["k"], "v", "m")
    assert re.search(r"_distinct#\d+L? > 512", medians._jdf.queryExecution().optimizedPlan().toString())
    assert {r.k: r.m for r in medians.collect()} == {k: k + 20.0 for k in range(20)}


def test_few_actions_decide_the_dividend_record(spark):
    days = [dt.date(2000 + n, 1, 1) for n in range(20)]
    rows = [("A", day, 0.0 if n == 7 else 1.0, None) for n, day in enumerate(days)] + [("B", days[3], None, 2.0)]
    actions = spark.createDataFrame(rows, LANDED_SCHEMAS["dividend_actions"])
    changes = dividends.record_changes(actions)
    assert sorted((r.ticker, r.action_date) for r in changes.collect()) == [("A", days[0]), ("A", days[7]), ("B", days[3])]
    assert sorted(dividends.dividend_record(changes).collect()) == sorted(dividends.dividend_record(actions).collect())


def test_a_run_has_a_bounded_number_of_chunks(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(resume, "MOST_CHUNKS", 2)
    # Only the chunks matter here, not their scores.
    blank = [F.lit(None).cast("int").alias(c) for c in resume.REQUEST_SCORECARD_COLUMNS]
    monkeypatch.setattr(resume, "score_parsed_requests", lambda parts, parsed: parsed.select(*blank))
    assert resume.resume_requests(spark, sf001, f"{scratch}/out", f"{scratch}/done", chunk_size=1) == 2


def test_a_scorecard_of_some_tickers(spark, sf001):
    src = Sources.load(spark, sf001)
    some = src.quotes.select("ticker").distinct().orderBy("ticker").limit(3)
    card = market_scorecard_from(src, universe=some)
    assert sorted(r.ticker for r in card.select("ticker").collect()) == sorted(r.ticker for r in some.collect())


def test_clusters_settle_within_few_rounds(spark, sf001):
    clusters = models.peer_clusters(market.quote_fundamentals(spark, sf001), max_rounds=3)
    assert clusters.agg(F.count_distinct("cluster")).first()[0] == 8

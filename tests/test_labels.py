"""Scorecards under display labels: written by runs whose column types differ, and read back."""

import uuid

import pytest
from pyspark.sql import functions as F

from fundscreen.plans import market
from fundscreen.plans.scorecard import SCORECARD_COLUMNS
from fundscreen.sources.labels import LABELS, read_labelled_history, with_labels


@pytest.fixture(scope="module")
def card(spark, sf001):
    return market.market_scorecard(spark, sf001).checkpoint()


def test_every_column_has_a_label_of_its_own(card):
    assert list(LABELS) == SCORECARD_COLUMNS and len(set(LABELS.values())) == 58
    assert with_labels(card).columns == list(LABELS.values())


@pytest.mark.parametrize("runs", [1, 3])
def test_runs_with_other_types_read_back_equal(spark, card, scratch, runs):
    nan = F.lit(float("nan"))
    numbers = [f.name for f in card.schema if f.dataType.typeName() == "double"]
    for run in range(runs):
        part = card.where(F.pmod(F.hash("ticker"), F.lit(runs)) == run).withColumns({c: F.coalesce(c, nan) for c in numbers})
        if run % 2:  # whole numbers where the run has no gap, as type inference would store them
            part = part.where("first_dividend_year is not null").withColumn("first_dividend_year", F.col("first_dividend_year").cast("long"))
            gaps = card.where((F.pmod(F.hash("ticker"), F.lit(runs)) == run) & F.col("first_dividend_year").isNull())
            with_labels(gaps.withColumns({c: F.coalesce(c, nan) for c in numbers})).write.mode("append").parquet(f"{scratch}/cards")
        else:
            part = part.withColumn("first_dividend_year", F.coalesce(F.col("first_dividend_year").cast("double"), nan))
        with_labels(part).write.mode("append").parquet(f"{scratch}/cards")
    found = read_labelled_history(spark, f"{scratch}/cards")
    assert found.schema == card.schema or [f.dataType for f in found.schema] == [f.dataType for f in card.schema]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, card.collect()), key=str)


def test_a_column_that_a_run_lacks_is_null(spark, card, scratch):
    with_labels(card).drop("TestPoints", "Company").write.parquet(f"{scratch}/cards")
    found = read_labelled_history(spark, f"{scratch}/cards")
    assert found.where("test_points is not null or company is not null").count() == 0 and found.count() == card.count()

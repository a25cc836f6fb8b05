"""Data that lands in parts or late, and empty tables."""

import datetime as dt

import pytest

from fundscreen.operators import models, quality, summaries
from fundscreen.plans import market
from fundscreen.sources.schemas import LANDED_SCHEMAS
from fundscreen.streaming import jobs


def at(hour):
    return dt.datetime(2024, 5, 1, hour)


def test_a_document_that_lands_hours_behind_is_still_flattened(spark, scratch):
    for i, (ticker, landed) in enumerate([("A", 12), ("B", 9), ("A", 12)]):
        row = (ticker, at(1), at(landed), [("2023-12-31", "1.5")])
        spark.createDataFrame([row], LANDED_SCHEMAS["earnings_docs"]).write.parquet(f"{scratch}/in/part-{i}")
    jobs.stream_flatten_earnings(spark, f"{scratch}/in/*", f"{scratch}/out", f"{scratch}/state", files_per_batch=1).awaitTermination()
    assert sorted(r.ticker for r in spark.read.parquet(f"{scratch}/out").collect()) == ["A", "B"]


def test_clusters_that_do_not_settle_are_an_error(spark, sf001):
    with pytest.raises(RuntimeError, match="clusters still change"):
        models.peer_clusters(market.quote_fundamentals(spark, sf001), max_rounds=1)


def test_reports_of_empty_tables(spark):
    empty = spark.createDataFrame([], "test_points int")
    assert [tuple(r) for r in summaries.score_histogram(empty).collect()] == [(p, 0, None) for p in range(11)]
    assert tuple(quality.repeated_row_counts({"t": empty}).first()) == ("t", 0, 0, 0)


def test_repeated_rows_are_told_apart_by_every_value(spark):
    moment = dt.datetime(2024, 5, 1, 1, 0, 0, 1)
    rows = [
        ("a", None, 0.0, at(1), {"k": "1", "l": None}, [("x", None)]),
        ("a", None, -0.0, at(1), {"l": None, "k": "1"}, [("x", None)]),
        (None, "a", 0.0, at(1), {"k": "1", "l": None}, [("x", None)]),
        ("a", "", 0.0, at(1), {"k": "1", "l": None}, [("x", None)]),
        ("a", None, None, at(1), {"k": "1", "l": None}, [("x", None)]),
        ("a", None, 0.0, moment, {"k": "1", "l": None}, [("x", None)]),
        ("a", None, 0.0, at(1), {"k": "1", "l": ""}, [("x", None)]),
        ("a", None, 0.0, at(1), {"k": "1", "l": None}, [(None, "x")]),
    ]
    table = spark.createDataFrame(rows, "p string, q string, n double, t timestamp, m map<string,string>, e array<struct<f:string,g:string>>")
    assert tuple(quality.repeated_row_counts({"t": table}).first()) == ("t", 8, 7, 1)


def test_only_digests_of_rows_are_moved_to_count_repeats(spark, sf001, capsys):
    quality.repeated_row_counts({"income_lines": spark.read.parquet(f"{sf001}/income_lines.parquet")}).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert len(dealt) == 1 and "hashpartitioning(_digest" in dealt[0]

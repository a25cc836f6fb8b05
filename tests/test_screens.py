"""Sector value screen and run drift on hand-built scorecard rows."""

import datetime as dt

from fundscreen.operators.summaries import run_drift, sector_value_screen

_SCHEMA = (
    "ticker string, company string, sector string, preconditions boolean, test_points int, "
    "margin_of_safety double, price double, max_entry_price double"
)


def test_screen_keeps_passers_and_ranks_within_sector(spark):
    rows = [
        ("A", "a", "Tech", True, 9, 1.5, 10.0, 12.0),
        ("B", "b", "Tech", True, 8, 2.5, 10.0, 12.0),
        ("C", "c", "Tech", True, 8, None, 10.0, 12.0),  # no margin: ranked last
        ("D", "d", "Tech", True, 7, 9.0, 10.0, 12.0),  # too few points
        ("E", "e", "Tech", False, 10, 9.0, 10.0, 12.0),  # fails the preconditions
        ("F", "f", "Tech", None, 10, 9.0, 10.0, 12.0),  # unknown preconditions do not pass
        ("G", "g", None, True, 10, 1.0, 10.0, 12.0),  # a missing sector is its own group
        ("H", "h", "Energy", True, 8, 1.5, 10.0, 12.0),
        ("I", "i", "Energy", True, 8, 1.5, 10.0, 12.0),  # tie on margin: ticker order
    ]
    card = spark.createDataFrame(rows, _SCHEMA)
    got = sorted((r["sector"] or "", r["rank"], r["ticker"]) for r in sector_value_screen(card).collect())
    assert got == [("", 1, "G"), ("Energy", 1, "H"), ("Energy", 2, "I"), ("Tech", 1, "B"), ("Tech", 2, "A"), ("Tech", 3, "C")]
    looser = {r["ticker"] for r in sector_value_screen(card, min_points=7).collect()}
    assert looser == {"A", "B", "C", "D", "G", "H", "I"}


def test_run_drift_compares_the_two_newest_runs(spark):
    t = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [
        # A: three runs; only the two newest count. The newest run was appended twice.
        ("A", t[0], 1.0, "x", None),
        ("A", t[1], 2.0, "x", None),
        ("A", t[2], 2.0, "y", None),
        ("A", t[2], 2.0, "y", None),
        # B: NULL to value and NaN to NaN.
        ("B", t[0], float("nan"), None, 3),
        ("B", t[1], float("nan"), "z", 3),
        # C: unchanged between runs.
        ("C", t[1], 5.0, "c", 1),
        ("C", t[2], 5.0, "c", 1),
        # D: one run only.
        ("D", t[2], 1.0, "d", 1),
    ]
    history = spark.createDataFrame(rows, "ticker string, last_update timestamp, price double, sector string, points int")
    drift = run_drift(history, "ticker", "last_update", ["ticker", "price", "sector", "points", "last_update"])
    out = {r["ticker"]: r for r in drift.collect()}
    assert set(out) == {"A", "B", "C", "D"}
    assert (out["A"]["newest_run"], out["A"]["previous_run"]) == (t[2], t[1])
    assert out["A"]["changed_columns"] == ["sector"] and out["A"]["changes"] == 1
    assert out["B"]["changed_columns"] == ["sector"]
    assert out["C"]["changed_columns"] == [] and out["C"]["changes"] == 0
    assert out["D"]["previous_run"] is None and out["D"]["changed_columns"] is None and out["D"]["changes"] is None

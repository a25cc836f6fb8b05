"""Dividend growth streaks on hand-built actions."""

import datetime as dt

from fundscreen.operators.dividends import dividend_growth_streaks


def _d(y, m=6):
    return dt.date(y, m, 15)


def test_growth_streaks_on_odd_rows(spark):
    rows = [
        # AAA: 2010 < 2011 < 2012 (two rises), 2013 flat at 0.12, then 2014, 2015 and 2016 rise (three).
        ("AAA", _d(2010), 0.10, 0.0), ("AAA", _d(2011), 0.11, 0.0), ("AAA", _d(2012), 0.12, 0.0),
        ("AAA", _d(2013, 3), 0.06, 0.0), ("AAA", _d(2013, 9), 0.06, 0.0),
        ("AAA", _d(2014), 0.13, 0.0), ("AAA", _d(2015), 0.14, 0.0), ("AAA", _d(2016), 0.15, 0.0),
        # A copied row counts once; NULL and zero dividends are no payment.
        ("AAA", _d(2016), 0.15, 0.0), ("AAA", _d(2016, 8), None, 0.0), ("AAA", _d(2016, 9), 0.0, 2.0),
        # BBB: a gap year breaks the run, and the last paying year fell.
        ("BBB", _d(2000), 0.5, 0.0), ("BBB", _d(2001), 0.6, 0.0), ("BBB", _d(2003), 0.7, 0.0), ("BBB", _d(2004), 0.4, 0.0),
        # FFF: two runs of two rises each; the later run wins the tie.
        ("FFF", _d(2001), 1.0, 0.0), ("FFF", _d(2002), 2.0, 0.0), ("FFF", _d(2003), 3.0, 0.0),
        ("FFF", _d(2004), 1.0, 0.0), ("FFF", _d(2005), 2.0, 0.0), ("FFF", _d(2006), 3.0, 0.0),
        # CCC: one paying year only.
        ("CCC", _d(2020), 1.0, 0.0),
        # DDD: only a split and a NULL dividend, so no paying year and no row.
        ("DDD", _d(2020), 0.0, 4.0), ("DDD", _d(2021), None, 0.0),
        # EEE: sums that differ only in float rounding are equal, not a rise.
        ("EEE", _d(2018, 1), 0.1, 0.0), ("EEE", _d(2018, 2), 0.2, 0.0), ("EEE", _d(2019), 0.3, 0.0),
    ]
    df = spark.createDataFrame(rows, "ticker string, action_date date, dividends double, stock_splits double")
    got = {r["ticker"]: tuple(r)[1:] for r in dividend_growth_streaks(df).collect()}
    assert got == {
        "AAA": (3, 2014, 2016, 3, 2016),
        "BBB": (1, 2001, 2001, 0, 2004),
        "CCC": (0, None, None, 0, 2020),
        "EEE": (0, None, None, 0, 2019),
        "FFF": (2, 2005, 2006, 2, 2006),
    }

"""Statement pivot on hand-built line items."""

import datetime as dt

from fundscreen.operators.statements import merge_lines, statement_item_pivot

_LINES = "ticker string, fetched_at timestamp, period_end date, item string, value double"


def test_pivot_keeps_periods_with_only_other_items(spark):
    t1, t2 = dt.datetime(2024, 1, 5), dt.datetime(2024, 6, 5)
    p1, p2, p3 = dt.date(2022, 12, 31), dt.date(2023, 12, 31), dt.date(2024, 3, 31)
    income = spark.createDataFrame(
        [
            ("AAA", t1, p1, "Total Revenue", 100.0),
            ("AAA", t2, p1, "Total Revenue", 110.0),  # a newer fetch restates the value
            ("AAA", t1, p1, "Diluted EPS", 1.5),
            ("AAA", t2, p2, "Pretax Income", None),  # a blank cell stays NULL
            ("AAA", t1, p2, "Pretax Income", 7.0),
            ("AAA", t2, p3, "Diluted EPS", 0.4),  # a period holding only an unlisted item
        ],
        _LINES,
    )
    balance = spark.createDataFrame(
        [
            ("AAA", t1, p1, "Total Assets", 500.0),
            ("BBB", t1, p2, "Ordinary Shares Number", 9.0),  # only in the balance sheet, only unlisted
        ],
        _LINES,
    )
    got = {(r["ticker"], r["period_end"]): r for r in statement_item_pivot(merge_lines(income), merge_lines(balance)).collect()}
    assert set(got) == {("AAA", p1), ("AAA", p2), ("AAA", p3), ("BBB", p2)}
    assert got[("AAA", p1)]["total_revenue"] == 110.0 and got[("AAA", p1)]["total_assets"] == 500.0
    assert got[("AAA", p2)]["pretax_income"] is None
    for key in (("AAA", p3), ("BBB", p2)):
        row = got[key]
        assert all(row[c] is None for c in row.asDict() if c not in ("ticker", "period_end"))

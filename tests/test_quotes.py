"""Daily last quote on hand-built snapshots."""

import datetime as dt
import math

from fundscreen.operators.quotes import daily_last_quote

_SNAPS = "ticker string, fetched_at timestamp, landed_at timestamp, currentPrice double, marketCap bigint"


def test_daily_last_quote_on_odd_rows(spark):
    day1, day2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)

    def at(day, h, m=0):
        return dt.datetime(day.year, day.month, day.day, h, m)

    rows = []
    # A hot ticker polled every ten minutes for two days; every snapshot landed twice (copies).
    for day in (day1, day2):
        for i in range(144):
            fetched = at(day, 0) + dt.timedelta(minutes=10 * i)
            for _ in range(2):
                rows.append(("HOT", fetched, fetched + dt.timedelta(hours=1), float(i), 1000 + i))
    rows += [
        # The newest snapshot of the day has a NaN price and no market cap: both stay empty.
        ("ODD", at(day1, 9), at(day1, 10), 5.0, 50),
        ("ODD", at(day1, 23, 59), at(day2, 1), float("nan"), None),
        # A snapshot just after midnight UTC belongs to the next day.
        ("ODD", at(day2, 0, 1), at(day2, 2), 6.0, 60),
    ]
    df = spark.createDataFrame(rows, _SNAPS)
    got = {(r["ticker"], r["day"]): r for r in daily_last_quote(df).collect()}
    assert set(got) == {("HOT", day1), ("HOT", day2), ("ODD", day1), ("ODD", day2)}
    for day in (day1, day2):
        hot = got[("HOT", day)]
        assert hot["snapshots"] == 144 and hot["fetched_at"] == at(day, 23, 50)
        assert hot["price"] == 143.0 and hot["market_cap"] == 1143
    odd1 = got[("ODD", day1)]
    assert odd1["snapshots"] == 2 and odd1["fetched_at"] == at(day1, 23, 59)
    assert odd1["price"] is None and odd1["market_cap"] is None
    odd2 = got[("ODD", day2)]
    assert odd2["snapshots"] == 1 and odd2["price"] == 6.0 and not math.isnan(odd2["price"])

"""Declared schemas of the landed vendor tables.

Every scan uses one of these instead of schema inference, so a batch that lacks
a field reads it as NULL and a type change in a landing file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampType()


def _fields(*pairs: tuple[str, T.DataType]) -> list[T.StructField]:
    return [T.StructField(name, dtype, True) for name, dtype in pairs]


_FETCH = (("ticker", _S), ("fetched_at", _TS), ("landed_at", _TS))

QUOTE_SNAPSHOTS = T.StructType(
    _fields(
        *_FETCH,
        ("shortName", _S),
        ("sectorDisp", _S),
        ("industryDisp", _S),
        ("country", _S),
        ("currency", _S),
        ("marketCap", T.LongType()),
        ("priceToBook", _D),
        ("dividendYield", _D),
        ("payoutRatio", _D),
        ("trailingEps", _D),
        ("returnOnEquity", _D),
        ("currentRatio", _D),
        ("debtToEquity", _D),
        ("currentPrice", _D),
    )
)

SCREENER_SNAPSHOTS = T.StructType(
    _fields(*_FETCH, ("metrics", T.MapType(_S, _S, True)))
)

STATEMENT_LINES = T.StructType(
    _fields(*_FETCH, ("period_end", T.DateType()), ("item", _S), ("value", _D))
)

DIVIDEND_ACTIONS = T.StructType(
    _fields(
        ("ticker", _S),
        ("action_date", T.DateType()),
        ("dividends", _D),
        ("stock_splits", _D),
    )
)

EARNINGS_ELEMENT = T.StructType(_fields(("fiscalDateEnding", _S), ("reportedEPS", _S)))

EARNINGS_DOCS = T.StructType(
    _fields(*_FETCH, ("annualEarnings", T.ArrayType(EARNINGS_ELEMENT, True)))
)

SCREEN_REQUESTS = T.StructType(
    _fields(
        ("request_id", T.LongType()),
        ("requested_at", _TS),
        ("tickers_list", _S),
        ("year", _S),
        ("table_name", _S),
    )
)

LANDED_SCHEMAS: dict[str, T.StructType] = {
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "screener_snapshots": SCREENER_SNAPSHOTS,
    "income_lines": STATEMENT_LINES,
    "balance_lines": STATEMENT_LINES,
    "dividend_actions": DIVIDEND_ACTIONS,
    "earnings_docs": EARNINGS_DOCS,
    "screen_requests": SCREEN_REQUESTS,
}

QUOTE_COLUMNS = [f.name for f in QUOTE_SNAPSHOTS.fields]
QUOTE_DOUBLE_COLUMNS = [f.name for f in QUOTE_SNAPSHOTS.fields if isinstance(f.dataType, T.DoubleType)]
# The quote payload fields, in the order the vendor profile lists them.
QUOTE_PAYLOAD_FIELDS = QUOTE_COLUMNS[3:]

"""Reference SQL (DuckDB dialect) stating what the scorecard queries return.

Each constant is a complete query over views named like the landed tables. They
are written independently of the Spark plans, row-set style, and tests compare
the Spark results with them.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    # Round half away from zero on the shortest decimal text of the double,
    # which is how Spark rounds a double.
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN isnan({x}) THEN ({x}) ELSE "
        f"CAST(CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DECIMAL(38,2)) AS DOUBLE) END)"
    )


def _num(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _nn(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def _nz(c: str) -> str:
    return f"coalesce({_nn(c)}, 0.0)"


def _latest_quote(src: str = "quote_snapshots", keys: str = "ticker") -> str:
    return f"""
latest_quote AS (
  SELECT {keys}, fetched_at, landed_at, shortName, sectorDisp, industryDisp, country, currency, marketCap,
    {_nn('priceToBook')} AS priceToBook, {_nn('dividendYield')} AS dividendYield, {_nn('payoutRatio')} AS payoutRatio,
    {_nn('trailingEps')} AS trailingEps, {_nn('returnOnEquity')} AS returnOnEquity, {_nn('currentRatio')} AS currentRatio,
    {_nn('debtToEquity')} AS debtToEquity, {_nn('currentPrice')} AS currentPrice
  FROM {src}
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC) = 1
)"""

_GROWTH = "element_at(metrics, 'EPS past 5Y')[1]"
_DEBT = "element_at(metrics, 'LT Debt/Eq')[1]"

def _screener(src: str = "screener_snapshots", keys: str = "ticker") -> str:
    return f"""
screener AS (
  SELECT {keys}, fetched_at,
    CASE WHEN g = '-' THEN 0.0 ELSE {_num("left(g, greatest(length(g) - 1, 0))")} END AS eps_growth_5y_pct,
    CASE WHEN d = '-' THEN 0.0 ELSE {_num('d')} END AS lt_debt_equity
  FROM (
    SELECT {keys}, fetched_at, {_GROWTH} AS g, {_DEBT} AS d
    FROM {src}
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC) = 1
  )
)"""

def _fund(keys: str = "ticker", stamp: str = "TIMESTAMPTZ '2025-01-01 00:00:00+00'") -> str:
    qkeys = ", ".join(f"q.{k.strip()}" for k in keys.split(","))
    join = " AND ".join(f"q.{k.strip()} = s.{k.strip()}" for k in keys.split(","))
    return f"""
fund0 AS (
  SELECT {qkeys}, shortName AS company, sectorDisp AS sector, industryDisp AS industry, country,
    {_r2('coalesce(CAST(marketCap AS DOUBLE), 0.0) / 1e9')} AS market_cap_bn,
    {_r2('coalesce(priceToBook, 0.0)')} AS pb,
    {_r2('coalesce(dividendYield, 0.0) * 100.0')} AS dividend_yield_pct,
    {_r2('coalesce(payoutRatio, 0.0) * 100.0')} AS payout_ratio_pct,
    trailingEps AS eps_ttm,
    s.eps_growth_5y_pct,
    {_r2('coalesce(returnOnEquity, 0.0) * 100.0')} AS roe_pct,
    {_r2('coalesce(currentRatio, 0.0)')} AS current_ratio,
    s.lt_debt_equity,
    {_r2('coalesce(debtToEquity, 0.0) / 100.0')} AS total_debt_equity,
    {_r2('currentPrice')} AS price,
    {stamp} AS last_update
  FROM latest_quote q LEFT JOIN screener s ON {join}
),
fundamentals AS (
  SELECT *,
    {_r2('CASE WHEN eps_ttm = 0 THEN NULL ELSE price / eps_ttm END')} AS pe,
    {_r2('CASE WHEN price = 0 THEN NULL ELSE eps_ttm / price END * 100.0')} AS earnings_yield_pct,
    {_r2('CASE WHEN 22.5 * eps_ttm * pb >= 0 THEN sqrt(22.5 * eps_ttm * pb) END')} AS price_to_assets
  FROM fund0
)"""


def _statement(name: str, table: str, items: dict[str, str], keys: str = "ticker") -> str:
    cols = ",\n    ".join(f"max(CASE WHEN item = '{label}' THEN value END) / 1e6 AS {col}" for col, label in items.items())
    return f"""
{name} AS (
  SELECT {keys}, max(period_end) AS period_end,
    {cols}
  FROM (
    SELECT * FROM {table}
    QUALIFY rank() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC, period_end DESC) = 1
  )
  GROUP BY {keys}
)"""


_INCOME_ITEMS = {"total_revenue_m": "Total Revenue", "pretax_income_m": "Pretax Income"}
_BALANCE_ITEMS = {
    "total_assets_m": "Total Assets",
    "current_assets_m": "Current Assets",
    "current_liabilities_m": "Current Liabilities",
    "long_term_debt_m": "Long Term Debt",
}


def _income(src: str = "income_lines", keys: str = "ticker") -> str:
    return _statement("income", src, _INCOME_ITEMS, keys)


def _balance(src: str = "balance_lines", keys: str = "ticker") -> str:
    return _statement("balance0", src, _BALANCE_ITEMS, keys) + """,
balance AS (
  SELECT *, current_assets_m - current_liabilities_m AS net_current_assets_m FROM balance0
)"""


def _dividends(src: str = "dividend_actions", keys: str = "ticker") -> str:
    return f"""
dividends AS (
  SELECT {keys},
    CAST(year(min(action_date)) AS INTEGER) AS first_dividend_year,
    CAST(coalesce(year(max(CASE WHEN dividends = 0 THEN action_date END)) + 1, year(min(action_date))) AS INTEGER)
      AS dividends_since_year
  FROM {src}
  GROUP BY {keys}
)"""


def _elements(src: str = "earnings_docs", keys: str = "ticker") -> str:
    return f"""
newest_doc AS (
  SELECT {keys}, fetched_at, annualEarnings FROM {src}
  QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY fetched_at DESC) = 1
),
elements AS (
  SELECT {keys}, e.fiscalDateEnding AS fde,
    CASE WHEN regexp_full_match(left(e.fiscalDateEnding, 4), '[0-9]{{4}}') THEN CAST(left(e.fiscalDateEnding, 4) AS INTEGER) END
      AS fiscal_year,
    {_num('e.reportedEPS')} AS eps
  FROM (SELECT {keys}, unnest(annualEarnings) AS e FROM newest_doc)
),
kept AS (
  SELECT {keys}, fiscal_year, eps FROM elements
  WHERE fiscal_year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {keys}, fiscal_year ORDER BY fde DESC, eps DESC NULLS LAST) = 1
)"""


def _on(left: str, right: str, keys: str) -> str:
    return " AND ".join(f"{left}.{k.strip()} = {right}.{k.strip()}" for k in keys.split(","))


def _eps_history(year: str = "2023", keys: str = "ticker", year_source: str = "") -> str:
    slots = ",\n    ".join(
        f"{_r2(f'max(CASE WHEN k.fiscal_year = {year} - {n} THEN k.eps END)')} AS eps_y{n}" for n in range(10)
    )
    dkeys = ", ".join(f"d.{k.strip()}" for k in keys.split(","))
    return f"""
eps_history AS (
  SELECT {dkeys},
    {slots}
  FROM newest_doc d {year_source} LEFT JOIN kept k ON {_on('d', 'k', keys)}
  GROUP BY {dkeys}
)"""


_SLOTS = [f"eps_y{n}" for n in range(10)]

def _card(keys: str = "ticker", year: str = "2023") -> str:
    return f"""
features AS (
  SELECT f.*, i.total_revenue_m, i.pretax_income_m,
    b.total_assets_m, b.current_assets_m, b.current_liabilities_m, b.long_term_debt_m,
    {_r2('b.net_current_assets_m')} AS net_current_assets_m,
    d.first_dividend_year, d.dividends_since_year,
    {", ".join(f"e.{s}" for s in _SLOTS)}
  FROM fundamentals f
  LEFT JOIN income i ON {_on('f', 'i', keys)}
  LEFT JOIN balance b ON {_on('f', 'b', keys)}
  LEFT JOIN dividends d ON {_on('f', 'd', keys)}
  LEFT JOIN eps_history e ON {_on('f', 'e', keys)}
),
v1 AS (
  SELECT *, {_r2('(eps_y0 + eps_y1 + eps_y2) / 3.0')} AS recent_eps_avg,
    {_r2('(eps_y7 + eps_y8 + eps_y9) / 3.0')} AS older_eps_avg FROM features
),
v2 AS (SELECT *, {_r2('recent_eps_avg - older_eps_avg')} AS growth FROM v1),
v3 AS (SELECT *, {_r2('CASE WHEN older_eps_avg = 0 THEN NULL ELSE growth * 100.0 / older_eps_avg END')} AS growth_pct FROM v2),
v4 AS (SELECT *, {_r2('eps_y0 * (8.5 + 2.0 * ((growth_pct - 31.14) * 0.1))')} AS intrinsic_value FROM v3),
v5 AS (
  SELECT *, {_r2('CASE WHEN price = 0 THEN NULL ELSE intrinsic_value / price END')} AS margin_of_safety,
    {_r2('CASE WHEN eps_ttm IS NULL OR intrinsic_value IS NULL THEN NULL WHEN eps_ttm * 15.0 < intrinsic_value THEN eps_ttm * 15.0 ELSE intrinsic_value END')}
      AS max_entry_price
  FROM v4
),
rules AS (
  SELECT *,
    (pe < 20 AND pb < 3 AND eps_growth_5y_pct >= 30 AND lt_debt_equity < 1 AND market_cap_bn >= 10 AND dividend_yield_pct > 0)
      AS preconditions,
    pretax_income_m >= 50 AS test0,
    total_revenue_m >= 600 AS test1,
    current_ratio >= 2 AS test2_1,
    long_term_debt_m < net_current_assets_m AS test2_2,
    coalesce({" AND ".join(f"({s} IS NOT NULL AND {s} >= 0)" for s in _SLOTS)}, false) AS test3,
    ({year} - dividends_since_year) >= 20 AS test4,
    growth_pct >= 66.3 AS test5,
    pe < 15 AS test6,
    price_to_assets < 22.5 AS test7,
    margin_of_safety > 1 AS test8
  FROM v5
),
card AS (
  SELECT *, CAST(
    {" + ".join(f"(CASE WHEN {t} THEN 1 ELSE 0 END)" for t in ["test0", "test1", "test2_1", "test2_2", "test3", "test4", "test5", "test6", "test7", "test8"])}
    AS INTEGER) AS test_points
  FROM rules
)"""


SCORECARD_COLUMNS_SQL = ", ".join(
    [
        "ticker", "company", "sector", "industry", "country", "market_cap_bn", "pb", "dividend_yield_pct",
        "payout_ratio_pct", "eps_ttm", "eps_growth_5y_pct", "roe_pct", "current_ratio", "lt_debt_equity",
        "total_debt_equity", "price", "last_update", "pe", "earnings_yield_pct", "price_to_assets",
        "total_revenue_m", "pretax_income_m", "total_assets_m", "current_assets_m", "current_liabilities_m",
        "long_term_debt_m", "net_current_assets_m", "first_dividend_year", "dividends_since_year", *_SLOTS,
        "recent_eps_avg", "older_eps_avg", "growth", "growth_pct", "intrinsic_value", "margin_of_safety",
        "max_entry_price", "preconditions", "test0", "test1", "test2_1", "test2_2", "test3", "test4", "test5",
        "test6", "test7", "test8", "test_points",
    ]
)

_LATEST_QUOTE = _latest_quote()
_SCREENER = _screener()
_FUND = _fund()
_ALL = ",".join(
    [_LATEST_QUOTE, _SCREENER, _FUND, _income(), _balance(), _dividends(), _elements(), _eps_history(), _card()]
)

LATEST_QUOTE_PER_TICKER_SQL = f"WITH {_LATEST_QUOTE} SELECT * FROM latest_quote"
SCREENER_GROWTH_DEBT_SQL = f"WITH {_SCREENER} SELECT * FROM screener"
QUOTE_FUNDAMENTALS_SQL = f"WITH {_LATEST_QUOTE},{_SCREENER},{_FUND} SELECT * FROM fundamentals"
LATEST_INCOME_ITEMS_SQL = f"WITH {_income()} SELECT * FROM income"
LATEST_BALANCE_ITEMS_SQL = f"WITH {_balance()} SELECT * FROM balance"
DIVIDEND_RECORD_SQL = f"WITH {_dividends()} SELECT * FROM dividends"
EPS_HISTORY_SQL = f"WITH {_elements()},{_eps_history()} SELECT * FROM eps_history"

# Each request sees rows landed by its time (actions dated by its UTC day); a
# brute-force pairing of requests with those rows, then the same scorecard.
_REQ_KEYS = "request_id, ticker"
_REQUESTS = """
req AS (
  SELECT DISTINCT request_id, upper(regexp_replace(e, '^\\s+|\\s+$', '', 'g')) AS ticker, requested_at,
    CAST(regexp_replace(year, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS as_of_year
  FROM (SELECT *, unnest(string_split(tickers_list, ',')) AS e FROM screen_requests)
  WHERE regexp_replace(e, '^\\s+|\\s+$', '', 'g') <> ''
    AND regexp_full_match(regexp_replace(year, '^\\s+|\\s+$', '', 'g'), '[0-9]{4}')
)"""


def _visible(name: str, table: str, condition: str = "t.landed_at <= r.requested_at") -> str:
    return f"""
{name} AS (
  SELECT r.request_id, r.requested_at, r.as_of_year, t.* FROM req r JOIN {table} t ON t.ticker = r.ticker AND {condition}
)"""


def _per_request(requests: str, see_all: bool, stamp: str = "q.requested_at") -> str:
    landed = "true" if see_all else "t.landed_at <= r.requested_at"
    dated = "true" if see_all else "t.action_date <= CAST(r.requested_at AS DATE)"
    return ",".join(
        [
            requests,
            _visible("v_quotes", "quote_snapshots", landed),
            _visible("v_screener", "screener_snapshots", landed),
            _visible("v_income", "income_lines", landed),
            _visible("v_balance", "balance_lines", landed),
            _visible("v_actions", "dividend_actions", dated),
            _visible("v_docs", "earnings_docs", landed),
            _latest_quote("v_quotes", _REQ_KEYS).replace(
                "SELECT request_id, ticker,", "SELECT request_id, ticker, requested_at, as_of_year,"
            ),
            _screener("v_screener", _REQ_KEYS),
            _fund(_REQ_KEYS, stamp).replace("SELECT q.request_id, q.ticker,", "SELECT q.request_id, q.ticker, q.as_of_year,"),
            _income("v_income", _REQ_KEYS),
            _balance("v_balance", _REQ_KEYS),
            _dividends("v_actions", _REQ_KEYS),
            _elements("v_docs", _REQ_KEYS).replace(
                "SELECT request_id, ticker, fetched_at,", "SELECT request_id, ticker, as_of_year, fetched_at,"
            ),
            _eps_history("d.as_of_year", _REQ_KEYS).replace(
                "GROUP BY d.request_id, d.ticker", "GROUP BY d.request_id, d.ticker, d.as_of_year"
            ),
            _card(_REQ_KEYS, "as_of_year"),
        ]
    )


_PIT = _per_request(_REQUESTS, see_all=False)
REQUEST_SCORECARDS_SQL = f"WITH {_per_request(_REQUESTS, see_all=True)} SELECT request_id, {SCORECARD_COLUMNS_SQL} FROM card"

# Every quoted ticker with every as-of year of 2014..2023, keyed by the year.
_YEARS = """
req AS (
  SELECT y AS request_id, ticker, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS requested_at, CAST(y AS INTEGER) AS as_of_year
  FROM (SELECT DISTINCT ticker FROM quote_snapshots) CROSS JOIN range(2014, 2024) t(y)
)"""
MULTI_YEAR_SCORECARDS_SQL = f"""WITH {_per_request(_YEARS, see_all=True)}
SELECT ticker, as_of_year, eps_y0, recent_eps_avg, older_eps_avg, growth_pct, intrinsic_value, margin_of_safety,
  max_entry_price, test3, test4, test5, test8, test_points FROM card"""
POINT_IN_TIME_SCORECARDS_SQL = f"WITH {_PIT} SELECT request_id, {SCORECARD_COLUMNS_SQL} FROM card"
MARKET_SCORECARD_SQL = f"WITH {_ALL} SELECT {SCORECARD_COLUMNS_SQL} FROM card"
RULE_TESTS_SQL = (
    f"WITH {_ALL} SELECT ticker, preconditions, test0, test1, test2_1, test2_2, test3, test4, test5, test6, test7, "
    "test8, test_points FROM card"
)
VALUATION_METRICS_SQL = (
    f"WITH {_ALL} SELECT ticker, recent_eps_avg, older_eps_avg, growth, growth_pct, intrinsic_value, "
    "margin_of_safety, max_entry_price FROM card"
)
SCORE_HISTOGRAM_SQL = f"""WITH {_ALL}, pts AS (SELECT range AS test_points FROM range(0, 11))
SELECT CAST(p.test_points AS INTEGER) AS test_points, count(c.ticker) AS tickers,
  100.0 * count(c.ticker) / (SELECT count(*) FROM card) AS share_pct
FROM pts p LEFT JOIN card c ON c.test_points = p.test_points GROUP BY p.test_points"""
SECTOR_SCORE_SUMMARY_SQL = f"""WITH {_ALL}
SELECT sector, count(*) AS tickers, avg(test_points) AS avg_points,
  count(*) FILTER (WHERE preconditions) AS preconditions_true, count(*) FILTER (WHERE test_points = 10) AS full_marks
FROM card GROUP BY sector"""
PRECONDITION_SCREEN_SQL = f"""WITH {_LATEST_QUOTE},{_SCREENER},{_FUND}
SELECT ticker, company, sector, pe, pb, eps_growth_5y_pct, lt_debt_equity, market_cap_bn, dividend_yield_pct
FROM fundamentals
WHERE pe < 20 AND pb < 3 AND eps_growth_5y_pct >= 30 AND lt_debt_equity < 1 AND market_cap_bn >= 10 AND dividend_yield_pct > 0"""

ANNUAL_DIVIDENDS_SQL = """SELECT ticker, CAST(year(action_date) AS INTEGER) AS year, sum(dividends) AS total_dividends,
  CAST(count(*) AS INTEGER) AS payments
FROM (SELECT DISTINCT * FROM dividend_actions) WHERE dividends > 0 GROUP BY ALL"""

PARSE_SCREEN_REQUESTS_SQL = """SELECT DISTINCT request_id, upper(regexp_replace(e, '^\\s+|\\s+$', '', 'g')) AS ticker,
  CASE WHEN regexp_full_match(regexp_replace(year, '^\\s+|\\s+$', '', 'g'), '[0-9]{4}')
    THEN CAST(regexp_replace(year, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS as_of_year,
  requested_at, table_name
FROM (SELECT *, unnest(string_split(tickers_list, ',')) AS e FROM screen_requests)
WHERE regexp_replace(e, '^\\s+|\\s+$', '', 'g') <> ''"""

UPSERT_INCOME_LINES_SQL = """SELECT ticker, period_end, item, arg_max_null(value, fetched_at) AS value, max(fetched_at) AS fetched_at
FROM income_lines GROUP BY ticker, period_end, item"""

UPSERT_BALANCE_LINES_SQL = UPSERT_INCOME_LINES_SQL.replace("income_lines", "balance_lines")

ORACLE_SQL = {
    "latest_quote_per_ticker": LATEST_QUOTE_PER_TICKER_SQL,
    "screener_growth_debt": SCREENER_GROWTH_DEBT_SQL,
    "quote_fundamentals": QUOTE_FUNDAMENTALS_SQL,
    "latest_income_items": LATEST_INCOME_ITEMS_SQL,
    "latest_balance_items": LATEST_BALANCE_ITEMS_SQL,
    "dividend_record": DIVIDEND_RECORD_SQL,
    "eps_history": EPS_HISTORY_SQL,
    "rule_tests": RULE_TESTS_SQL,
    "valuation_metrics": VALUATION_METRICS_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "sector_score_summary": SECTOR_SCORE_SUMMARY_SQL,
    "precondition_screen": PRECONDITION_SCREEN_SQL,
    "annual_dividends": ANNUAL_DIVIDENDS_SQL,
    "parse_screen_requests": PARSE_SCREEN_REQUESTS_SQL,
    "upsert_income_lines": UPSERT_INCOME_LINES_SQL,
    "upsert_balance_lines": UPSERT_BALANCE_LINES_SQL,
}

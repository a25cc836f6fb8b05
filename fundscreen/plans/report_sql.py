"""Reference SQL (DuckDB dialect) for the reporting, curation and request jobs.

Each constant states what one job returns, as a query over views named like the
landed tables; tests compare the Spark results with them.
"""

from __future__ import annotations

from fundscreen.plans.oracle_sql import MARKET_SCORECARD_SQL, QUOTE_FUNDAMENTALS_SQL

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _trim(x: str) -> str:
    return _TRIM.format(x=x)


def _num(x: str) -> str:
    t = _trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _year(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(left({x}, 4), '[0-9]{{4}}') THEN CAST(left({x}, 4) AS INTEGER) END)"


def _hours(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 3600000000.0)"


_CARD = f"card AS ({MARKET_SCORECARD_SQL})"
_FUND = f"fund AS ({QUOTE_FUNDAMENTALS_SQL})"

SOURCE_COVERAGE_SQL = """
WITH t AS (
  SELECT DISTINCT ticker, 'q' AS s FROM quote_snapshots UNION ALL SELECT DISTINCT ticker, 's' FROM screener_snapshots
  UNION ALL SELECT DISTINCT ticker, 'i' FROM income_lines UNION ALL SELECT DISTINCT ticker, 'b' FROM balance_lines
  UNION ALL SELECT DISTINCT ticker, 'a' FROM dividend_actions UNION ALL SELECT DISTINCT ticker, 'e' FROM earnings_docs
)
SELECT ticker, bool_or(s = 'q') AS has_quote, bool_or(s = 's') AS has_screener, bool_or(s = 'i') AS has_income,
  bool_or(s = 'b') AS has_balance, bool_or(s = 'a') AS has_actions, bool_or(s = 'e') AS has_earnings,
  CAST(count(*) AS INTEGER) AS sources
FROM t GROUP BY ticker"""

ORPHAN_SOURCE_TICKERS_SQL = """
WITH t AS (
  SELECT ticker, 'screener' AS source, count(*) AS rows FROM screener_snapshots GROUP BY 1
  UNION ALL SELECT ticker, 'income', count(*) FROM income_lines GROUP BY 1
  UNION ALL SELECT ticker, 'balance', count(*) FROM balance_lines GROUP BY 1
  UNION ALL SELECT ticker, 'actions', count(*) FROM dividend_actions GROUP BY 1
  UNION ALL SELECT ticker, 'earnings', count(*) FROM earnings_docs GROUP BY 1
)
SELECT * FROM t WHERE ticker NOT IN (SELECT ticker FROM quote_snapshots WHERE ticker IS NOT NULL)"""

LATE_LANDING_COUNTS_SQL = f"""
WITH t AS (
  SELECT 'quote_snapshots' AS table_name, fetched_at, landed_at FROM quote_snapshots
  UNION ALL SELECT 'screener_snapshots', fetched_at, landed_at FROM screener_snapshots
  UNION ALL SELECT 'income_lines', fetched_at, landed_at FROM income_lines
  UNION ALL SELECT 'balance_lines', fetched_at, landed_at FROM balance_lines
  UNION ALL SELECT 'earnings_docs', fetched_at, landed_at FROM earnings_docs
)
SELECT table_name, CAST(date_trunc('month', fetched_at) AS DATE) AS fetch_month, count(*) AS rows,
  count(*) FILTER (WHERE {_hours('landed_at', 'fetched_at')} > 1) AS late_rows,
  max({_hours('landed_at', 'fetched_at')}) AS max_delay_hours
FROM t GROUP BY 1, 2"""

REPEATED_ROW_COUNTS_SQL = """
WITH c AS (
  SELECT 'quote_snapshots' AS table_name, (SELECT count(*) FROM quote_snapshots) AS total_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM quote_snapshots)) AS distinct_rows
  UNION ALL SELECT 'screener_snapshots', (SELECT count(*) FROM screener_snapshots),
    (SELECT count(*) FROM (SELECT DISTINCT ticker, fetched_at, landed_at,
      list_sort(map_entries(metrics)) FROM screener_snapshots))
  UNION ALL SELECT 'income_lines', (SELECT count(*) FROM income_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM income_lines))
  UNION ALL SELECT 'balance_lines', (SELECT count(*) FROM balance_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM balance_lines))
  UNION ALL SELECT 'dividend_actions', (SELECT count(*) FROM dividend_actions),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM dividend_actions))
  UNION ALL SELECT 'earnings_docs', (SELECT count(*) FROM earnings_docs), (SELECT count(*) FROM (SELECT DISTINCT * FROM earnings_docs))
  UNION ALL SELECT 'screen_requests', (SELECT count(*) FROM screen_requests),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM screen_requests))
)
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows FROM c"""

_NEWEST_QUOTE = """newest_quote AS (
  SELECT * FROM quote_snapshots QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
)"""

_FIELDS = ["shortName", "sectorDisp", "industryDisp", "country", "currency", "marketCap", "priceToBook",
           "dividendYield", "payoutRatio", "trailingEps", "returnOnEquity", "currentRatio", "debtToEquity", "currentPrice"]
_DOUBLE_FIELDS = {"priceToBook", "dividendYield", "payoutRatio", "trailingEps", "returnOnEquity", "currentRatio",
                  "debtToEquity", "currentPrice"}


def _missing(f: str) -> str:
    return f"({f} IS NULL OR isnan({f}))" if f in _DOUBLE_FIELDS else f"{f} IS NULL"


QUOTE_FIELD_COMPLETENESS_SQL = f"""WITH {_NEWEST_QUOTE}
""" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS field, count(*) AS tickers, count(*) FILTER (WHERE {_missing(f)}) AS missing, "
    f"100.0 * count(*) FILTER (WHERE {_missing(f)}) / count(*) AS missing_pct FROM newest_quote"
    for f in _FIELDS
)

_NEWEST_SCREENER = """newest_screener AS (
  SELECT * FROM screener_snapshots QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
)"""

SCREENER_UNPARSABLE_VALUES_SQL = f"""WITH {_NEWEST_SCREENER},
e AS (
  SELECT ticker, 'EPS past 5Y' AS metric, fetched_at, element_at(metrics, 'EPS past 5Y')[1] AS raw_value,
    {_num("left(element_at(metrics, 'EPS past 5Y')[1], greatest(length(element_at(metrics, 'EPS past 5Y')[1]) - 1, 0))")} AS v
  FROM newest_screener
  UNION ALL
  SELECT ticker, 'LT Debt/Eq', fetched_at, element_at(metrics, 'LT Debt/Eq')[1], {_num("element_at(metrics, 'LT Debt/Eq')[1]")}
  FROM newest_screener
)
SELECT ticker, metric, fetched_at, raw_value FROM e WHERE raw_value IS NOT NULL AND raw_value <> '-' AND v IS NULL"""

_NEWEST_ELEMENTS = f"""newest_doc AS (
  SELECT * FROM earnings_docs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
),
el AS (
  SELECT ticker, fetched_at, CAST(p AS INTEGER) AS position, annualEarnings[p].fiscalDateEnding AS fiscal_date_ending,
    annualEarnings[p].reportedEPS AS reported_eps_text
  FROM (SELECT *, unnest(range(1, len(annualEarnings) + 1)) AS p FROM newest_doc)
),
parsed AS (
  SELECT *, {_year('fiscal_date_ending')} AS fiscal_year, {_num('reported_eps_text')} AS eps FROM el
),
yearly AS (
  SELECT ticker, fiscal_year, CAST(count(*) AS INTEGER) AS reports,
    arg_max(fiscal_date_ending, fiscal_date_ending) AS kept_date
  FROM parsed WHERE fiscal_year IS NOT NULL GROUP BY 1, 2
),
kept AS (
  SELECT ticker, fiscal_year, eps FROM parsed WHERE fiscal_year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, fiscal_year ORDER BY fiscal_date_ending DESC, eps DESC NULLS LAST) = 1
)"""

EARNINGS_UNPARSABLE_ELEMENTS_SQL = f"""WITH {_NEWEST_ELEMENTS}
SELECT ticker, fetched_at, position, fiscal_date_ending, reported_eps_text,
  CASE WHEN fiscal_year IS NULL THEN 'date' ELSE 'eps' END AS problem
FROM parsed WHERE fiscal_year IS NULL OR eps IS NULL"""

EPS_YEAR_GAPS_SQL = f"""WITH {_NEWEST_ELEMENTS},
span AS (SELECT ticker, min(fiscal_year) AS lo, max(fiscal_year) AS hi FROM parsed WHERE fiscal_year IS NOT NULL GROUP BY 1),
years AS (SELECT ticker, CAST(unnest(range(lo + 1, hi)) AS INTEGER) AS missing_year FROM span WHERE hi - lo > 1)
SELECT ticker, missing_year FROM years
WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p.ticker = years.ticker AND p.fiscal_year = years.missing_year)"""

DUPLICATE_FISCAL_YEARS_SQL = f"""WITH {_NEWEST_ELEMENTS}
SELECT y.ticker, y.fiscal_year, y.reports, y.kept_date, k.eps AS kept_eps
FROM yearly y JOIN kept k ON y.ticker = k.ticker AND y.fiscal_year = k.fiscal_year WHERE y.reports >= 2"""

EPS_YEARLY_TRENDS_SQL = f"""WITH {_NEWEST_ELEMENTS}
SELECT a.ticker, a.fiscal_year, a.eps, b.eps AS prior_eps, a.eps - b.eps AS yoy_change,
  CASE WHEN b.eps = 0 THEN NULL ELSE (a.eps - b.eps) / abs(b.eps) * 100.0 END AS yoy_change_pct,
  (a.eps + b.eps + c.eps) / 3.0 AS avg_3y
FROM kept a
LEFT JOIN kept b ON a.ticker = b.ticker AND b.fiscal_year = a.fiscal_year - 1
LEFT JOIN kept c ON a.ticker = c.ticker AND c.fiscal_year = a.fiscal_year - 2"""

FLATTEN_EARNINGS_DOCS_SQL = f"""WITH d AS (SELECT DISTINCT ON (ticker, fetched_at) * FROM earnings_docs),
el AS (
  SELECT ticker, fetched_at, CAST(p AS INTEGER) AS position, annualEarnings[p].fiscalDateEnding AS fiscal_date_ending,
    annualEarnings[p].reportedEPS AS reported_eps_text
  FROM (SELECT *, unnest(range(1, len(annualEarnings) + 1)) AS p FROM d)
)
SELECT *, {_year('fiscal_date_ending')} AS fiscal_year,
  CASE WHEN isnan({_num('reported_eps_text')}) THEN NULL ELSE {_num('reported_eps_text')} END AS reported_eps FROM el"""

INGEST_QUOTE_SNAPSHOTS_SQL = """SELECT ticker, fetched_at, landed_at, shortName, sectorDisp, industryDisp, country, currency,
  marketCap, """ + ", ".join(
    f"CASE WHEN isnan({f}) THEN NULL ELSE {f} END AS {f}" for f in _FIELDS if f in _DOUBLE_FIELDS
) + """,
  (shortName IS NOT NULL AND sectorDisp IS NOT NULL AND industryDisp IS NOT NULL AND country IS NOT NULL
   AND trailingEps IS NOT NULL AND NOT isnan(trailingEps) AND currentPrice IS NOT NULL AND NOT isnan(currentPrice)) AS complete
FROM (SELECT DISTINCT ON (ticker, fetched_at) * FROM quote_snapshots)"""

_METRIC_TEXT = "replace(" + _trim("regexp_replace(" + _trim("raw_value") + ", '%$', '')") + ", ',', '')"
INGEST_SCREENER_METRICS_SQL = f"""WITH p AS (SELECT DISTINCT ON (ticker, fetched_at) * FROM screener_snapshots),
e AS (SELECT ticker, fetched_at, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS raw_value FROM p)
SELECT ticker, fetched_at, metric, raw_value, {_num(_METRIC_TEXT)} AS value
FROM e"""

INGEST_DIVIDEND_ACTIONS_SQL = """SELECT ticker, action_date, dividends, stock_splits, CAST(year(action_date) AS INTEGER) AS action_year,
  CASE WHEN stock_splits > 0 THEN 'split' ELSE 'dividend' END AS kind
FROM (SELECT DISTINCT * FROM dividend_actions)"""

DIVIDEND_PAYMENT_RUNS_SQL = """WITH y AS (
  SELECT DISTINCT ticker, CAST(year(action_date) AS INTEGER) AS year FROM dividend_actions WHERE dividends > 0
),
r AS (SELECT ticker, year, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS island FROM y),
runs AS (SELECT ticker, min(year) AS run_start, max(year) AS run_end, CAST(count(*) AS INTEGER) AS run_len FROM r GROUP BY ticker, island),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_len DESC, run_end DESC) = 1),
last AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_end DESC) = 1)
SELECT b.ticker, b.run_len AS longest_run, b.run_start, b.run_end, l.run_end AS last_paid_year, l.run_len AS current_run
FROM best b JOIN last l ON b.ticker = l.ticker"""

DIVIDEND_GROWTH_STREAKS_SQL = """WITH a AS (SELECT DISTINCT ticker, action_date, dividends, stock_splits FROM dividend_actions),
y AS (
  SELECT ticker, CAST(year(action_date) AS INTEGER) AS year, sum(CAST(dividends AS DECIMAL(20, 6))) AS total
  FROM a WHERE dividends > 0 GROUP BY 1, 2
),
f AS (
  SELECT ticker, year,
    coalesce(lag(year) OVER w = year - 1 AND total > lag(total) OVER w, false) AS rise
  FROM y WINDOW w AS (PARTITION BY ticker ORDER BY year)
),
r AS (SELECT ticker, year, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS island FROM f WHERE rise),
runs AS (SELECT ticker, min(year) AS s, max(year) AS e, CAST(count(*) AS INTEGER) AS n FROM r GROUP BY ticker, island),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY n DESC, e DESC) = 1),
last AS (SELECT ticker, max(year) AS last_paid_year FROM y GROUP BY ticker)
SELECT l.ticker, coalesce(b.n, 0) AS longest_streak, b.s AS streak_start, b.e AS streak_end,
  coalesce(c.n, 0) AS current_streak, l.last_paid_year
FROM last l
LEFT JOIN best b ON b.ticker = l.ticker
LEFT JOIN runs c ON c.ticker = l.ticker AND c.e = l.last_paid_year"""

SPLIT_FACTOR_HISTORY_SQL = """WITH s AS (SELECT DISTINCT * FROM dividend_actions WHERE stock_splits > 0)
SELECT DISTINCT a.ticker, a.action_date, a.stock_splits,
  (SELECT product(b.stock_splits) FROM s b WHERE b.ticker = a.ticker AND b.action_date <= a.action_date) AS cumulative_factor,
  (SELECT CAST(count(*) AS INTEGER) FROM s b WHERE b.ticker = a.ticker AND b.action_date <= a.action_date) AS splits_so_far
FROM s a"""

DAILY_LAST_QUOTE_SQL = """WITH d AS (SELECT DISTINCT ON (ticker, fetched_at) * FROM quote_snapshots)
SELECT ticker, CAST(fetched_at AS DATE) AS day, fetched_at,
  CASE WHEN isnan(currentPrice) THEN NULL ELSE currentPrice END AS price, marketCap AS market_cap,
  CAST(count(*) OVER (PARTITION BY ticker, CAST(fetched_at AS DATE)) AS INTEGER) AS snapshots
FROM d QUALIFY row_number() OVER (PARTITION BY ticker, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC) = 1"""

QUOTE_PRICE_CHANGES_SQL = """WITH d AS (
  SELECT ticker, fetched_at, CASE WHEN isnan(currentPrice) THEN NULL ELSE currentPrice END AS price
  FROM (SELECT DISTINCT ON (ticker, fetched_at) * FROM quote_snapshots)
),
p AS (SELECT *, lag(price) OVER (PARTITION BY ticker ORDER BY fetched_at) AS previous_price FROM d)
SELECT *, CASE WHEN previous_price = 0 THEN NULL ELSE (price - previous_price) / previous_price * 100.0 END AS change_pct FROM p"""

FETCH_INTERVALS_SQL = f"""WITH f AS (SELECT DISTINCT ticker, fetched_at FROM quote_snapshots),
g AS (SELECT *, {_hours('fetched_at', 'lag(fetched_at) OVER (PARTITION BY ticker ORDER BY fetched_at)')} AS gap FROM f)
SELECT ticker, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  max(gap) AS max_gap_hours, median(gap) AS median_gap_hours
FROM g GROUP BY ticker"""

_CURATED = """ci AS (SELECT ticker, period_end, item, arg_max_null(value, fetched_at) AS value FROM income_lines GROUP BY 1, 2, 3),
cb AS (SELECT ticker, period_end, item, arg_max_null(value, fetched_at) AS value FROM balance_lines GROUP BY 1, 2, 3),
wi AS (
  SELECT ticker, period_end, max(value) FILTER (WHERE item = 'Total Revenue') AS total_revenue,
    max(value) FILTER (WHERE item = 'Pretax Income') AS pretax_income, max(value) FILTER (WHERE item = 'Net Income') AS net_income
  FROM ci GROUP BY 1, 2
),
wb AS (
  SELECT ticker, period_end, max(value) FILTER (WHERE item = 'Total Assets') AS total_assets,
    max(value) FILTER (WHERE item = 'Current Assets') AS current_assets,
    max(value) FILTER (WHERE item = 'Current Liabilities') AS current_liabilities,
    max(value) FILTER (WHERE item = 'Long Term Debt') AS long_term_debt,
    max(value) FILTER (WHERE item = 'Stockholders Equity') AS stockholders_equity
  FROM cb GROUP BY 1, 2
),
wide AS (
  SELECT coalesce(wi.ticker, wb.ticker) AS ticker, coalesce(wi.period_end, wb.period_end) AS period_end,
    total_revenue, pretax_income, net_income, total_assets, current_assets, current_liabilities, long_term_debt, stockholders_equity
  FROM wi FULL OUTER JOIN wb ON wi.ticker = wb.ticker AND wi.period_end = wb.period_end
)"""

STATEMENT_ITEM_PIVOT_SQL = f"WITH {_CURATED} SELECT * FROM wide"


def _div(a: str, b: str) -> str:
    return f"CASE WHEN {b} = 0 THEN NULL ELSE {a} / {b} END"


STATEMENT_RATIOS_BY_PERIOD_SQL = f"""WITH {_CURATED}
SELECT ticker, period_end, {_div('pretax_income', 'total_revenue')} AS pretax_margin, {_div('net_income', 'total_revenue')} AS net_margin,
  {_div('current_assets', 'current_liabilities')} AS current_ratio, {_div('long_term_debt', 'total_assets')} AS debt_to_assets,
  {_div('net_income', 'stockholders_equity')} AS return_on_equity
FROM wide"""

REVENUE_GROWTH_BY_PERIOD_SQL = f"""WITH {_CURATED}, r AS (SELECT ticker, period_end, total_revenue FROM wide WHERE total_revenue IS NOT NULL),
j AS (
  SELECT a.*, b.period_end AS prior_period_end, b.total_revenue AS prior_revenue FROM r a
  LEFT JOIN r b ON a.ticker = b.ticker AND year(b.period_end) = year(a.period_end) - 1 AND month(b.period_end) = month(a.period_end)
  QUALIFY row_number() OVER (PARTITION BY a.ticker, a.period_end ORDER BY b.period_end DESC NULLS LAST) = 1
)
SELECT *, CASE WHEN prior_revenue = 0 THEN NULL ELSE (total_revenue - prior_revenue) / abs(prior_revenue) * 100.0 END AS growth_pct FROM j"""

STATEMENT_RESTATEMENTS_SQL = """WITH t AS (
  SELECT 'income' AS statement, * FROM income_lines UNION ALL SELECT 'balance', * FROM balance_lines
)
SELECT statement, ticker, period_end, item, CAST(count(DISTINCT value) AS INTEGER) AS "values", min(value) AS min_value,
  max(value) AS max_value, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM t WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) >= 2"""


def _incomplete(statement: str, table: str, items: list[str]) -> str:
    labels = ", ".join(f"('{x}')" for x in items)
    return f"""SELECT '{statement}' AS statement, f.ticker, i.item, f.p AS period_end,
    (SELECT arg_max(l.value, l.period_end) FROM nf_{statement} l
     WHERE l.ticker = f.ticker AND l.item = i.item AND l.period_end < f.p AND l.value IS NOT NULL) AS older_value
  FROM (SELECT ticker, max(period_end) AS p FROM nf_{statement} GROUP BY 1) f CROSS JOIN (VALUES {labels}) i(item)
  WHERE NOT EXISTS (SELECT 1 FROM nf_{statement} l WHERE l.ticker = f.ticker AND l.item = i.item AND l.period_end = f.p
                    AND l.value IS NOT NULL)"""


INCOMPLETE_NEWEST_PERIOD_SQL = f"""WITH
nf_income AS (SELECT * FROM income_lines QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1),
nf_balance AS (SELECT * FROM balance_lines QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1)
{_incomplete('income', 'income_lines', ['Total Revenue', 'Pretax Income'])}
UNION ALL
{_incomplete('balance', 'balance_lines', ['Total Assets', 'Current Assets', 'Current Liabilities', 'Long Term Debt'])}"""

CURRENT_RATIO_CONSISTENCY_SQL = f"""WITH {_NEWEST_QUOTE},
nb AS (SELECT * FROM balance_lines QUALIFY rank() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, period_end DESC) = 1),
b AS (
  SELECT ticker, max(value) FILTER (WHERE item = 'Current Assets') / 1e6 AS ca,
    max(value) FILTER (WHERE item = 'Current Liabilities') / 1e6 AS cl FROM nb GROUP BY 1
)
SELECT q.ticker, q.currentRatio AS quote_ratio, b.ca / b.cl AS balance_ratio,
  abs(q.currentRatio - b.ca / b.cl) / abs(b.ca / b.cl) AS rel_diff
FROM newest_quote q JOIN b ON q.ticker = b.ticker
WHERE q.currentRatio IS NOT NULL AND NOT isnan(q.currentRatio) AND q.currentRatio <> 0
  AND b.ca IS NOT NULL AND b.cl IS NOT NULL AND b.cl <> 0"""

_PARSED = """parsed AS (
  SELECT DISTINCT request_id, upper(regexp_replace(e, '^\\s+|\\s+$', '', 'g')) AS ticker, requested_at, table_name,
    CASE WHEN regexp_full_match(regexp_replace(year, '^\\s+|\\s+$', '', 'g'), '[0-9]{4}')
      THEN CAST(regexp_replace(year, '^\\s+|\\s+$', '', 'g') AS INTEGER) END AS as_of_year
  FROM (SELECT *, unnest(string_split(tickers_list, ',')) AS e FROM screen_requests)
  WHERE regexp_replace(e, '^\\s+|\\s+$', '', 'g') <> ''
)"""

UNKNOWN_REQUEST_TICKERS_SQL = f"""WITH {_PARSED}
SELECT request_id, ticker, requested_at FROM parsed
WHERE ticker NOT IN (SELECT ticker FROM quote_snapshots WHERE ticker IS NOT NULL)"""

QUOTE_ASOF_REQUEST_SQL = f"""WITH {_PARSED},
j AS (
  SELECT p.request_id, p.ticker, p.requested_at, q.fetched_at,
    CASE WHEN isnan(q.currentPrice) THEN NULL ELSE q.currentPrice END AS price
  FROM parsed p LEFT JOIN quote_snapshots q ON q.ticker = p.ticker AND q.fetched_at <= p.requested_at
  QUALIFY row_number() OVER (PARTITION BY p.request_id, p.ticker ORDER BY q.fetched_at DESC NULLS LAST) = 1
)
SELECT *, {_hours('requested_at', 'fetched_at')} AS staleness_hours FROM j"""


COUNTRY_SECTOR_ROLLUP_SQL = f"""WITH {_CARD}
SELECT CASE grouping(country, sector) WHEN 0 THEN 'detail' WHEN 1 THEN 'country' ELSE 'all' END AS level,
  country, sector, count(*) AS tickers, avg(test_points) AS avg_points, count(*) FILTER (WHERE preconditions) AS preconditions_true
FROM card GROUP BY ROLLUP (country, sector)"""

RULE_PASS_COUNTS_SQL = f"WITH {_CARD}\n" + "\nUNION ALL ".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {r}) AS true_count, count(*) FILTER (WHERE NOT {r}) AS false_count, "
    f"count(*) FILTER (WHERE {r} IS NULL) AS null_count FROM card"
    for r in ["preconditions", "test0", "test1", "test2_1", "test2_2", "test3", "test4", "test5", "test6", "test7", "test8"]
)

TOP_MARGIN_OF_SAFETY_SQL = f"""WITH {_CARD}
SELECT CAST(row_number() OVER (ORDER BY margin_of_safety DESC, ticker) AS INTEGER) AS rank, ticker, company, margin_of_safety,
  price, intrinsic_value, test_points, preconditions
FROM card WHERE margin_of_safety IS NOT NULL ORDER BY margin_of_safety DESC, ticker LIMIT 100"""

SECTOR_TOP_SCORES_SQL = f"""WITH {_CARD}
SELECT sector, CAST(row_number() OVER (PARTITION BY sector ORDER BY test_points DESC, margin_of_safety DESC NULLS LAST, ticker) AS INTEGER)
  AS rank, ticker, test_points, margin_of_safety
FROM card WHERE sector IS NOT NULL
QUALIFY rank <= 5"""

SECTOR_VALUE_SCREEN_SQL = f"""WITH {_CARD}
SELECT sector,
  CAST(row_number() OVER (PARTITION BY sector ORDER BY margin_of_safety DESC NULLS LAST, ticker) AS INTEGER) AS rank,
  ticker, company, test_points, margin_of_safety, price, max_entry_price
FROM card WHERE preconditions AND test_points >= 8"""

MARKET_CAP_BUCKETS_SQL = f"""WITH {_CARD}
SELECT country, CAST(floor(log10(market_cap_bn)) AS INTEGER) AS bucket, count(*) AS tickers, avg(test_points) AS avg_points,
  max(test_points) AS max_points
FROM card WHERE market_cap_bn > 0 GROUP BY 1, 2"""

ENTRY_PRICE_CANDIDATES_SQL = f"""WITH {_CARD}
SELECT ticker, company, price, max_entry_price, intrinsic_value, margin_of_safety, test_points,
  (max_entry_price - price) / max_entry_price * 100.0 AS discount_pct
FROM card WHERE price IS NOT NULL AND max_entry_price IS NOT NULL AND max_entry_price > 0 AND price <= max_entry_price"""

DIVIDEND_YIELD_LEADERS_SQL = f"""WITH {_FUND}
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY dividend_yield_pct DESC, ticker) AS INTEGER) AS rank,
  ticker, dividend_yield_pct, payout_ratio_pct
FROM fund WHERE country IS NOT NULL AND dividend_yield_pct > 0
QUALIFY rank <= 10"""

SECTOR_PE_MEDIANS_SQL = f"""WITH {_FUND}
SELECT sector, median(pe) FILTER (WHERE pe > 0) AS median_pe, count(*) FILTER (WHERE pe > 0) AS tickers_pe,
  median(pb) FILTER (WHERE pb > 0) AS median_pb, count(*) FILTER (WHERE pb > 0) AS tickers_pb
FROM fund WHERE sector IS NOT NULL GROUP BY sector"""

RELATIVE_PE_SQL = f"""WITH {_FUND},
m AS (SELECT sector, median(pe) AS median_pe FROM fund WHERE sector IS NOT NULL AND pe > 0 GROUP BY sector)
SELECT f.ticker, f.sector, f.pe, m.median_pe AS sector_median_pe, f.pe / m.median_pe AS relative_pe,
  CAST(rank() OVER (PARTITION BY f.sector ORDER BY f.pe) AS INTEGER) AS pe_rank
FROM fund f JOIN m ON f.sector = m.sector WHERE f.pe > 0"""

REPORT_SQL = {
    "source_coverage": SOURCE_COVERAGE_SQL,
    "orphan_source_tickers": ORPHAN_SOURCE_TICKERS_SQL,
    "late_landing_counts": LATE_LANDING_COUNTS_SQL,
    "repeated_row_counts": REPEATED_ROW_COUNTS_SQL,
    "quote_field_completeness": QUOTE_FIELD_COMPLETENESS_SQL,
    "screener_unparsable_values": SCREENER_UNPARSABLE_VALUES_SQL,
    "earnings_unparsable_elements": EARNINGS_UNPARSABLE_ELEMENTS_SQL,
    "eps_year_gaps": EPS_YEAR_GAPS_SQL,
    "duplicate_fiscal_years": DUPLICATE_FISCAL_YEARS_SQL,
    "eps_yearly_trends": EPS_YEARLY_TRENDS_SQL,
    "flatten_earnings_docs": FLATTEN_EARNINGS_DOCS_SQL,
    "ingest_quote_snapshots": INGEST_QUOTE_SNAPSHOTS_SQL,
    "ingest_screener_metrics": INGEST_SCREENER_METRICS_SQL,
    "ingest_dividend_actions": INGEST_DIVIDEND_ACTIONS_SQL,
    "dividend_payment_runs": DIVIDEND_PAYMENT_RUNS_SQL,
    "dividend_growth_streaks": DIVIDEND_GROWTH_STREAKS_SQL,
    "split_factor_history": SPLIT_FACTOR_HISTORY_SQL,
    "daily_last_quote": DAILY_LAST_QUOTE_SQL,
    "quote_price_changes": QUOTE_PRICE_CHANGES_SQL,
    "fetch_intervals": FETCH_INTERVALS_SQL,
    "statement_item_pivot": STATEMENT_ITEM_PIVOT_SQL,
    "statement_ratios_by_period": STATEMENT_RATIOS_BY_PERIOD_SQL,
    "revenue_growth_by_period": REVENUE_GROWTH_BY_PERIOD_SQL,
    "statement_restatements": STATEMENT_RESTATEMENTS_SQL,
    "incomplete_newest_period": INCOMPLETE_NEWEST_PERIOD_SQL,
    "current_ratio_consistency": CURRENT_RATIO_CONSISTENCY_SQL,
    "country_sector_rollup": COUNTRY_SECTOR_ROLLUP_SQL,
    "rule_pass_counts": RULE_PASS_COUNTS_SQL,
    "top_margin_of_safety": TOP_MARGIN_OF_SAFETY_SQL,
    "sector_top_scores": SECTOR_TOP_SCORES_SQL,
    "sector_value_screen": SECTOR_VALUE_SCREEN_SQL,
    "market_cap_buckets": MARKET_CAP_BUCKETS_SQL,
    "entry_price_candidates": ENTRY_PRICE_CANDIDATES_SQL,
    "dividend_yield_leaders": DIVIDEND_YIELD_LEADERS_SQL,
    "sector_pe_medians": SECTOR_PE_MEDIANS_SQL,
    "relative_pe": RELATIVE_PE_SQL,
}

"""Market-wide screening jobs over a folder of landed vendor tables.

Each function takes the caller's session and the folder holding the landed
tables, builds one lazy plan and returns its DataFrame; nothing is collected.
:func:`run_market` also writes the scorecard to its sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscreen.config import DEFAULT_AS_OF_YEAR, DEFAULT_RUN_TS, USD_RATES
from fundscreen.operators import earnings, quotes, statements, summaries
from fundscreen.operators.dividends import dividend_record as _dividend_record
from fundscreen.operators.sequences import written_once
from fundscreen.operators.valuation import COMPAT, RULE_COLUMNS, VALUATION_COLUMNS
from fundscreen.plans.scorecard import build_scorecard, converted_scorecard, scorecard_parts
from fundscreen.sources.landed import Sources, read_landed
from fundscreen.sources.sinks import publish


def fundamentals_table(spark: SparkSession, data_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    latest = quotes.latest_quote_per_ticker(read_landed(spark, data_dir, "quote_snapshots"))
    growth_debt = quotes.screener_growth_debt(read_landed(spark, data_dir, "screener_snapshots"))
    return quotes.quote_fundamentals(latest, growth_debt, run_ts)


def market_scorecard(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_AS_OF_YEAR, run_ts: str = DEFAULT_RUN_TS
) -> DataFrame:
    """The 58-column scorecard of every quoted ticker."""
    return build_scorecard(scorecard_parts(Sources.load(spark, data_dir), run_ts), year)


def run_market(
    spark: SparkSession,
    data_dir: str,
    parquet_path: str,
    jdbc_url: str,
    table_name: str,
    year: int = DEFAULT_AS_OF_YEAR,
    run_ts: str = DEFAULT_RUN_TS,
    jdbc_properties: dict | None = None,
) -> None:
    """Score the whole market once and append the rows to the Parquet folder and the SQL table."""
    publish(market_scorecard(spark, data_dir, year, run_ts), parquet_path, jdbc_url, table_name, jdbc_properties)


def scorecard_compat(spark: SparkSession, data_dir: str, year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Rules and points with missing statement, EPS or dividend data earning points."""
    card = build_scorecard(scorecard_parts(Sources.load(spark, data_dir)), year, missing=COMPAT)
    return card.select("ticker", *RULE_COLUMNS, "test_points", "max_entry_price")


def usd_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of every quoted ticker with its money amounts in US dollars."""
    return converted_scorecard(Sources.load(spark, data_dir), USD_RATES)


def quote_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return fundamentals_table(spark, data_dir)


def latest_quote_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.latest_quote_per_ticker(read_landed(spark, data_dir, "quote_snapshots"))


def screener_growth_debt(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.screener_growth_debt(read_landed(spark, data_dir, "screener_snapshots"))


def latest_income_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.latest_income_items(read_landed(spark, data_dir, "income_lines"))


def latest_balance_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.latest_balance_items(read_landed(spark, data_dir, "balance_lines"))


def dividend_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dividend_record(read_landed(spark, data_dir, "dividend_actions"))


def newest_elements(spark: SparkSession, data_dir: str, keep_empty: bool) -> DataFrame:
    docs = earnings.newest_documents(read_landed(spark, data_dir, "earnings_docs"))
    return earnings.explode_elements(docs, keep_empty=keep_empty)


def eps_history(spark: SparkSession, data_dir: str, year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    return earnings.eps_history(newest_elements(spark, data_dir, keep_empty=True), year)


def valuation_metrics(spark: SparkSession, data_dir: str, year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    return market_scorecard(spark, data_dir, year).select("ticker", *VALUATION_COLUMNS)


def rule_tests(spark: SparkSession, data_dir: str, year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    return market_scorecard(spark, data_dir, year).select("ticker", "preconditions", *RULE_COLUMNS, "test_points")


def precondition_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.precondition_screen(fundamentals_table(spark, data_dir))


def entry_price_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.entry_price_candidates(market_scorecard(spark, data_dir))


def missing_data_points(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = scorecard_parts(Sources.load(spark, data_dir))
    strict = build_scorecard(parts)
    compat = build_scorecard(parts, missing=COMPAT)
    return summaries.missing_data_points(strict, compat)


def sector_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.sector_score_summary(market_scorecard(spark, data_dir))


def country_sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.country_sector_rollup(market_scorecard(spark, data_dir))


def rule_pass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.rule_pass_counts(market_scorecard(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.score_histogram(market_scorecard(spark, data_dir))


def top_margin_of_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_margin_of_safety(market_scorecard(spark, data_dir))


def sector_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.sector_top_scores(market_scorecard(spark, data_dir))


def sector_value_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sector, the tickers passing the preconditions with eight points or more."""
    return summaries.sector_value_screen(market_scorecard(spark, data_dir))


def market_cap_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.market_cap_buckets(market_scorecard(spark, data_dir))


def dividend_yield_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dividend_yield_leaders(fundamentals_table(spark, data_dir))


def sector_pe_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.sector_pe_medians(fundamentals_table(spark, data_dir))


def relative_pe(spark: SparkSession, data_dir: str) -> DataFrame:
    # Ranks and sector medians both read these per-ticker values: write them once.
    fundamentals = written_once(fundamentals_table(spark, data_dir).select("ticker", "sector", "pe", "pb"))
    return summaries.relative_pe(fundamentals, summaries.sector_pe_medians(fundamentals))


def current_ratio_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor current ratio against the ratio implied by the newest balance sheet."""
    latest = quotes.latest_quote_per_ticker(read_landed(spark, data_dir, "quote_snapshots"))
    balance = statements.latest_balance_items(read_landed(spark, data_dir, "balance_lines"))
    q = latest.where(F.col("currentRatio").isNotNull() & (F.col("currentRatio") != 0)).select(
        "ticker", F.col("currentRatio").alias("quote_ratio")
    )
    b = balance.where(
        F.col("current_assets_m").isNotNull()
        & F.col("current_liabilities_m").isNotNull()
        & (F.col("current_liabilities_m") != 0)
    ).select("ticker", (F.col("current_assets_m") / F.col("current_liabilities_m")).alias("balance_ratio"))
    return q.join(b, "ticker").select(
        "ticker",
        "quote_ratio",
        "balance_ratio",
        F.try_divide(F.abs(F.col("quote_ratio") - F.col("balance_ratio")), F.abs("balance_ratio")).alias("rel_diff"),
    )


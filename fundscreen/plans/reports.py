"""Reporting jobs: data quality, price and fetch history, dividends, EPS trends,
statement layouts, sketches and models, each over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscreen.config import BALANCE_ITEMS, INCOME_ITEMS
from fundscreen.operators import dividends, earnings, models, quality, quotes, sketches, statements, summaries
from fundscreen.plans.market import fundamentals_table, newest_elements, eps_history, market_scorecard
from fundscreen.plans.scorecard import SCORECARD_COLUMNS
from fundscreen.sources.landed import read_landed
from fundscreen.sources.sinks import read_scorecard_history


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_landed(spark, data_dir, n) for n in names}


_PAYLOAD = ["quote_snapshots", "screener_snapshots", "income_lines", "balance_lines", "dividend_actions", "earnings_docs"]


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.source_coverage(_tables(spark, data_dir, _PAYLOAD))


def orphan_source_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_source_tickers(_tables(spark, data_dir, _PAYLOAD))


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_row_counts(_tables(spark, data_dir, [*_PAYLOAD, "screen_requests"]))


def late_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["quote_snapshots", "screener_snapshots", "income_lines", "balance_lines", "earnings_docs"]
    return quality.late_landing_counts(_tables(spark, data_dir, names))


def quote_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.quote_field_completeness(quotes.latest_quote_per_ticker(read_landed(spark, data_dir, "quote_snapshots")))


def screener_unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.screener_unparsable_values(read_landed(spark, data_dir, "screener_snapshots"))


def earnings_unparsable_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.earnings_unparsable_elements(newest_elements(spark, data_dir, keep_empty=False))


def statement_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    income = statements.statement_restatements(read_landed(spark, data_dir, "income_lines"), "income")
    balance = statements.statement_restatements(read_landed(spark, data_dir, "balance_lines"), "balance")
    return income.unionByName(balance)


def incomplete_newest_period(spark: SparkSession, data_dir: str) -> DataFrame:
    income = statements.incomplete_newest_period(read_landed(spark, data_dir, "income_lines"), INCOME_ITEMS, "income")
    balance = statements.incomplete_newest_period(read_landed(spark, data_dir, "balance_lines"), BALANCE_ITEMS, "balance")
    return income.unionByName(balance)


def daily_last_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.daily_last_quote(read_landed(spark, data_dir, "quote_snapshots"))


def quote_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.quote_price_changes(read_landed(spark, data_dir, "quote_snapshots"))


def fetch_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quotes.fetch_intervals(read_landed(spark, data_dir, "quote_snapshots"))


def annual_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return dividends.annual_dividends(read_landed(spark, data_dir, "dividend_actions"))


def dividend_payment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return dividends.dividend_payment_runs(annual_dividends(spark, data_dir))


def dividend_growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the longest and the current run of years of rising total cash dividend."""
    return dividends.dividend_growth_streaks(read_landed(spark, data_dir, "dividend_actions"))


def split_factor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return dividends.split_factor_history(read_landed(spark, data_dir, "dividend_actions"))


def _yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.yearly_eps(newest_elements(spark, data_dir, keep_empty=False))


def eps_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.eps_yearly_trends(_yearly(spark, data_dir))


def eps_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.eps_year_gaps(newest_elements(spark, data_dir, keep_empty=False))


def duplicate_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return earnings.duplicate_fiscal_years(_yearly(spark, data_dir))


def statement_item_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    income = statements.merge_lines(read_landed(spark, data_dir, "income_lines"))
    balance = statements.merge_lines(read_landed(spark, data_dir, "balance_lines"))
    return statements.statement_item_pivot(income, balance)


def statement_ratios_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.statement_ratios_by_period(statement_item_pivot(spark, data_dir))


def revenue_growth_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    income = statements.merge_lines(read_landed(spark, data_dir, "income_lines"))
    revenue = income.where(F.col("item") == statements.PIVOT_INCOME_ITEMS["total_revenue"])
    return statements.revenue_growth_by_period(revenue.select("ticker", "period_end", F.col("value").alias("total_revenue")))


def approx_daily_distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_tickers(read_landed(spark, data_dir, "quote_snapshots"))


def approx_sector_pe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_sector_pe_quantiles(fundamentals_table(spark, data_dir))


def frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.frequent_tickers(read_landed(spark, data_dir, "quote_snapshots"))


def peer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.peer_clusters(fundamentals_table(spark, data_dir))


def eps_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.eps_trend_slopes(eps_history(spark, data_dir))


def eps_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.eps_forecast_model(eps_history(spark, data_dir))


def screen_pass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.screen_pass_classifier(market_scorecard(spark, data_dir))


def scorecard_drift(spark: SparkSession, history_folder: str) -> DataFrame:
    """Per ticker, the scorecard columns that changed between its two newest runs.

    ``history_folder`` is a Parquet folder that scorecard runs were appended to;
    a run is identified by its ``last_update`` time.
    """
    history = read_scorecard_history(spark, history_folder)
    return summaries.run_drift(history, "ticker", "last_update", SCORECARD_COLUMNS)


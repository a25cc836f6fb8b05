"""Quote profiles and screener pages: current values and quote-based ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.config import (
    DEFAULT_CONFIG,
    SCREENER_DEBT_LABEL,
    SCREENER_GROWTH_LABEL,
    ScreenConfig,
)
from fundscreen.functions.columns import (
    drop_last_char,
    hours_between,
    nan_to_null,
    parse_decimal,
    r2,
    strip_blanks,
    utc_date,
    utc_timestamp,
)
from fundscreen.operators.latest import newest_row
from fundscreen.operators.sequences import grouped_median, with_previous, written_once
from fundscreen.sources.schemas import QUOTE_COLUMNS, QUOTE_DOUBLE_COLUMNS, QUOTE_PAYLOAD_FIELDS

REQUIRED_QUOTE_FIELDS = ["shortName", "sectorDisp", "industryDisp", "country", "trailingEps", "currentPrice"]

FUNDAMENTAL_COLUMNS = [
    "ticker", "company", "sector", "industry", "country", "market_cap_bn", "pb",
    "dividend_yield_pct", "payout_ratio_pct", "eps_ttm", "eps_growth_5y_pct", "roe_pct",
    "current_ratio", "lt_debt_equity", "total_debt_equity", "price", "last_update",
    "pe", "earnings_yield_pct", "price_to_assets",
]


def normalise_quotes(quotes: DataFrame) -> DataFrame:
    """NaN in any double column becomes NULL; column order is the declared one."""
    return quotes.select(
        *[nan_to_null(c).alias(c) if c in QUOTE_DOUBLE_COLUMNS else F.col(c) for c in QUOTE_COLUMNS]
    )


def distinct_snapshots(quotes: DataFrame) -> DataFrame:
    """One row per (ticker, fetched_at): rows sharing both are identical copies."""
    return newest_row(quotes, ["ticker", "fetched_at"], ["landed_at"])


def ingest_quote_snapshots(quotes: DataFrame) -> DataFrame:
    """Curated snapshots: copies collapsed, NaN as NULL, and a completeness flag."""
    curated = normalise_quotes(distinct_snapshots(quotes))
    complete = F.lit(True)
    for name in REQUIRED_QUOTE_FIELDS:
        complete = complete & F.col(name).isNotNull()
    return curated.withColumn("complete", complete)


def latest_quote_per_ticker(quotes: DataFrame) -> DataFrame:
    """Each ticker's newest snapshot by fetch time; landing time plays no part."""
    return normalise_quotes(newest_row(quotes, ["ticker"], ["fetched_at"]))


def growth_and_debt(metrics: Column) -> tuple[Column, Column]:
    """Five-year EPS growth and long-term debt/equity read from a screener page.

    A dash means zero; growth drops its last character (the percent sign) before
    it is read; anything unreadable is NULL and an absent entry is NULL.
    """
    growth = F.try_element_at(metrics, F.lit(SCREENER_GROWTH_LABEL))
    debt = F.try_element_at(metrics, F.lit(SCREENER_DEBT_LABEL))
    return (
        F.when(growth == "-", F.lit(0.0)).otherwise(parse_decimal(drop_last_char(growth))),
        F.when(debt == "-", F.lit(0.0)).otherwise(parse_decimal(debt)),
    )


def screener_growth_debt(screener: DataFrame) -> DataFrame:
    """Growth and debt/equity from each ticker's newest screener page."""
    growth, debt = growth_and_debt(F.col("metrics"))
    # Read the two values first: choosing the newest page then sorts small rows, not whole pages.
    values = screener.select("ticker", "fetched_at", growth.alias("eps_growth_5y_pct"), debt.alias("lt_debt_equity"))
    return newest_row(values, ["ticker"], ["fetched_at"])


def screener_unparsable_values(screener: DataFrame) -> DataFrame:
    """Growth and debt entries of the newest page that are neither a dash nor a number."""
    newest = newest_row(screener, ["ticker"], ["fetched_at"])
    growth = F.try_element_at("metrics", F.lit(SCREENER_GROWTH_LABEL))
    debt = F.try_element_at("metrics", F.lit(SCREENER_DEBT_LABEL))
    entries = F.array(
        F.struct(F.lit(SCREENER_GROWTH_LABEL).alias("metric"), growth.alias("raw_value"),
                 parse_decimal(drop_last_char(growth)).isNull().alias("bad")),
        F.struct(F.lit(SCREENER_DEBT_LABEL).alias("metric"), debt.alias("raw_value"),
                 parse_decimal(debt).isNull().alias("bad")),
    )
    return (
        newest.select("ticker", "fetched_at", F.inline(entries))
        .where(F.col("raw_value").isNotNull() & (F.col("raw_value") != "-") & F.col("bad"))
        .select("ticker", "metric", "fetched_at", "raw_value")
    )


def flatten_screener_metrics(screener: DataFrame) -> DataFrame:
    """One row per (ticker, fetch, metric) with the display text and a parsed number.

    The number ignores blanks, one trailing percent sign and thousands separators.
    """
    pages = newest_row(screener, ["ticker", "fetched_at"], ["landed_at"])
    long = pages.select("ticker", "fetched_at", F.explode("metrics").alias("metric", "raw_value"))
    text = strip_blanks(F.regexp_replace(strip_blanks("raw_value"), "%$", ""))
    return long.withColumn("value", parse_decimal(F.regexp_replace(text, ",", "")))


def quote_fundamentals(
    latest_quotes: DataFrame,
    growth_debt: DataFrame,
    run_ts: Column | str,
    config: ScreenConfig = DEFAULT_CONFIG,
    keys: tuple[str, ...] = ("ticker",),
) -> DataFrame:
    """The 20 quote-based scorecard columns of each ticker.

    Absent optional fields count as zero; price ratios use the rounded price and
    P/B; zero divisors and negative square-root arguments give NULL. ``keys``
    identify a row of both inputs (a ticker, or a request and a ticker).
    """
    stamp = utc_timestamp(run_ts) if isinstance(run_ts, str) else run_ts
    return with_price_ratios(latest_quotes.join(growth_debt.drop("fetched_at"), list(keys), "left"), stamp, keys, config)


def with_price_ratios(quotes: DataFrame, stamp: Column, keep: Sequence[str], config: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """The quote-based scorecard columns of quotes that already have growth and debt, beside the columns ``keep``."""
    zero = F.lit(0.0)
    base = quotes.select(
        *keep,
        F.col("shortName").alias("company"),
        F.col("sectorDisp").alias("sector"),
        F.col("industryDisp").alias("industry"),
        "country",
        r2(F.coalesce(F.col("marketCap").cast("double"), zero) / F.lit(1e9)).alias("market_cap_bn"),
        r2(F.coalesce("priceToBook", zero)).alias("pb"),
        r2(F.coalesce("dividendYield", zero) * F.lit(100.0)).alias("dividend_yield_pct"),
        r2(F.coalesce("payoutRatio", zero) * F.lit(100.0)).alias("payout_ratio_pct"),
        F.col("trailingEps").alias("eps_ttm"),
        "eps_growth_5y_pct",
        r2(F.coalesce("returnOnEquity", zero) * F.lit(100.0)).alias("roe_pct"),
        r2(F.coalesce("currentRatio", zero)).alias("current_ratio"),
        "lt_debt_equity",
        r2(F.coalesce("debtToEquity", zero) / F.lit(100.0)).alias("total_debt_equity"),
        r2("currentPrice").alias("price"),
        stamp.alias("last_update"),
    )
    product = F.lit(config.price_to_assets_factor) * F.col("eps_ttm") * F.col("pb")
    return base.select(
        "*",
        r2(F.try_divide("price", "eps_ttm")).alias("pe"),
        r2(F.try_divide("eps_ttm", "price") * F.lit(100.0)).alias("earnings_yield_pct"),
        r2(F.when(product >= 0, F.sqrt(product))).alias("price_to_assets"),
    )


def preconditions(config: ScreenConfig = DEFAULT_CONFIG) -> Column:
    """The precondition screen; a flag only, it earns no point."""
    return (
        (F.col("pe") < config.max_pe)
        & (F.col("pb") < config.max_pb)
        & (F.col("eps_growth_5y_pct") >= config.min_eps_growth_5y_pct)
        & (F.col("lt_debt_equity") < config.max_lt_debt_equity)
        & (F.col("market_cap_bn") >= config.min_market_cap_bn)
        & (F.col("dividend_yield_pct") > config.min_dividend_yield_pct)
    )


def precondition_screen(fundamentals: DataFrame, config: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    return fundamentals.where(preconditions(config)).select(
        "ticker", "company", "sector", "pe", "pb", "eps_growth_5y_pct",
        "lt_debt_equity", "market_cap_bn", "dividend_yield_pct",
    )


def quote_field_completeness(latest_quotes: DataFrame) -> DataFrame:
    """Per payload field, how many tickers lack it in their current profile."""
    aggs = [F.count(F.lit(1)).alias("tickers")]
    for name in QUOTE_PAYLOAD_FIELDS:
        c = F.col(name)
        absent = c.isNull() | F.isnan(c) if name in QUOTE_DOUBLE_COLUMNS else c.isNull()
        aggs.append(F.sum(F.when(absent, 1).otherwise(0)).alias(name))
    wide = latest_quotes.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("long").alias("missing")) for n in QUOTE_PAYLOAD_FIELDS])
    return wide.select("tickers", F.inline(pairs)).select(
        "field",
        "tickers",
        "missing",
        (F.lit(100.0) * F.col("missing") / F.col("tickers")).alias("missing_pct"),
    )


def daily_last_quote(quotes: DataFrame) -> DataFrame:
    """Each ticker's last snapshot of every UTC day with the day's snapshot count.

    One hash aggregate per (ticker, day): price and market cap are taken with
    ``max_by`` at the newest fetch time (rows sharing a fetch time are copies of
    one snapshot), and copies count once. Every part combines map-side, so a
    ticker polled all day long ships one partial row per map task instead of
    sorting all of its snapshots in one task.
    """
    at = F.col("fetched_at")
    daily = quotes.groupBy("ticker", utc_date("fetched_at").alias("day")).agg(
        F.max(at).alias("fetched_at"),
        F.max_by(nan_to_null("currentPrice"), at).alias("price"),
        F.max_by(F.col("marketCap"), at).alias("market_cap"),
        F.count_distinct(at).cast("int").alias("snapshots"),
    )
    return daily.select("ticker", "day", "fetched_at", "price", "market_cap", "snapshots")


def quote_price_changes(quotes: DataFrame) -> DataFrame:
    """Each snapshot's price beside the previous snapshot's price, by fetch time.

    The previous snapshot is found per ticker and time bucket, so a ticker
    fetched far more often than others is spread over many tasks.
    """
    snaps = distinct_snapshots(quotes).select("ticker", "fetched_at", nan_to_null("currentPrice").alias("price"))
    prev = with_previous(snaps, ["ticker"], "fetched_at", ["price"]).select(
        "ticker", "fetched_at", "price", F.col("_prev.price").alias("previous_price")
    )
    return prev.withColumn(
        "change_pct",
        F.try_divide(F.col("price") - F.col("previous_price"), F.col("previous_price")) * F.lit(100.0),
    )


def fetch_intervals(quotes: DataFrame) -> DataFrame:
    """Fetch count, first and last fetch, and the largest and median gap in hours.

    Gaps come from the bucketed previous-fetch lookup and the median from the
    exact split median, so no task holds all fetches of one ticker. The gap
    table is read by several branches, so it is written once to the session's
    checkpoint folder when one is set.
    """
    fetches = quotes.select("ticker", "fetched_at").distinct()
    gaps = written_once(
        with_previous(fetches, ["ticker"], "fetched_at", []).select(
            "ticker", "fetched_at", hours_between(F.col("fetched_at"), F.col("_prev.fetched_at")).alias("gap")
        )
    )
    summary = gaps.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("gap").alias("max_gap_hours"),
    )
    medians = grouped_median(gaps, ["ticker"], "gap", "median_gap_hours")
    return summary.join(medians, "ticker", "left")

"""The 58-column value-investing scorecard as one lazy Spark plan.

Plan shape: declared-schema scans, optional universe semi-join, five per-ticker
reductions (newest quote and screener page, newest statement periods, dividend
record, EPS history), left joins on ``ticker``, then one projection of
valuation and rule expressions. Each reduction leaves its rows hash-partitioned
by ticker, so the joins need no further exchange of the reduced sides, and
adaptive execution turns a join with a small side into a broadcast once that
side's size is measured at run time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.config import DEFAULT_AS_OF_YEAR, DEFAULT_CONFIG, DEFAULT_RUN_TS, ScreenConfig
from fundscreen.functions.columns import r2
from fundscreen.operators import dividends, earnings, quotes, statements
from fundscreen.operators.earnings import SLOT_COLUMNS
from fundscreen.operators.quotes import FUNDAMENTAL_COLUMNS
from fundscreen.operators.sequences import written_once
from fundscreen.operators.valuation import RULE_COLUMNS, STRICT, VALUATION_COLUMNS, score
from fundscreen.sources.landed import Sources

INCOME_COLUMNS = ["total_revenue_m", "pretax_income_m"]
BALANCE_COLUMNS = [
    "total_assets_m", "current_assets_m", "current_liabilities_m", "long_term_debt_m", "net_current_assets_m",
]
DIVIDEND_COLUMNS = ["first_dividend_year", "dividends_since_year"]

SCORECARD_COLUMNS = [
    *FUNDAMENTAL_COLUMNS,
    *INCOME_COLUMNS,
    *BALANCE_COLUMNS,
    *DIVIDEND_COLUMNS,
    *SLOT_COLUMNS,
    *VALUATION_COLUMNS,
    "preconditions",
    *RULE_COLUMNS,
    "test_points",
]

# Columns that depend on the as-of year.
YEAR_DEPENDENT_COLUMNS = [*SLOT_COLUMNS, *VALUATION_COLUMNS, "test3", "test4", "test5", "test8", "test_points"]


@dataclass(frozen=True)
class ScorecardParts:
    """Per-ticker reductions the scorecard joins."""

    fundamentals: DataFrame
    income: DataFrame
    balance: DataFrame
    dividends: DataFrame
    elements: DataFrame  # elements of each ticker's newest earnings document

    def base(self) -> DataFrame:
        """Everything that does not depend on the as-of year, one row per quoted ticker."""
        return (
            self.fundamentals.join(self.income.select("ticker", *INCOME_COLUMNS), "ticker", "left")
            .join(self.balance.select("ticker", *BALANCE_COLUMNS), "ticker", "left")
            .join(self.dividends.select("ticker", *DIVIDEND_COLUMNS), "ticker", "left")
        )

    def checkpointed(self) -> ScorecardParts:
        """The same parts, each written once to the session's checkpoint folder.

        For jobs that score many batches against the same sources: every batch
        then reads the per-ticker reductions instead of rescanning the raw
        tables, and a lost executor costs a re-read, not a recomputation.
        """
        return ScorecardParts(*(getattr(self, n).checkpoint(eager=True) for n in self.__dataclass_fields__))


def restrict_universe(src: Sources | ScorecardParts, universe: DataFrame) -> Sources | ScorecardParts:
    """Limit every table to the tickers of ``universe`` (a ``ticker`` column), which is worked out once.

    For a short list of tickers, limit the sources. For a long one, limit the parts: the join
    then moves one reduced row per ticker, not every landed row to its ticker's task.
    """
    tickers = written_once(universe.select("ticker").distinct())

    def keep(df: DataFrame) -> DataFrame:
        return df.join(tickers, "ticker", "left_semi")

    return type(src)(*(keep(getattr(src, n)) for n in src.__dataclass_fields__))


def scorecard_parts(src: Sources, run_ts: str | Column = DEFAULT_RUN_TS, config: ScreenConfig = DEFAULT_CONFIG) -> ScorecardParts:
    latest = quotes.latest_quote_per_ticker(src.quotes)
    growth_debt = quotes.screener_growth_debt(src.screener)
    return ScorecardParts(
        fundamentals=quotes.quote_fundamentals(latest, growth_debt, run_ts, config),
        income=statements.latest_income_items(src.income),
        balance=statements.latest_balance_items(src.balance),
        dividends=dividends.dividend_record(src.actions),
        elements=earnings.explode_elements(earnings.newest_documents(src.earnings), keep_empty=True),
    )


def build_scorecard(
    parts: ScorecardParts,
    year: int = DEFAULT_AS_OF_YEAR,
    config: ScreenConfig = DEFAULT_CONFIG,
    missing: str = STRICT,
) -> DataFrame:
    """One scorecard row per quoted ticker for a single as-of year."""
    slots = earnings.eps_history(parts.elements, year)
    features = parts.base().join(slots, "ticker", "left")
    return score(features, F.lit(year), config, missing).select(*SCORECARD_COLUMNS)


def market_scorecard_from(
    src: Sources,
    year: int = DEFAULT_AS_OF_YEAR,
    run_ts: str | Column = DEFAULT_RUN_TS,
    config: ScreenConfig = DEFAULT_CONFIG,
    missing: str = STRICT,
    universe: DataFrame | None = None,
) -> DataFrame:
    """The scorecard of every quoted ticker, or of those in ``universe`` (a ``ticker`` column)."""
    parts = scorecard_parts(src, run_ts, config)
    return build_scorecard(parts if universe is None else restrict_universe(parts, universe), year, config, missing)


def scorecard_for_years(
    parts: ScorecardParts,
    wanted: DataFrame,
    config: ScreenConfig = DEFAULT_CONFIG,
    missing: str = STRICT,
) -> DataFrame:
    """Scorecards of wanted (ticker, as_of_year) pairs; pairs without a quote drop out.

    The EPS slots of all pairs come from one spread-and-join of the yearly EPS
    table, so the cost grows with the number of pairs, not with pairs times years.
    """
    yearly = earnings.yearly_eps(parts.elements)
    pairs = wanted.select("ticker", "as_of_year").distinct()
    slots = earnings.eps_slots_by_year(yearly, pairs)
    rows = (
        pairs.join(parts.base(), "ticker", "inner")
        .join(slots, ["ticker", "as_of_year"], "left")
    )
    return score(rows, F.col("as_of_year"), config, missing).select("as_of_year", *SCORECARD_COLUMNS)


def scorecard_for_year_range(
    parts: ScorecardParts,
    first_year: int,
    last_year: int,
    config: ScreenConfig = DEFAULT_CONFIG,
    missing: str = STRICT,
) -> DataFrame:
    """Scorecards of every quoted ticker for each as-of year from ``first_year`` to ``last_year``.

    Each base row is copied once per year of the range, with no join against a
    pair table, and meets its EPS slots in one equi-join on (ticker, year).
    """
    slots = earnings.eps_slots_for_years(earnings.yearly_eps(parts.elements), first_year, last_year)
    years = F.explode(F.sequence(F.lit(first_year), F.lit(last_year)))
    rows = parts.base().select("*", years.alias("as_of_year")).join(slots, ["ticker", "as_of_year"], "left")
    return score(rows, F.col("as_of_year"), config, missing).select("as_of_year", *SCORECARD_COLUMNS)


def converted_scorecard(src: Sources, rates: Mapping[str, float], year: int = DEFAULT_AS_OF_YEAR, config: ScreenConfig = DEFAULT_CONFIG) -> DataFrame:
    """The scorecard with market value and statement amounts in one currency, and each ticker's own currency.

    ``rates`` gives the value of a unit of each currency. Rules with money thresholds use the
    converted amounts; a NULL or unlisted currency leaves them NULL. Prices, per-share
    figures and ratios stay in the ticker's currency.
    """
    newest = quotes.latest_quote_per_ticker(src.quotes)
    rate = F.try_element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("currency"))
    parts = scorecard_parts(src, config=config)
    currencies = newest.select("ticker", "currency", rate.alias("_rate"), "marketCap")
    slots = earnings.eps_history(parts.elements, year)
    features = parts.base().join(currencies, "ticker").join(slots, "ticker", "left")
    amounts = {c: F.col(c) * F.col("_rate") for c in (*INCOME_COLUMNS, *BALANCE_COLUMNS)}
    amounts["net_current_assets_m"] = amounts["current_assets_m"] - amounts["current_liabilities_m"]
    value = F.coalesce(F.col("marketCap").cast("double"), F.lit(0.0)) * F.col("_rate")
    converted = features.withColumns({**amounts, "market_cap_bn": r2(value / F.lit(1e9))})
    return score(converted, F.lit(year), config).select(*SCORECARD_COLUMNS, "currency")

"""Constants of the value-investing screen.

The thresholds, valuation constants and averaging offsets of the ten rules live
here in one frozen object so that a screen can be re-run with other settings.
"""

from __future__ import annotations

from dataclasses import dataclass

# As-of year and run timestamp used by the standard market screening run.
DEFAULT_AS_OF_YEAR = 2023
DEFAULT_RUN_TS = "2025-01-01 00:00:00"

# Statement line labels the scorecard reads, exactly as the vendor writes them.
INCOME_ITEMS = {
    "total_revenue_m": "Total Revenue",
    "pretax_income_m": "Pretax Income",
}
BALANCE_ITEMS = {
    "total_assets_m": "Total Assets",
    "current_assets_m": "Current Assets",
    "current_liabilities_m": "Current Liabilities",
    "long_term_debt_m": "Long Term Debt",
}

# Screener display labels of five-year EPS growth and long-term debt to equity.
SCREENER_GROWTH_LABEL = "EPS past 5Y"
SCREENER_DEBT_LABEL = "LT Debt/Eq"

EPS_SLOTS = 10

# US dollars per unit of each currency, for scorecards in one currency.
USD_RATES = {
    "USD": 1.0, "EUR": 1.035, "GBP": 1.25, "CHF": 1.1, "CAD": 0.695, "AUD": 0.62, "SEK": 0.09,
    "BRL": 0.16, "CNY": 0.137, "HKD": 0.129, "INR": 0.0117, "JPY": 0.0064, "KRW": 0.00068,
}


@dataclass(frozen=True)
class ScreenConfig:
    """Valuation constants and rule thresholds of the screen."""

    # Valuation: value = eps * (base_pe + growth_factor * ((growth_pct - growth_offset) * growth_scale))
    base_pe: float = 8.5
    growth_factor: float = 2.0
    growth_offset: float = 31.14
    growth_scale: float = 0.1
    entry_pe: float = 15.0
    # Slots averaged for the recent and the older EPS level.
    recent_slots: tuple[int, ...] = (0, 1, 2)
    older_slots: tuple[int, ...] = (7, 8, 9)
    # Preconditions.
    max_pe: float = 20.0
    max_pb: float = 3.0
    min_eps_growth_5y_pct: float = 30.0
    max_lt_debt_equity: float = 1.0
    min_market_cap_bn: float = 10.0
    min_dividend_yield_pct: float = 0.0
    # The ten rules.
    min_pretax_income_m: float = 50.0
    min_total_revenue_m: float = 600.0
    min_current_ratio: float = 2.0
    min_dividend_years: int = 20
    min_growth_pct: float = 66.3
    max_moderate_pe: float = 15.0
    max_price_to_assets: float = 22.5
    min_margin_of_safety: float = 1.0
    price_to_assets_factor: float = 22.5


DEFAULT_CONFIG = ScreenConfig()

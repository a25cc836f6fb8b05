"""Valuation from the ten-year EPS history and the screening rules.

Each valuation step reads the rounded result of the one before. All arithmetic
is plain column expressions, so a scorecard is one projection over the joined
per-ticker features.

Missing data. In the strict mode a gap is NULL and a rule with a NULL operand
earns nothing. In the compatible mode a gap left by a missing statement item,
EPS slot or dividend record compares greater than every number, as NaN does in
Spark: the gap columns are filled with NaN, the same expressions run, and the
results are turned back to NULL. A NULL from a zero divisor stays NULL there,
because ``try_divide`` returns NULL even for a NaN dividend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.config import DEFAULT_CONFIG, ScreenConfig
from fundscreen.functions.columns import count_true, nan_to_null, r2
from fundscreen.operators.earnings import SLOT_COLUMNS
from fundscreen.operators.quotes import preconditions

VALUATION_COLUMNS = [
    "recent_eps_avg", "older_eps_avg", "growth", "growth_pct",
    "intrinsic_value", "margin_of_safety", "max_entry_price",
]
RULE_COLUMNS = ["test0", "test1", "test2_1", "test2_2", "test3", "test4", "test5", "test6", "test7", "test8"]

STRICT = "strict"
COMPAT = "compat"


def _mean_of_slots(slots: tuple[int, ...]) -> Column:
    total = F.col(SLOT_COLUMNS[slots[0]])
    for n in slots[1:]:
        total = total + F.col(SLOT_COLUMNS[n])
    return total / F.lit(float(len(slots)))


def valuation_columns(config: ScreenConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """The seven valuation columns as expressions over eps_y0..eps_y9, eps_ttm and price.

    Each step reads the rounded result of the one before; the steps are
    composed here as expressions so that one projection adds all seven.
    """
    recent = r2(_mean_of_slots(config.recent_slots))
    older = r2(_mean_of_slots(config.older_slots))
    growth = r2(recent - older)
    growth_pct = r2(F.try_divide(growth * F.lit(100.0), older))
    multiple = F.lit(config.base_pe) + F.lit(config.growth_factor) * (
        (growth_pct - F.lit(config.growth_offset)) * F.lit(config.growth_scale)
    )
    value = r2(F.col("eps_y0") * multiple)
    entry = F.col("eps_ttm") * F.lit(config.entry_pe)
    return {
        "recent_eps_avg": recent,
        "older_eps_avg": older,
        "growth": growth,
        "growth_pct": growth_pct,
        "intrinsic_value": value,
        "margin_of_safety": r2(F.try_divide(value, F.col("price"))),
        "max_entry_price": r2(
            F.when(F.col("eps_ttm").isNull() | value.isNull(), F.lit(None).cast("double"))
            .when(entry < value, entry)
            .otherwise(value)
        ),
    }


def with_rules(df: DataFrame, year: Column, config: ScreenConfig = DEFAULT_CONFIG, missing: str = STRICT) -> DataFrame:
    """Add preconditions, the ten rules and the point count.

    ``year`` is the as-of year as an integer column, so one projection can score
    rows of different as-of years.
    """
    slots = [F.col(c) for c in SLOT_COLUMNS]
    stable = F.lit(True)
    for s in slots:
        stable = stable & s.isNotNull() & ~F.isnan(s) & (s >= 0)
    years_paid = year - F.col("dividends_since_year")
    test4 = years_paid >= config.min_dividend_years
    if missing == COMPAT:
        test4 = F.coalesce(test4, F.lit(False))
    rules = {
        "test0": F.col("pretax_income_m") >= config.min_pretax_income_m,
        "test1": F.col("total_revenue_m") >= config.min_total_revenue_m,
        "test2_1": F.col("current_ratio") >= config.min_current_ratio,
        "test2_2": F.col("long_term_debt_m") < F.col("net_current_assets_m"),
        "test3": F.coalesce(stable, F.lit(False)),
        "test4": test4,
        "test5": F.col("growth_pct") >= config.min_growth_pct,
        "test6": F.col("pe") < config.max_moderate_pe,
        "test7": F.col("price_to_assets") < config.max_price_to_assets,
        "test8": F.col("margin_of_safety") > config.min_margin_of_safety,
    }
    return df.withColumns(
        {"preconditions": preconditions(config), **rules, "test_points": count_true(*[rules[c] for c in RULE_COLUMNS])}
    )


GAP_COLUMNS = [
    "total_revenue_m", "pretax_income_m", "total_assets_m", "current_assets_m",
    "current_liabilities_m", "long_term_debt_m", *SLOT_COLUMNS,
]


def score(df: DataFrame, year: Column, config: ScreenConfig = DEFAULT_CONFIG, missing: str = STRICT) -> DataFrame:
    """Valuation, rules and points over joined per-ticker features.

    Expects the statement items in millions with unrounded net current assets;
    net current assets is rounded here, before it is compared.
    """
    if missing not in (STRICT, COMPAT):
        raise ValueError(f"missing must be {STRICT!r} or {COMPAT!r}, not {missing!r}")
    nan = F.lit(float("nan"))
    if missing == COMPAT:
        df = df.withColumns({c: F.coalesce(F.col(c), nan) for c in GAP_COLUMNS})
        nca = F.col("current_assets_m") - F.col("current_liabilities_m")
        df = df.withColumn("net_current_assets_m", F.coalesce(nca, nan))
    valued = df.withColumns({"net_current_assets_m": r2("net_current_assets_m"), **valuation_columns(config)})
    out = with_rules(valued, year, config, missing)
    if missing == COMPAT:
        back = [*GAP_COLUMNS, "net_current_assets_m", *VALUATION_COLUMNS]
        out = out.withColumns({c: nan_to_null(c) for c in back})
    return out

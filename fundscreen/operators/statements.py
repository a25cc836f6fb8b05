"""Income statement and balance sheet lines: curation, newest values and ratios.

Statement lines are long rows (ticker, fetch, period, item, value). Every
reduction here is keyed by ticker so that the results of one ticker can be
joined without another shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscreen.config import BALANCE_ITEMS, INCOME_ITEMS
from fundscreen.operators.latest import newest_row, newest_rows

# Curated statement columns of the wide per-period layout, with their line labels.
PIVOT_INCOME_ITEMS = {
    "total_revenue": "Total Revenue",
    "pretax_income": "Pretax Income",
    "net_income": "Net Income",
}
PIVOT_BALANCE_ITEMS = {
    "total_assets": "Total Assets",
    "current_assets": "Current Assets",
    "current_liabilities": "Current Liabilities",
    "long_term_debt": "Long Term Debt",
    "stockholders_equity": "Stockholders Equity",
}

LINE_KEY = ["ticker", "period_end", "item"]


def merge_lines(*batches: DataFrame) -> DataFrame:
    """Merge line batches into the newest fetched value per (ticker, period, item).

    The reduction is a hash aggregate with a map-side partial step: ``max_by``
    keeps the value of the newest fetch, NULL included, so an older fetch never
    fills a gap. It is associative, commutative and idempotent, so a curated
    table merged with any split of batches in any order, or with the same batch
    twice, gives the same result.
    """
    lines = batches[0].select(*LINE_KEY, "value", "fetched_at")
    for batch in batches[1:]:
        lines = lines.unionByName(batch.select(*LINE_KEY, "value", "fetched_at"))
    return lines.groupBy(*LINE_KEY).agg(
        F.max_by("value", "fetched_at").alias("value"),
        F.max("fetched_at").alias("fetched_at"),
    )


def latest_statement_items(lines: DataFrame, items: Mapping[str, str]) -> DataFrame:
    """Items of the newest period of each ticker's newest fetch, in millions.

    The period is chosen before items are filtered, so a newest period that holds
    only other items gives NULLs; older periods never fill a gap. Lines become one
    row per fetch and period first, so that no task sorts lines.
    """
    periods = lines.groupBy("ticker", "fetched_at", "period_end").agg(
        *[F.max(F.when(F.col("item") == label, F.col("value"))).alias(name) for name, label in items.items()]
    )
    newest = newest_row(periods, ["ticker"], ["fetched_at", "period_end"])
    return newest.select("ticker", "period_end", *[(F.col(name) / F.lit(1e6)).alias(name) for name in items])


def latest_income_items(income: DataFrame) -> DataFrame:
    return latest_statement_items(income, INCOME_ITEMS)


def latest_balance_items(balance: DataFrame) -> DataFrame:
    items = latest_statement_items(balance, BALANCE_ITEMS)
    return items.withColumn("net_current_assets_m", F.col("current_assets_m") - F.col("current_liabilities_m"))


def statement_item_pivot(curated_income: DataFrame, curated_balance: DataFrame) -> DataFrame:
    """One wide row of key curated line items per (ticker, period) present in either statement.

    The row set is the distinct (ticker, period_end) pairs of both statements,
    whatever their items. The values are pivoted from the wanted items only: the
    item filter sits on a grouping column of the merge, so Spark applies it
    before the merge, at the Parquet scan, and only those items are shuffled.
    """
    keys = ["ticker", "period_end"]

    def wide(curated: DataFrame, items: Mapping[str, str]) -> DataFrame:
        return (
            curated.where(F.col("item").isin(*items.values()))
            .groupBy(*keys)
            .agg(*[F.max(F.when(F.col("item") == label, F.col("value"))).alias(name) for name, label in items.items()])
        )

    # Distinct pairs per side first, so Spark drops the merge and reads two columns.
    pairs = curated_income.select(*keys).distinct().union(curated_balance.select(*keys).distinct()).distinct()
    return (
        pairs.join(wide(curated_income, PIVOT_INCOME_ITEMS), keys, "left")
        .join(wide(curated_balance, PIVOT_BALANCE_ITEMS), keys, "left")
        .select(*keys, *PIVOT_INCOME_ITEMS, *PIVOT_BALANCE_ITEMS)
    )


def statement_ratios_by_period(pivot: DataFrame) -> DataFrame:
    """Margins, liquidity, leverage and return on equity per (ticker, period)."""
    return pivot.select(
        "ticker",
        "period_end",
        F.try_divide("pretax_income", "total_revenue").alias("pretax_margin"),
        F.try_divide("net_income", "total_revenue").alias("net_margin"),
        F.try_divide("current_assets", "current_liabilities").alias("current_ratio"),
        F.try_divide("long_term_debt", "total_assets").alias("debt_to_assets"),
        F.try_divide("net_income", "stockholders_equity").alias("return_on_equity"),
    )


def revenue_growth_by_period(pivot: DataFrame) -> DataFrame:
    """Revenue growth against the period in the same month one year earlier."""
    rev = pivot.where(F.col("total_revenue").isNotNull()).select(
        "ticker",
        "period_end",
        "total_revenue",
        (F.year("period_end") - 1).alias("_y"),
        F.month("period_end").alias("_m"),
    )
    prior = rev.select(
        "ticker",
        F.col("period_end").alias("prior_period_end"),
        F.col("total_revenue").alias("prior_revenue"),
        (F.col("_y") + 1).alias("_y"),
        "_m",
    )
    joined = rev.join(prior, ["ticker", "_y", "_m"], "left").select(
        "ticker", "period_end", "total_revenue", "prior_period_end", "prior_revenue"
    )
    # Two periods may end in the same month of one year (a short transition
    # period); the latest one is the prior.
    w = Window.partitionBy("ticker", "period_end").orderBy(F.col("prior_period_end").desc_nulls_last())
    return (
        joined.withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .drop("_rn")
        .withColumn(
            "growth_pct",
            F.try_divide(F.col("total_revenue") - F.col("prior_revenue"), F.abs("prior_revenue")) * F.lit(100.0),
        )
    )


def statement_restatements(lines: DataFrame, statement: str) -> DataFrame:
    """Keys whose non-null value changed between fetches."""
    valued = lines.where(F.col("value").isNotNull())
    return (
        valued.groupBy(*LINE_KEY)
        .agg(
            F.count_distinct("value").cast("int").alias("values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("values") >= 2)
        .select(F.lit(statement).alias("statement"), "ticker", "period_end", "item", "values",
                "min_value", "max_value", "first_fetched_at", "last_fetched_at")
    )


def incomplete_newest_period(lines: DataFrame, items: Mapping[str, str], statement: str) -> DataFrame:
    """Scorecard items absent or NULL in the newest period of the newest fetch.

    ``older_value`` is the item's value in the greatest older period of the same
    fetch where it is not NULL.
    """
    fetch = newest_rows(lines, ["ticker"], ["fetched_at"])
    fetch = fetch.withColumn("_newest", F.max("period_end").over(Window.partitionBy("ticker")))
    labels = list(items.values())
    per_item = (
        fetch.where(F.col("item").isin(labels))
        .groupBy("ticker", "item")
        .agg(
            F.max(F.when((F.col("period_end") == F.col("_newest")) & F.col("value").isNotNull(), F.lit(1))).alias("_has"),
            F.max_by(
                F.col("value"),
                F.when((F.col("period_end") < F.col("_newest")) & F.col("value").isNotNull(), F.col("period_end")),
            ).alias("older_value"),
        )
    )
    tickers = fetch.groupBy("ticker").agg(F.max("_newest").alias("period_end"))
    expected = tickers.select("ticker", "period_end", F.explode(F.array(*[F.lit(x) for x in labels])).alias("item"))
    return (
        expected.join(per_item, ["ticker", "item"], "left")
        .where(F.col("_has").isNull())
        .select(F.lit(statement).alias("statement"), "ticker", "item", "period_end", "older_value")
    )

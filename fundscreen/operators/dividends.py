"""Corporate actions: dividend record, yearly dividends, payment and growth runs, splits.

Action tables grow with the number of companies, not with fetches; every
reduction is a per-ticker aggregate with a map-side partial step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTION_COLUMNS = ["ticker", "action_date", "dividends", "stock_splits"]


def ingest_dividend_actions(actions: DataFrame) -> DataFrame:
    """Distinct action rows (NULLs compare equal) with their year and kind.

    Hardly any action repeats, so rows are dealt out first: copies are then looked for in
    small parts of the table, not also among all rows of every file read.
    """
    return (
        actions.select(*ACTION_COLUMNS)
        .repartition(*ACTION_COLUMNS)
        .distinct()
        .select(
            *ACTION_COLUMNS,
            F.year("action_date").alias("action_year"),
            F.when(F.col("stock_splits") > 0, F.lit("split")).otherwise(F.lit("dividend")).alias("kind"),
        )
    )


def dividend_record(actions: DataFrame) -> DataFrame:
    """First action year, and the year since which no zero-dividend action occurred.

    A row whose dividend is exactly zero resets the run; years without any
    payment do not, and NULL dividends never count as zero.
    """
    first = F.year(F.min("action_date"))
    last_zero = F.year(F.max(F.when(F.col("dividends") == 0, F.col("action_date"))))
    return actions.groupBy("ticker").agg(
        first.alias("first_dividend_year"),
        F.coalesce(last_zero + 1, first).alias("dividends_since_year"),
    )


def record_changes(actions: DataFrame) -> DataFrame:
    """The actions that can change :func:`dividend_record`: each ticker's first one and every zero dividend.

    ``dividends`` is NULL for the first one.
    """
    first = actions.groupBy("ticker").agg(F.min("action_date").alias("action_date"), F.lit(None).cast("double").alias("dividends"))
    return first.unionByName(actions.where(F.col("dividends") == 0).select("ticker", "action_date", "dividends").distinct())


def annual_dividends(actions: DataFrame) -> DataFrame:
    """Total cash dividend and number of payments per ticker and calendar year."""
    paid = actions.select(*ACTION_COLUMNS).distinct().where(F.col("dividends") > 0)
    return paid.groupBy("ticker", F.year("action_date").alias("year")).agg(
        F.sum("dividends").alias("total_dividends"),
        F.count(F.lit(1)).cast("int").alias("payments"),
    )


def dividend_payment_runs(annual: DataFrame) -> DataFrame:
    """Longest run of consecutive paying years, and the run ending at the last one.

    Consecutive years share ``year - row_number``; each run is then one group.
    """
    years = annual.select("ticker", "year")
    w = Window.partitionBy("ticker").orderBy("year")
    runs = (
        years.withColumn("_island", F.col("year") - F.row_number().over(w))
        .groupBy("ticker", "_island")
        .agg(F.min("year").alias("run_start"), F.max("year").alias("run_end"), F.count(F.lit(1)).cast("int").alias("run_len"))
    )
    return runs.groupBy("ticker").agg(
        F.max_by(F.struct("run_len", "run_start", "run_end"), F.struct("run_len", "run_end")).alias("_best"),
        F.max("run_end").alias("last_paid_year"),
        F.max_by("run_len", "run_end").alias("current_run"),
    ).select(
        "ticker",
        F.col("_best.run_len").alias("longest_run"),
        F.col("_best.run_start").alias("run_start"),
        F.col("_best.run_end").alias("run_end"),
        "last_paid_year",
        "current_run",
    )


def dividend_growth_streaks(actions: DataFrame) -> DataFrame:
    """Longest run of consecutive years in which the total cash dividend rose.

    A year is a rise year when the ticker also paid in the calendar year before
    and this year's total is strictly greater. Totals are summed as
    ``decimal(20,6)``, so whether a year rose does not depend on the order in
    which a task adds up the payments. A streak is a run of consecutive rise
    years, counted in rises; the longest run wins, and the later one on a tie.
    ``current_streak`` is the run ending at the last paying year (0 if that year
    did not rise). Every paying ticker has a row, with 0 and NULLs when no year
    rose. The window runs over one row per paying year of a ticker.
    """
    paid = actions.select(*ACTION_COLUMNS).distinct().where(F.col("dividends") > 0)
    yearly = paid.groupBy("ticker", F.year("action_date").alias("year")).agg(
        F.sum(F.col("dividends").cast("decimal(20,6)")).alias("_total")
    )
    by_year = Window.partitionBy("ticker").orderBy("year")
    rise = (F.lag("year").over(by_year) == F.col("year") - 1) & (F.col("_total") > F.lag("_total").over(by_year))
    rises = yearly.select("ticker", "year", rise.alias("_rise")).where("_rise")
    runs = (
        rises.withColumn("_island", F.col("year") - F.row_number().over(by_year))
        .groupBy("ticker", "_island")
        .agg(F.min("year").alias("_start"), F.max("year").alias("_end"), F.count(F.lit(1)).cast("int").alias("_len"))
        .groupBy("ticker")
        .agg(
            F.max_by(F.struct("_len", "_start", "_end"), F.struct("_len", "_end")).alias("_best"),
            F.max_by(F.struct("_len", "_end"), "_end").alias("_last_run"),
        )
    )
    last = yearly.groupBy("ticker").agg(F.max("year").alias("last_paid_year"))
    current = F.when(F.col("_last_run._end") == F.col("last_paid_year"), F.col("_last_run._len")).otherwise(F.lit(0))
    return last.join(runs, "ticker", "left").select(
        "ticker",
        F.coalesce(F.col("_best._len"), F.lit(0)).alias("longest_streak"),
        F.col("_best._start").alias("streak_start"),
        F.col("_best._end").alias("streak_end"),
        current.cast("int").alias("current_streak"),
        "last_paid_year",
    )


def split_factor_history(actions: DataFrame) -> DataFrame:
    """Cumulative split factor after each split; splits on one date count together."""
    splits = actions.select(*ACTION_COLUMNS).distinct().where(F.col("stock_splits") > 0)
    upto = Window.partitionBy("ticker").orderBy("action_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        splits.select(
            "ticker",
            "action_date",
            "stock_splits",
            F.product("stock_splits").over(upto).alias("cumulative_factor"),
            F.count(F.lit(1)).over(upto).cast("int").alias("splits_so_far"),
        )
        .distinct()
    )

"""Annual-earnings documents: flattening, yearly EPS and the ten-slot history.

A document is an array of (fiscalDateEnding, reportedEPS) text pairs. Only the
newest document of each ticker feeds the scorecard; it is chosen with a ranking
window, exploded once, and every later step is keyed by ticker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscreen.config import EPS_SLOTS
from fundscreen.functions.columns import leading_year, parse_decimal, r2
from fundscreen.operators.latest import newest_row

SLOT_COLUMNS = [f"eps_y{n}" for n in range(EPS_SLOTS)]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Documents sharing ticker and fetch time are copies and count once."""
    return newest_row(docs, ["ticker", "fetched_at"], ["landed_at"])


def newest_documents(docs: DataFrame) -> DataFrame:
    """Each ticker's newest document (greatest fetch time)."""
    return newest_row(docs, ["ticker"], ["fetched_at"])


def explode_elements(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element with its 1-based position and parsed year and EPS.

    With ``keep_empty`` a NULL or empty document still gives one row of NULLs.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    rows = docs.select("ticker", "fetched_at", explode("annualEarnings").alias("_pos", "_el"))
    return rows.select(
        "ticker",
        "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_el.fiscalDateEnding").alias("fiscal_date_ending"),
        F.col("_el.reportedEPS").alias("reported_eps_text"),
        leading_year(F.col("_el.fiscalDateEnding")).alias("fiscal_year"),
        parse_decimal(F.col("_el.reportedEPS")).alias("reported_eps"),
    )


def flatten_earnings_docs(docs: DataFrame) -> DataFrame:
    """Every element of every distinct document, as sent plus parsed year and EPS."""
    return explode_elements(distinct_documents(docs))


def empty_document_count(docs: DataFrame) -> DataFrame:
    """Number of distinct documents whose array is NULL or empty."""
    return distinct_documents(docs).agg(
        F.sum(F.when(F.coalesce(F.size("annualEarnings"), F.lit(0)) <= 0, 1).otherwise(0)).alias("empty_documents")
    )


def _kept_report() -> Column:
    # Within one fiscal year the greatest date text wins, then the greater EPS
    # (NULL lowest): exactly the ordering of a struct maximum.
    return F.max(F.struct(F.col("fiscal_date_ending"), F.col("reported_eps")))


def yearly_eps(newest_elements: DataFrame) -> DataFrame:
    """One EPS per (ticker, fiscal year) of the newest documents, no as-of cut."""
    kept = (
        newest_elements.where(F.col("fiscal_year").isNotNull())
        .groupBy("ticker", "fiscal_year")
        .agg(_kept_report().alias("_k"), F.count(F.lit(1)).cast("int").alias("reports"))
    )
    return kept.select(
        "ticker",
        "fiscal_year",
        F.col("_k.fiscal_date_ending").alias("kept_date"),
        F.col("_k.reported_eps").alias("eps"),
        "reports",
    )


def eps_history(newest_elements: DataFrame, year: int) -> DataFrame:
    """Ten EPS slots counted back from the as-of year, rounded to two decimals.

    Slots are calendar offsets: a missing year leaves its slot NULL. Tickers
    whose newest document is NULL or empty keep a row of NULLs, so the input
    must come from ``explode_elements(..., keep_empty=True)``.
    """
    in_window = F.col("fiscal_year").between(year - EPS_SLOTS + 1, year)
    per_year = newest_elements.groupBy("ticker", F.when(in_window, F.col("fiscal_year")).alias("fiscal_year")).agg(
        _kept_report().alias("_k")
    )
    return per_year.groupBy("ticker").agg(
        *[
            r2(F.max(F.when(F.col("fiscal_year") == year - n, F.col("_k.reported_eps")))).alias(SLOT_COLUMNS[n])
            for n in range(EPS_SLOTS)
        ]
    )


def _spread_over_as_of_years(yearly: DataFrame) -> DataFrame:
    """Each yearly EPS row copied to the ten as-of years whose window holds it."""
    return yearly.select(
        "ticker",
        "fiscal_year",
        "eps",
        F.explode(F.sequence(F.col("fiscal_year"), F.col("fiscal_year") + EPS_SLOTS - 1)).alias("as_of_year"),
    )


def _slots(spread: DataFrame) -> DataFrame:
    offset = F.col("as_of_year") - F.col("fiscal_year")
    return spread.groupBy("ticker", "as_of_year").agg(
        *[r2(F.max(F.when(offset == n, F.col("eps")))).alias(SLOT_COLUMNS[n]) for n in range(EPS_SLOTS)]
    )


def eps_slots_by_year(yearly: DataFrame, wanted: DataFrame) -> DataFrame:
    """EPS slots of each wanted (ticker, as_of_year) pair.

    Each yearly EPS row is copied to the ten as-of years whose window holds it,
    then matched with the wanted pairs by an equi-join and spread over slots.
    Pairs without any EPS in their window get no row.
    """
    spread = _spread_over_as_of_years(yearly)
    return _slots(spread.join(wanted.select("ticker", "as_of_year").distinct(), ["ticker", "as_of_year"], "left_semi"))


def eps_slots_for_years(yearly: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """EPS slots of every ticker for each as-of year from ``first_year`` to ``last_year``.

    As ``eps_slots_by_year``, with the wanted years given as a range, so no
    pair table is joined. (ticker, year) pairs without EPS get no row.
    """
    spread = _spread_over_as_of_years(yearly)
    return _slots(spread.where(F.col("as_of_year").between(first_year, last_year)))


def eps_yearly_trends(yearly: DataFrame) -> DataFrame:
    """Yearly EPS with year-on-year change and a three-year average.

    Neighbours are calendar years, not neighbouring rows: a frame over the
    fiscal-year value keeps a missing year from pairing distant reports.
    """
    by_year = Window.partitionBy("ticker").orderBy("fiscal_year")
    prev_frame = by_year.rangeBetween(-1, -1)
    three = by_year.rangeBetween(-2, 0)
    eps = F.col("eps")
    t = yearly.select(
        "ticker",
        "fiscal_year",
        "eps",
        F.max("eps").over(prev_frame).alias("prior_eps"),
        F.count("eps").over(three).alias("_n3"),
        F.sum("eps").over(three).alias("_s3"),
        F.min("fiscal_year").over(three).alias("_first3"),
    )
    return t.select(
        "ticker",
        "fiscal_year",
        "eps",
        "prior_eps",
        (eps - F.col("prior_eps")).alias("yoy_change"),
        F.try_divide(eps - F.col("prior_eps"), F.abs("prior_eps")) * F.lit(100.0),
        F.when((F.col("_n3") == 3) & (F.col("_first3") == F.col("fiscal_year") - 2), F.col("_s3") / F.lit(3.0)),
    ).toDF("ticker", "fiscal_year", "eps", "prior_eps", "yoy_change", "yoy_change_pct", "avg_3y")


def eps_year_gaps(newest_elements: DataFrame) -> DataFrame:
    """Years strictly inside a ticker's reported span that no element has."""
    years = newest_elements.where(F.col("fiscal_year").isNotNull()).select("ticker", "fiscal_year").distinct()
    w = Window.partitionBy("ticker").orderBy("fiscal_year")
    gaps = years.withColumn("_next", F.lead("fiscal_year").over(w)).where(F.col("_next") > F.col("fiscal_year") + 1)
    return gaps.select(
        "ticker", F.explode(F.sequence(F.col("fiscal_year") + 1, F.col("_next") - 1)).alias("missing_year")
    )


def duplicate_fiscal_years(yearly: DataFrame) -> DataFrame:
    """Fiscal years reported more than once, with the report the history keeps."""
    return yearly.where(F.col("reports") >= 2).select(
        "ticker", "fiscal_year", "reports", "kept_date", F.col("eps").alias("kept_eps")
    )


def earnings_unparsable_elements(newest_elements: DataFrame) -> DataFrame:
    """Elements of the newest documents whose year or EPS cannot be read."""
    bad_date = F.col("fiscal_year").isNull()
    bad_eps = F.col("reported_eps").isNull()
    return newest_elements.where(bad_date | bad_eps).select(
        "ticker",
        "fetched_at",
        "position",
        "fiscal_date_ending",
        "reported_eps_text",
        F.when(bad_date, F.lit("date")).otherwise(F.lit("eps")).alias("problem"),
    )

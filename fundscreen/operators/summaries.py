"""Market-wide reports over scorecards and quote fundamentals.

Group reports use hash aggregates with map-side partial aggregation. Per-group
top-k lists filter a ranking window on its rank, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so a sector or country that
holds a large share of all tickers ships only k rows per map task. The global
top-k uses ``orderBy().limit()``, planned as a per-partition top-k and a
merge of those small lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundscreen.operators.latest import newest_row
from fundscreen.operators.ranking import group_running_sum
from fundscreen.operators.sequences import grouped_median, written_once
from fundscreen.operators.valuation import RULE_COLUMNS

RULE_REPORT_COLUMNS = ["preconditions", *RULE_COLUMNS]


def _top_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def sector_score_summary(card: DataFrame) -> DataFrame:
    return card.groupBy("sector").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg("test_points").alias("avg_points"),
        F.count_if(F.col("preconditions")).alias("preconditions_true"),
        F.count_if(F.col("test_points") == 10).alias("full_marks"),
    )


def country_sector_rollup(card: DataFrame) -> DataFrame:
    """Counts by (country, sector) with country subtotals and a grand total.

    ``grouping_id`` tells subtotal rows from groups whose key is a real NULL.
    """
    rolled = card.rollup("country", "sector").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("tickers"),
        F.avg("test_points").alias("avg_points"),
        F.count_if(F.col("preconditions")).alias("preconditions_true"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "country").otherwise("all")
    return rolled.select(level.alias("level"), "country", "sector", "tickers", "avg_points", "preconditions_true")


def rule_pass_counts(card: DataFrame) -> DataFrame:
    """True, false and NULL counts of every rule, from one pass over the scorecard."""
    aggs = []
    for rule in RULE_REPORT_COLUMNS:
        c = F.col(rule)
        aggs += [
            F.count_if(c).alias(f"{rule}__t"),
            F.count_if(~c).alias(f"{rule}__f"),
            F.count_if(c.isNull()).alias(f"{rule}__n"),
        ]
    wide = card.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(rule).alias("rule"),
                F.col(f"{rule}__t").alias("true_count"),
                F.col(f"{rule}__f").alias("false_count"),
                F.col(f"{rule}__n").alias("null_count"),
            )
            for rule in RULE_REPORT_COLUMNS
        ]
    )
    return wide.select(F.inline(rows))


def score_histogram(card: DataFrame, max_points: int = 10) -> DataFrame:
    """Tickers per point value 0..max_points, values no ticker has included."""
    wide = card.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count_if(F.col("test_points") == p).alias(f"p{p}") for p in range(max_points + 1)],
    )
    rows = F.array(
        *[F.struct(F.lit(p).alias("test_points"), F.col(f"p{p}").alias("tickers")) for p in range(max_points + 1)]
    )
    return wide.select("_all", F.inline(rows)).select(
        "test_points", "tickers", F.try_divide(F.lit(100.0) * F.col("tickers"), F.col("_all")).alias("share_pct")
    )


def top_margin_of_safety(card: DataFrame, k: int = 100) -> DataFrame:
    top = (
        card.where(F.col("margin_of_safety").isNotNull())
        .orderBy(F.col("margin_of_safety").desc(), F.col("ticker").asc())
        .limit(k)
        .select("ticker", "company", "margin_of_safety", "price", "intrinsic_value", "test_points", "preconditions")
    )
    # The window runs over at most k rows that the limit already gathered.
    w = Window.orderBy(F.col("margin_of_safety").desc(), F.col("ticker").asc())
    return top.select(F.row_number().over(w).alias("rank"), "*")


def sector_top_scores(card: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("test_points").desc(), F.col("margin_of_safety").desc_nulls_last(), F.col("ticker").asc()]
    top = _top_per_group(card.where(F.col("sector").isNotNull()), "sector", order, k)
    return top.select("sector", "rank", "ticker", "test_points", "margin_of_safety")


def sector_value_screen(card: DataFrame, min_points: int = 8) -> DataFrame:
    """Per sector, the tickers that meet the preconditions and score ``min_points`` or more.

    Each sector's passing tickers are ranked by margin of safety (highest first,
    NULL last, then ticker); a missing sector is a group of its own.
    """
    passing = card.where(F.col("preconditions") & (F.col("test_points") >= min_points))
    order = [F.col("margin_of_safety").desc_nulls_last(), "ticker"]
    return group_running_sum(passing, "sector", order, F.lit(1), "rank").select(
        "sector",
        F.col("rank").cast("int").alias("rank"),
        "ticker",
        "company",
        "test_points",
        "margin_of_safety",
        "price",
        "max_entry_price",
    )


def dividend_yield_leaders(fundamentals: DataFrame, k: int = 10) -> DataFrame:
    rows = fundamentals.where(F.col("country").isNotNull() & (F.col("dividend_yield_pct") > 0))
    order = [F.col("dividend_yield_pct").desc(), F.col("ticker").asc()]
    top = _top_per_group(rows, "country", order, k)
    return top.select("country", "rank", "ticker", "dividend_yield_pct", "payout_ratio_pct")


def sector_pe_medians(fundamentals: DataFrame) -> DataFrame:
    """Exact median P/E and P/B per sector over positive values.

    A sector holds a large share of all tickers, so the medians use the exact
    split median rather than collecting a sector's values in one task.
    """
    # Medians and counts read these per-ticker values in several branches: write them once.
    rows = written_once(fundamentals.where(F.col("sector").isNotNull()).select("sector", "pe", "pb"))
    pe = rows.select("sector", F.when(F.col("pe") > 0, F.col("pe")).alias("v"))
    pb = rows.select("sector", F.when(F.col("pb") > 0, F.col("pb")).alias("v"))
    counts = rows.groupBy("sector").agg(
        F.count(F.when(F.col("pe") > 0, F.lit(1))).alias("tickers_pe"),
        F.count(F.when(F.col("pb") > 0, F.lit(1))).alias("tickers_pb"),
    )
    return (
        counts.join(grouped_median(pe, ["sector"], "v", "median_pe"), "sector", "left")
        .join(grouped_median(pb, ["sector"], "v", "median_pb"), "sector", "left")
        .select("sector", "median_pe", "tickers_pe", "median_pb", "tickers_pb")
    )


def relative_pe(fundamentals: DataFrame, medians: DataFrame) -> DataFrame:
    """P/E against the sector median, with the 1-based P/E rank inside the sector.

    The rank is one plus the number of the sector's tickers with a smaller P/E:
    a per-(sector, P/E) count and its running sum over the sector's distinct P/E
    values, so equal values share the lowest rank.
    """
    rows = fundamentals.where((F.col("pe") > 0) & F.col("sector").isNotNull()).select("ticker", "sector", "pe")
    per_value = rows.groupBy("sector", "pe").agg(F.count(F.lit(1)).alias("_c"))
    upto = group_running_sum(per_value, "sector", ["pe"], F.col("_c"), "_upto")
    ranks = upto.select("sector", "pe", (F.col("_upto") - F.col("_c") + 1).cast("int").alias("pe_rank"))
    joined = rows.join(ranks, ["sector", "pe"]).join(
        medians.select("sector", F.col("median_pe").alias("sector_median_pe")), "sector", "left"
    )
    return joined.select(
        "ticker", "sector", "pe", "sector_median_pe", F.try_divide("pe", "sector_median_pe").alias("relative_pe"), "pe_rank"
    )


def market_cap_buckets(card: DataFrame) -> DataFrame:
    rows = card.where(F.col("market_cap_bn") > 0).withColumn(
        "bucket", F.floor(F.log10("market_cap_bn")).cast("int")
    )
    return rows.groupBy("country", "bucket").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.avg("test_points").alias("avg_points"),
        F.max("test_points").alias("max_points"),
    )


def entry_price_candidates(card: DataFrame) -> DataFrame:
    ok = (
        F.col("price").isNotNull()
        & F.col("max_entry_price").isNotNull()
        & (F.col("max_entry_price") > 0)
        & (F.col("price") <= F.col("max_entry_price"))
    )
    return card.where(ok).select(
        "ticker", "company", "price", "max_entry_price", "intrinsic_value", "margin_of_safety", "test_points",
        ((F.col("max_entry_price") - F.col("price")) / F.col("max_entry_price") * F.lit(100.0)).alias("discount_pct"),
    )


def missing_data_points(strict: DataFrame, compat: DataFrame) -> DataFrame:
    s = strict.select("ticker", F.col("test_points").alias("strict_points"))
    c = compat.select("ticker", F.col("test_points").alias("compat_points"))
    return (
        s.join(c, "ticker")
        .where(F.col("compat_points") > F.col("strict_points"))
        .select("ticker", "strict_points", "compat_points", (F.col("compat_points") - F.col("strict_points")).alias("gap"))
    )


def run_drift(history: DataFrame, key: str, run_col: str, columns: list[str]) -> DataFrame:
    """Per key, the columns whose value changed between its two newest runs.

    ``history`` holds one row per key and run, where a run is a distinct value of
    ``run_col``; rows repeating a (key, run) pair are copies of one another, as
    when a run is appended twice. Values are compared NULL-safely in the order
    of ``columns``. A key seen in one run only has NULL ``previous_run``,
    ``changed_columns`` and ``changes``.

    Copies collapse and the two newest runs per key are picked with ranking
    filters, which Spark cuts short on both sides of the shuffle; the two runs
    then meet in a join on the key with one row per key on each side.
    """
    runs = newest_row(history, [key, run_col], [run_col])
    ordered = Window.partitionBy(key).orderBy(F.col(run_col).desc())
    per_run = runs.withColumn("_rk", F.row_number().over(ordered)).where(F.col("_rk") <= 2)
    cols = [c for c in columns if c not in (key, run_col)]
    new = per_run.where(F.col("_rk") == 1).select(key, F.col(run_col).alias("newest_run"), *[F.col(c).alias(f"_n_{c}") for c in cols])
    old = per_run.where(F.col("_rk") == 2).select(key, F.col(run_col).alias("previous_run"), *[F.col(c).alias(f"_o_{c}") for c in cols])
    joined = new.join(old, key, "left")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_n_{c}").eqNullSafe(F.col(f"_o_{c}")), F.lit(c)) for c in cols])
    )
    listed = F.when(F.col("previous_run").isNotNull(), changed)
    return joined.select(
        key,
        "newest_run",
        "previous_run",
        listed.alias("changed_columns"),
        F.size(listed).cast("int").alias("changes"),
    )


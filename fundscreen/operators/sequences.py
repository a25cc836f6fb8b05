"""Ordered-sequence helpers that split hot groups.

A window partitioned by ticker puts all rows of one ticker in one task. When a
ticker holds a large share of all rows (a symbol polled far more often than
the rest), that task holds that share. These helpers cut each group into time
buckets or value buckets so that no task sees more than one bucket of one key,
and carry what crosses a bucket boundary through small per-bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundscreen.operators.ranking import ensure_checkpoint_dir

DEFAULT_BUCKET_HOURS = 24 * 7


def _time_bucket(ts: Column, hours: int) -> Column:
    width = int(hours) * 3_600_000_000
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def written_once(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder.

    For intermediate tables that a plan reads in several branches with
    different column sets, where Spark cannot reuse one exchange for all of
    them: the branches then read the written table instead of each
    recomputing it, and its lineage is cut.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    carry: Sequence[str],
    tiebreak: Sequence[str] = (),
    bucket_hours: int = DEFAULT_BUCKET_HOURS,
) -> DataFrame:
    """Add ``_prev``, a struct of the previous row's (time, tiebreak, carry) within each key.

    Rows are ordered by ``time_col`` then ``tiebreak``; (keys, order) must be
    unique. The previous row comes from the row's own time bucket when there is
    one; the first row of a bucket takes the last row of the nearest earlier
    non-empty bucket, found by a lag over one summary row per bucket.
    """
    order = [time_col, *tiebreak]
    fields = F.struct(*[F.col(c) for c in [*order, *carry]])
    tagged = df.withColumn("_b", _time_bucket(F.col(time_col), bucket_hours))
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(*order)
    # The row without a successor in its bucket is the bucket's last row; it is
    # flagged in the same window pass, so no separate aggregate is needed.
    tagged = tagged.withColumns(
        {"_prev_in": F.lag(fields).over(in_bucket), "_is_last": F.lead(F.lit(1)).over(in_bucket).isNull()}
    )
    last = tagged.where("_is_last").select(*keys, "_b", fields.alias("_last"))
    by_bucket = Window.partitionBy(*keys).orderBy("_b")
    carried = last.select(*keys, "_b", F.lag("_last").over(by_bucket).alias("_prev_bucket"))
    return (
        tagged.join(carried, [*keys, "_b"], "left")
        .withColumn("_prev", F.coalesce("_prev_in", "_prev_bucket"))
        .drop("_b", "_prev_in", "_is_last", "_prev_bucket")
    )


def running_product(
    df: DataFrame, keys: Sequence[str], time_col: str, factor: Column, name: str, bucket_hours: int = DEFAULT_BUCKET_HOURS
) -> DataFrame:
    """Add ``name``: the product of ``factor`` over all rows of the key up to and including each row.

    (keys, time) must be unique. Each time bucket has its own running product, and one
    factor per bucket carries the product of all earlier ones.
    """
    tagged = df.select("*", _time_bucket(F.col(time_col), bucket_hours).alias("_b"), factor.alias("_f"))
    so_far = Window.partitionBy(*keys, "_b").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = tagged.groupBy(*keys, "_b").agg(F.product("_f").alias("_f")).select(
        *keys, "_b", F.coalesce(F.product("_f").over(earlier), F.lit(1.0)).alias("_carried")
    )
    inside = tagged.withColumn("_inside", F.product("_f").over(so_far))
    return inside.join(carried, [*keys, "_b"]).withColumn(name, F.col("_carried") * F.col("_inside")).drop("_b", "_f", "_inside", "_carried")


def grouped_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str, pieces: int = 64, accuracy: int = 10_000
) -> DataFrame:
    """Exact median of ``value`` per key (mean of the two middle values for an even count).

    NULL and NaN values are ignored; keys without values are absent. Equal
    values of a key are counted first, so a long run of one repeated value is
    one row from there on. Each key's distinct values are cut into about
    ``pieces`` value ranges at approximate quantiles (a bounded sketch per
    key); counts per range locate the one or two ranges that hold the middle
    ranks, and only those ranges are ranked. The cut points are copied to
    ``pieces`` slices of each key, so a key holding a large share of all rows
    meets them in many tasks. A key with few distinct values stays one range,
    without cut points or copies.
    """
    values = (
        df.select(*keys, F.col(value).cast("double").alias("_v"))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_cv"))
    )
    cuts = [i / pieces for i in range(1, pieces)]
    stats = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_distinct"), F.percentile_approx("_v", cuts, accuracy).alias("_cuts")
    )
    slices = stats.where(F.col("_distinct") > 8 * pieces).drop("_distinct").select("*", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("_slice"))
    tagged = (
        values.withColumn("_slice", F.pmod(F.xxhash64("_v"), F.lit(pieces)).cast("int"))
        .join(slices, [*keys, "_slice"], "left")
        .select(*keys, "_v", "_cv", F.when(F.col("_cuts").isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda c: c < F.col("_v")))).alias("_piece"))
    )
    counts = tagged.groupBy(*keys, "_piece").agg(F.sum("_cv").alias("_c"))
    counts = counts.withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    running = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.floor(F.col("_n") / 2) + 1
    placed = counts.withColumn("_before", F.coalesce(F.sum("_c").over(running), F.lit(0)))

    def holds(k: Column) -> Column:
        return (F.col("_before") < k) & (k <= F.col("_before") + F.col("_c"))

    wanted = placed.where(holds(low) | holds(high)).select(
        *keys, "_piece", "_before", low.alias("_lo"), high.alias("_hi")
    )
    in_range = tagged.join(wanted, [*keys, "_piece"])
    upto = Window.partitionBy(*keys, "_piece").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    spans = in_range.withColumn("_last", F.col("_before") + F.sum("_cv").over(upto)).withColumn(
        "_first", F.col("_last") - F.col("_cv") + 1
    )

    def covers(k: Column) -> Column:
        return (F.col("_first") <= k) & (k <= F.col("_last"))

    return (
        spans.where(covers(F.col("_lo")) | covers(F.col("_hi")))
        .groupBy(*keys)
        .agg(
            (
                (F.max(F.when(covers(F.col("_lo")), F.col("_v"))) + F.max(F.when(covers(F.col("_hi")), F.col("_v"))))
                / F.lit(2.0)
            ).alias(name)
        )
    )

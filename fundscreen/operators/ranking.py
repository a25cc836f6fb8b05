"""Distributed row numbers and running sums, and a checkpoint helper.

A window without ``partitionBy`` would pull every row into one task. Instead
the rows are range-partitioned on the order, materialised once with a reliable
checkpoint so that partition ids and partition sizes agree, and each row's
position is its partition's offset (a running sum over one row per partition)
plus its position inside the partition. Running sums work alike.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh folder.

    On a cluster the folder must be a shared one named by ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return sc.getCheckpointDir()


def global_running_sum(df: DataFrame, order: Sequence[str | Column], amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to and including each one, in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.withColumn("_a", amount)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_p").agg(F.sum("_a").alias("_c"))
    # One row per partition: the unpartitioned window is over a handful of rows.
    offsets = sizes.select(
        "_p", F.coalesce(F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    so_far = Window.partitionBy("_p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_r", F.sum("_a").over(so_far))
    return local.join(F.broadcast(offsets), "_p").withColumn(name, F.col("_off") + F.col("_r")).drop("_a", "_p", "_off", "_r")


def global_row_number(df: DataFrame, order: Sequence[str | Column], name: str = "_row") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``."""
    return global_running_sum(df, order, F.lit(1), name)


def group_running_sum(df: DataFrame, group: str, order: Sequence[str | Column], amount: Column, name: str) -> DataFrame:
    """Like :func:`global_running_sum`, from zero in each group; NULL is a group too.

    No task orders a whole group: the rows of all groups are summed in one order, and each
    group's sum starts where the groups before it end.
    """
    summed = global_running_sum(df.withColumn("_amount", amount), [group, *order], F.col("_amount"), name)
    starts = summed.groupBy(F.col(group).alias("_group")).agg(F.min(F.col(name) - F.col("_amount")).alias("_start"))
    joined = summed.join(starts, F.col(group).eqNullSafe(F.col("_group")))
    return joined.withColumn(name, F.col(name) - F.col("_start")).drop("_amount", "_group", "_start")

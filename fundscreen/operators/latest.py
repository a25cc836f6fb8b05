"""Newest-row selection per key.

A ranking window filtered to the top rank is planned by Spark with a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards only
its newest rows per key. A key that holds a large share of all rows (a ticker
polled far more often than the rest) therefore costs no more shuffle volume
than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).desc() if isinstance(c, str) else c for c in order]


def newest_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first by ``order`` (strings mean descending).

    Use only where rows tied on ``order`` are identical copies.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def newest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """All rows of each key tied for first place by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")

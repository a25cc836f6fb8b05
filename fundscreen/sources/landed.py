"""Scans of landed vendor tables under declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundscreen.sources.schemas import LANDED_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or folder) with its declared schema."""
    return read_landed_path(spark, table_path(data_dir, name), name)


def read_landed_path(spark: SparkSession, path: str | list[str], name: str) -> DataFrame:
    """Read landing files of table ``name``; several paths are read as one table.

    Columns are matched by name, so batches that lack a column read it as NULL.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(*paths)


@dataclass(frozen=True)
class Sources:
    """The six vendor payload tables a scorecard is built from."""

    quotes: DataFrame
    screener: DataFrame
    income: DataFrame
    balance: DataFrame
    actions: DataFrame
    earnings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Sources":
        return cls(
            quotes=read_landed(spark, data_dir, "quote_snapshots"),
            screener=read_landed(spark, data_dir, "screener_snapshots"),
            income=read_landed(spark, data_dir, "income_lines"),
            balance=read_landed(spark, data_dir, "balance_lines"),
            actions=read_landed(spark, data_dir, "dividend_actions"),
            earnings=read_landed(spark, data_dir, "earnings_docs"),
        )

    def replace(self, **tables: DataFrame) -> "Sources":
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(tables)
        return Sources(**values)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "screen_requests")

"""Display labels of the scorecard, for dashboards and files that use them, and reading such files back."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscreen.config import EPS_SLOTS
from fundscreen.functions.columns import nan_to_null
from fundscreen.sources.sinks import SCORECARD_SCHEMA

#: The display label of each scorecard column.
LABELS = {
    "ticker": "Ticker", "company": "Company", "sector": "Sector", "industry": "Industry", "country": "Country",
    "market_cap_bn": "MarketCap(BN)", "pb": "P/B", "dividend_yield_pct": "Dividend Yield(%)", "payout_ratio_pct": "Payout Ratio (%)",
    "eps_ttm": "EPS(ttm)", "eps_growth_5y_pct": "EPS growth past 5 years(%)", "roe_pct": "ROE(%)", "current_ratio": "Current Ratio",
    "lt_debt_equity": "LT Debt/Equity", "total_debt_equity": "Total Debt/Equity", "price": "Price", "last_update": "LastUpdate",
    "pe": "P/E", "earnings_yield_pct": "E/P (%)", "price_to_assets": "PriceToAssets",
    "total_revenue_m": "Total Revenue(M)", "pretax_income_m": "Pretax Income(M)", "total_assets_m": "Total Assets(M)",
    "current_assets_m": "Current Assets(M)", "current_liabilities_m": "Current Liabilities(M)", "long_term_debt_m": "Long Term Debt(M)",
    "net_current_assets_m": "Net Current Assets(M)",
    "first_dividend_year": "First Dividend Record", "dividends_since_year": "Continue Dividends Payment Since",
    "eps_y0": "EPS LastYear", **{f"eps_y{n}": f"EPS LastYear-{n}" for n in range(1, EPS_SLOTS)},
    "recent_eps_avg": "Recently Years EPS Avg", "older_eps_avg": "Older Years EPS Avg", "growth": "Growth", "growth_pct": "Growth(%)",
    "intrinsic_value": "Value", "margin_of_safety": "Margin of Safety", "max_entry_price": "Max Entry Price",
    "preconditions": "Preconditions", "test0": "Test0", "test1": "Test1", "test2_1": "Test2-1", "test2_2": "Test2-2",
    **{f"test{n}": f"Test{n}" for n in range(3, 9)}, "test_points": "TestPoints",
}
#: Spark names the files of one write ``part-<number>-<id of the write>-...``.
WRITE_ID = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


def with_labels(card: DataFrame) -> DataFrame:
    """The scorecard under its display labels, in their order; both sinks take it like any other."""
    return card.select(*[F.col(name).alias(label) for name, label in LABELS.items()])


def _column(field: T.StructField, source: T.StructType) -> F.Column:
    label = LABELS[field.name]
    if label not in source.names:
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(f"`{label}`")
    number = isinstance(source[label].dataType, (T.DoubleType, T.FloatType))
    return (nan_to_null(value) if number else value).cast(field.dataType).alias(field.name)


def read_labelled_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every scorecard row of a folder of labelled files, under the scorecard's own names and types.

    Runs that let the data decide on column types store one column as integers in some files
    and as floating point numbers in others, and NaN for what is missing. Files are grouped by
    the write that made them, of which one schema is read; writes of equal schemas are read
    together and cast. A column that a write lacks is NULL. A folder without files gives no rows.
    """
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(folder)
    writes = defaultdict(list)
    for row in listed.select("path").toLocalIterator():
        found = WRITE_ID.search(row["path"])
        writes[found[1] if found else row["path"]].append(row["path"])
    groups: dict[str, tuple[T.StructType, list[str]]] = {}
    for paths in writes.values():
        schema = spark.read.parquet(paths[0]).schema
        groups.setdefault(schema.json(), (schema, []))[1].extend(paths)

    rows = spark.createDataFrame([], SCORECARD_SCHEMA)
    for schema, paths in groups.values():
        rows = rows.unionByName(spark.read.schema(schema).parquet(*paths).select(*[_column(f, schema) for f in SCORECARD_SCHEMA]))
    return rows

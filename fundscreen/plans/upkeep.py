"""Keeping the data current: what to fetch next, and scoring anew only what changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundscreen.config import DEFAULT_AS_OF_YEAR
from fundscreen.functions.columns import to_utc_micros, utc_date, utc_timestamp
from fundscreen.operators.latest import newest_row
from fundscreen.operators.ranking import global_row_number
from fundscreen.operators.requests import parse_screen_requests
from fundscreen.plans.scorecard import SCORECARD_COLUMNS, market_scorecard_from
from fundscreen.sources.landed import Sources, read_landed, read_requests
from fundscreen.sources.sinks import SCORECARD_SCHEMA

FETCHED = ["quote_snapshots", "screener_snapshots", "income_lines", "balance_lines", "earnings_docs"]
FETCH_PLAN_TS = "2025-01-01 00:00:00"
MAX_AGE_DAYS = 90


def vendor_fetches(requests: DataFrame, tables: dict[str, DataFrame], now: str | dt.datetime, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """The (ticker, source) pairs that requests need and that never landed or are older than the limit.

    ``position`` numbers them: most requested first, then those never fetched, then the
    oldest. The order is that of one distributed sort.
    """
    wanted = parse_screen_requests(requests).groupBy("ticker").agg(F.count_distinct("request_id").alias("requests"))
    fetched = [t.groupBy("ticker").agg(F.max("fetched_at").alias("last_fetched_at")).select("ticker", F.lit(n).alias("source"), "last_fetched_at") for n, t in tables.items()]
    known = fetched[0]
    for other in fetched[1:]:
        known = known.unionByName(other)
    needed = wanted.select("*", F.explode(F.array(*map(F.lit, tables))).alias("source")).join(known, ["ticker", "source"], "left")
    stale = needed.where(F.col("last_fetched_at").isNull() | (F.col("last_fetched_at") < utc_timestamp(now) - F.make_dt_interval(F.lit(max_age_days))))
    ordered = global_row_number(stale.withColumn("_rarity", -F.col("requests")), ["_rarity", "last_fetched_at", "ticker", "source"], "position")
    return ordered.select("ticker", "source", "last_fetched_at", "requests", F.col("position").cast("long").alias("position"))


def plan_vendor_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to fetch next for the screening requests, most requested first."""
    return vendor_fetches(read_requests(spark, data_dir), {n: read_landed(spark, data_dir, n) for n in FETCHED}, FETCH_PLAN_TS)


_RUNS = T.StructType([T.StructField("run", T.LongType()), T.StructField("seen_to", T.LongType())])
#: Stands for a run that saw everything.
_ALL = 2**63 - 1


class StoredScorecards:
    """A folder with the newest scorecard of every ticker, refreshed run by run.

    A run writes only the tickers that it scored, to a folder of its own, and then a record
    of how far it has seen the data. A run that was stopped has no record, so its rows are
    not read, and the next attempt at it replaces them. Readers take each ticker's newest row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        # An empty record, so that both folders can be read before the first run.
        spark.createDataFrame([], _RUNS).write.mode("append").parquet(f"{self.root}/runs")

    def _runs(self) -> DataFrame:
        return self.spark.read.schema(_RUNS).parquet(f"{self.root}/runs")

    def refresh(self, src: Sources, run_ts: str | dt.datetime, everything: bool = False, year: int = DEFAULT_AS_OF_YEAR) -> None:
        """Score the tickers of which rows landed since the runs before, from all rows landed by ``run_ts``.

        ``everything`` lifts the time limit, for a last run over all rows. A run that is not
        later than the last one recorded changes nothing.
        """
        run = to_utc_micros(run_ts)
        last_run, seen_to = self._runs().agg(F.max("run"), F.max("seen_to")).first()
        if last_run is not None and run <= last_run:
            return
        to = _ALL if everything else run

        def within(moment: Column, date: bool = False) -> tuple[Column, Column]:
            """Whether a row is seen by this run, and whether it was by an earlier one."""
            limit = lambda micros: F.lit(True) if micros == _ALL else moment <= (utc_date(F.timestamp_micros(F.lit(micros))) if date else F.timestamp_micros(F.lit(micros)))
            return limit(to), F.lit(False) if seen_to is None else limit(seen_to)

        landed, fresh = {}, None
        for name in src.__dataclass_fields__:
            table = getattr(src, name)
            seen, before = within(F.col("action_date"), True) if name == "actions" else within(F.col("landed_at"))
            landed[name] = table.where(seen)
            new = landed[name].where(~before).select("ticker")
            fresh = new if fresh is None else fresh.unionByName(new)
        card = market_scorecard_from(Sources(**landed), year, F.timestamp_micros(F.lit(run)), universe=fresh)
        card.write.mode("overwrite").parquet(f"{self.root}/cards/run={run}")
        self.spark.createDataFrame([(run, to)], _RUNS).write.mode("append").parquet(f"{self.root}/runs")

    def read(self) -> DataFrame:
        cards = self.spark.read.schema(T.StructType([*SCORECARD_SCHEMA, T.StructField("run", T.LongType())])).parquet(f"{self.root}/cards")
        done = cards.join(self._runs().select("run").distinct(), "run", "left_semi")
        return newest_row(done, ["ticker"], ["run"]).select(*SCORECARD_COLUMNS)

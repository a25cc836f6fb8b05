"""Statistical models over scorecard features, trained and applied on Spark.

Peer clusters use Spark ML k-means and are then refined by Lloyd steps written
as DataFrame aggregates until assignments stop changing, so the result is a
fixed point of k-means. EPS trends are closed-form least squares over the ten
slots of each row. The forecaster and the classifier are Spark ML estimators
trained on a deterministic split by ticker order.
"""

from __future__ import annotations


from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscreen.config import EPS_SLOTS
from fundscreen.operators.earnings import SLOT_COLUMNS
from fundscreen.operators.ranking import global_row_number

CLUSTER_FEATURES = ["log_market_cap", "pe", "pb", "roe_pct", "dividend_yield_pct", "current_ratio"]
CLASSIFIER_FEATURES = [
    "market_cap_bn", "pb", "dividend_yield_pct", "payout_ratio_pct", "eps_ttm",
    "roe_pct", "current_ratio", "total_debt_equity", "pe",
]


def _standardise(df: DataFrame, features: list[str]) -> DataFrame:
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in features], *[F.stddev_pop(c).alias(f"s_{c}") for c in features])
    row = stats.first()
    out = df
    for c in features:
        sd = row[f"s_{c}"] or 1.0
        out = out.withColumn(c, (F.col(c) - F.lit(row[f"m_{c}"])) / F.lit(sd if sd > 0 else 1.0))
    return out


def _sq_distance(features: list[str], centre: list[float]) -> Column:
    total = F.lit(0.0)
    for c, v in zip(features, centre):
        total = total + (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
    return total


def _assign(df: DataFrame, features: list[str], centres: list[list[float]]) -> DataFrame:
    dists = F.array(*[_sq_distance(features, c) for c in centres])
    nearest = F.array_min("_dists")
    return df.withColumn("_dists", dists).select(*df.columns, (F.array_position("_dists", nearest) - 1).cast("int").alias("cluster"), nearest.alias("_d2"))


def peer_clusters(fundamentals: DataFrame, k: int = 8, seed: int = 7, max_rounds: int = 200) -> DataFrame:
    """Eight peer clusters by valuation and quality, a fixed point of k-means.

    Features are standardised to mean 0 and population deviation 1. Only the k
    centres (k x 6 numbers) ever reach the driver. Rounds go on until no
    company changes its cluster; without such a state after ``max_rounds`` the
    job fails rather than return clusters that are not a fixed point.
    """
    rows = fundamentals.where(
        (F.col("market_cap_bn") > 0) & (F.col("pe") > 0) & (F.col("pb") > 0)
        & F.col("roe_pct").isNotNull() & F.col("dividend_yield_pct").isNotNull() & F.col("current_ratio").isNotNull()
    ).select("ticker", F.log10("market_cap_bn").alias("log_market_cap"), *CLUSTER_FEATURES[1:])
    z = _standardise(rows, CLUSTER_FEATURES).persist()
    try:
        vec = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="_v").transform(z)
        # Settle the centres here, where a round is cheap; the rounds below then have little left to move.
        model = KMeans(k=k, seed=seed, featuresCol="_v", maxIter=1000, tol=1e-9).fit(vec)
        centres = [list(map(float, c)) for c in model.clusterCenters()]
        before = None
        for _ in range(max_rounds):
            assigned = _assign(z, CLUSTER_FEATURES, centres)
            means = assigned.groupBy("cluster").agg(
                F.bit_xor(F.xxhash64("ticker")).alias("members"), *[F.avg(c).alias(c) for c in CLUSTER_FEATURES]
            ).collect()
            by_id = {r["cluster"]: [float(r[c]) for c in CLUSTER_FEATURES] for r in means}
            # An emptied cluster restarts at the point farthest from its centre.
            for i in range(k):
                if i not in by_id:
                    far = assigned.orderBy(F.col("_d2").desc()).select(*CLUSTER_FEATURES).first()
                    by_id[i] = [float(far[c]) for c in CLUSTER_FEATURES]
            centres = [by_id[i] for i in range(k)]
            members = {r["cluster"]: r["members"] for r in means}
            if members == before:
                break
            before = members
        else:
            raise RuntimeError(f"clusters still change after {max_rounds} rounds")
        final = _assign(z, CLUSTER_FEATURES, centres)
        return final.select("ticker", "cluster", F.sqrt("_d2").alias("distance"))
    finally:
        z.unpersist()


def eps_trend_slopes(history: DataFrame, year: int = 2023, min_points: int = 5) -> DataFrame:
    """Least-squares EPS trend over the non-null slots of each ticker's history."""
    ys = [F.col(c) for c in SLOT_COLUMNS]
    xs = [F.lit(float(-n)) for n in range(EPS_SLOTS)]  # slot n is year - n

    def total(terms: list[Column]) -> Column:
        out = F.lit(0.0)
        for t in terms:
            out = out + t
        return out

    have = [y.isNotNull().cast("double") for y in ys]
    n = total(have)
    sx = total([F.when(y.isNotNull(), x).otherwise(0.0) for x, y in zip(xs, ys)])
    sy = total([F.coalesce(y, F.lit(0.0)) for y in ys])
    sxx = total([F.when(y.isNotNull(), x * x).otherwise(0.0) for x, y in zip(xs, ys)])
    sxy = total([F.coalesce(x * y, F.lit(0.0)) for x, y in zip(xs, ys)])
    t = history.select("ticker", n.alias("_n"), sx.alias("_sx"), sy.alias("_sy"), sxx.alias("_sxx"), sxy.alias("_sxy"))
    slope = (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")) / (F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx"))
    mean_x = F.col("_sx") / F.col("_n")
    mean_y = F.col("_sy") / F.col("_n")
    return (
        t.where(F.col("_n") >= min_points)
        .select(
            "ticker",
            F.col("_n").cast("int").alias("points"),
            slope.alias("slope"),
            (mean_y + slope * (F.lit(0.0) - mean_x)).alias("fitted_2023" if year == 2023 else f"fitted_{year}"),
            mean_y.alias("mean_eps"),
        )
    )


def split_every_fifth(df: DataFrame) -> DataFrame:
    """Tag rows ``is_test`` when their 1-based position in ticker order is a multiple of five."""
    ranked = global_row_number(df, ["ticker"])
    return ranked.withColumn("is_test", (F.col("_row") % 5) == 0).drop("_row")


def eps_forecast_model(history: DataFrame) -> DataFrame:
    """Forecast the latest annual EPS from the nine years before it.

    A Huber-loss linear regression on train tickers; test tickers get the
    forecast, the actual value and the carry-forward forecast.
    """
    full = history.where(F.greatest(*[F.col(c).isNull().cast("int") for c in SLOT_COLUMNS]) == 0)
    split = split_every_fifth(full.select("ticker", *SLOT_COLUMNS))
    inputs = SLOT_COLUMNS[1:]
    vec = VectorAssembler(inputCols=inputs, outputCol="_v").transform(split)
    train = vec.where(~F.col("is_test"))
    model = LinearRegression(featuresCol="_v", labelCol="eps_y0", loss="huber", regParam=0.0, maxIter=200).fit(train)
    test = model.transform(vec.where(F.col("is_test")))
    return test.select(
        "ticker",
        F.col("eps_y0").alias("actual_eps"),
        F.col("eps_y1").alias("naive_eps"),
        F.col("prediction").alias("predicted_eps"),
    )


def screen_pass_classifier(card: DataFrame, min_points: int = 6) -> DataFrame:
    """Pass probability from quote data alone, for pre-screening before statements are fetched."""
    rows = card.select(
        "ticker",
        (F.col("test_points") >= min_points).alias("label"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CLASSIFIER_FEATURES],
        *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in ("pe",)],
    )
    split = split_every_fifth(rows)
    inputs = [*CLASSIFIER_FEATURES, "pe_missing"]
    vec = VectorAssembler(inputCols=inputs, outputCol="_v").transform(split).withColumn(
        "_y", F.col("label").cast("double")
    )
    model = GBTClassifier(featuresCol="_v", labelCol="_y", maxIter=60, maxDepth=4, seed=11).fit(vec.where(~F.col("is_test")))
    scored = model.transform(vec.where(F.col("is_test")))
    return scored.select("ticker", "label", vector_to_array("probability")[1].alias("score"))

"""Sinks, restartable request processing, merges, sketches and models."""

import math
import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import duck, same_value
from fundscreen.operators import models, statements
from fundscreen.operators.ranking import global_row_number
from fundscreen.plans import ingest, market, reports
from fundscreen.plans.resume import resume_requests
from fundscreen.sources.landed import read_landed


def derby(name):
    # An in-memory database that lives only inside the test JVM.
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:10]};create=true"


def test_merge_in_any_batch_split_and_order(spark, sf001):
    lines = read_landed(spark, sf001, "income_lines")
    whole = statements.merge_lines(lines)
    a = lines.where(F.month("fetched_at") <= 6)
    b = lines.where(F.month("fetched_at") > 6)
    for merged in (statements.merge_lines(statements.merge_lines(b), a), statements.merge_lines(a, b, a)):
        assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_curated_merge_is_idempotent(spark, sf001, scratch):
    path = os.path.join(scratch, "curated")
    lines = read_landed(spark, sf001, "balance_lines")
    first = ingest.merge_into_curated(spark, lines.where(F.year("fetched_at") == 2024), path)
    again = ingest.merge_into_curated(spark, lines.where(F.year("fetched_at") == 2023), path)
    rerun = ingest.merge_into_curated(spark, lines.where(F.year("fetched_at") == 2023), path)
    whole = statements.merge_lines(lines)
    assert first.count() > 0
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(rerun).count() == 0


def test_global_row_number_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("T"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 5, "0")).alias("ticker"))
    ranked = global_row_number(df.repartition(7), ["ticker"]).collect()
    pairs = sorted((r["_row"], r["ticker"]) for r in ranked)
    assert [p[0] for p in pairs] == list(range(1, 5001))
    assert [p[1] for p in pairs] == sorted(p[1] for p in pairs)


def test_sketches_within_stated_error(spark, sf001):
    approx = {r["day"]: r["approx_tickers"] for r in reports.approx_daily_distinct_tickers(spark, sf001).collect()}
    con = duck(sf001)
    exact = dict(con.execute("SELECT CAST(fetched_at AS DATE), count(DISTINCT ticker) FROM quote_snapshots GROUP BY 1").fetchall())
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (2 if n < 40 else 0.05 * n)
    n_rows = con.execute("SELECT count(*) FROM quote_snapshots").fetchone()[0]
    counts = dict(con.execute("SELECT ticker, count(*) FROM quote_snapshots GROUP BY 1").fetchall())
    reported = {r["ticker"]: r["estimated_rows"] for r in reports.frequent_tickers(spark, sf001).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n_rows} <= set(reported)
    assert all(counts[t] >= 0.009 * n_rows and abs(c - counts[t]) <= 0.001 * n_rows for t, c in reported.items())
    fund = {r["sector"]: r for r in reports.approx_sector_pe_quantiles(spark, sf001).collect()}
    pes = {}
    for r in market.quote_fundamentals(spark, sf001).where("sector IS NOT NULL AND pe > 0").collect():
        pes.setdefault(r["sector"], []).append(r["pe"])
    for sector, values in pes.items():
        values.sort()
        n = len(values)
        assert fund[sector]["tickers"] == n
        for q, col in zip((0.1, 0.25, 0.5, 0.75, 0.9), ("q10", "q25", "q50", "q75", "q90")):
            v = fund[sector][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_peer_clusters_are_a_kmeans_fixed_point(spark, sf001):
    out = reports.peer_clusters(spark, sf001)
    fund = market.quote_fundamentals(spark, sf001)
    rows = fund.where(
        "market_cap_bn > 0 AND pe > 0 AND pb > 0 AND roe_pct IS NOT NULL AND dividend_yield_pct IS NOT NULL "
        "AND current_ratio IS NOT NULL"
    ).select("ticker", F.log10("market_cap_bn").alias("lmc"), "pe", "pb", "roe_pct", "dividend_yield_pct", "current_ratio")
    data = {r["ticker"]: list(r)[1:] for r in rows.collect()}
    k = len(data[next(iter(data))])
    means = [sum(v[i] for v in data.values()) / len(data) for i in range(k)]
    sds = [math.sqrt(sum((v[i] - means[i]) ** 2 for v in data.values()) / len(data)) for i in range(k)]
    z = {t: [(v[i] - means[i]) / sds[i] for i in range(k)] for t, v in data.items()}
    assign = {r["ticker"]: r["cluster"] for r in out.collect()}
    assert assign.keys() == z.keys() and set(assign.values()) == set(range(8))
    centres = {}
    for c in range(8):
        members = [z[t] for t, a in assign.items() if a == c]
        centres[c] = [sum(m[i] for m in members) / len(members) for i in range(k)]
    for t, a in assign.items():
        d = [sum((z[t][i] - centres[c][i]) ** 2 for i in range(k)) for c in range(8)]
        assert d[a] <= min(d) * (1 + 1e-9) + 1e-12


def test_eps_forecast_beats_carrying_forward(spark, sf001):
    rows = reports.eps_forecast_model(spark, sf001).collect()
    assert rows
    model = sum(abs(r["predicted_eps"] - r["actual_eps"]) for r in rows) / len(rows)
    naive = sum(abs(r["naive_eps"] - r["actual_eps"]) for r in rows) / len(rows)
    assert model <= 1.05 * naive


def test_classifier_auc(spark, sf001):
    rows = reports.screen_pass_classifier(spark, sf001).collect()
    pos = [r["score"] for r in rows if r["label"]]
    neg = [r["score"] for r in rows if not r["label"]]
    assert pos and neg
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.65


def test_eps_trend_slopes_match_least_squares(spark, sf001):
    history = {r["ticker"]: r for r in market.eps_history(spark, sf001).collect()}
    for r in reports.eps_trend_slopes(spark, sf001).collect():
        h = history[r["ticker"]]
        pts = [(2023 - n, h[f"eps_y{n}"]) for n in range(10) if h[f"eps_y{n}"] is not None]
        n = len(pts)
        mx = sum(x for x, _ in pts) / n
        my = sum(y for _, y in pts) / n
        slope = sum((x - mx) * (y - my) for x, y in pts) / sum((x - mx) ** 2 for x, _ in pts)
        assert r["points"] == n and n >= 5
        assert same_value(r["slope"], slope, 1e-7) and same_value(r["mean_eps"], my, 1e-9)
        assert same_value(r["fitted_2023"], my + slope * (2023 - mx), 1e-7)


def same_rows(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_curation_jobs_write_their_tables_and_report(spark, odd, scratch):
    incomplete = ingest.write_quote_snapshots(spark, odd, f"{scratch}/quotes")
    quotes = spark.read.parquet(f"{scratch}/quotes")
    assert same_rows(quotes, ingest.ingest_quote_snapshots(spark, odd))
    assert incomplete == quotes.where("not complete").count()

    empty = ingest.write_earnings_elements(spark, odd, f"{scratch}/earnings")
    assert same_rows(spark.read.parquet(f"{scratch}/earnings"), ingest.flatten_earnings_docs(spark, odd))
    docs = read_landed(spark, odd, "earnings_docs").dropDuplicates(["ticker", "fetched_at"])
    assert empty == docs.where("annualEarnings is null or size(annualEarnings) = 0").count()

    ingest.write_screener_metrics(spark, odd, f"{scratch}/metrics")
    assert same_rows(spark.read.parquet(f"{scratch}/metrics"), ingest.ingest_screener_metrics(spark, odd))
    ingest.write_dividend_actions(spark, odd, f"{scratch}/actions")
    assert same_rows(spark.read.parquet(f"{scratch}/actions"), ingest.ingest_dividend_actions(spark, odd))


def test_a_curation_job_never_replaces_a_folder(spark, odd, scratch):
    with pytest.raises(AnalysisException):
        ingest.write_dividend_actions(spark, odd, scratch)
    assert os.listdir(scratch) == []

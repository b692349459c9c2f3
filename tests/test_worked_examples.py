"""Small hand-built inputs with known answers, including awkward rows."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.functions.scalar import sentiment_bucket, time_split
from barflow.operators import bars as bar_ops
from barflow.operators import dataset as ds
from barflow.operators import features as feat
from barflow.operators import metrics, news, profile, signals
from barflow.operators.quantiles import exact_quantiles
from barflow.schemas import BARS

UTC = timezone.utc
T0 = datetime(2024, 1, 5, 14, 30, tzinfo=UTC)


def bar_rows(symbol, closes, start=T0, step=timedelta(minutes=30), volumes=None, vwaps=None):
    rows = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes else 100.0
        w = vwaps[i] if vwaps else c
        rows.append((symbol, start + i * step, c, c, c, c, v, 1, w))
    return rows


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_indicator_example(spark):
    out = feat.base_features(bars_df(spark, bar_rows("A", [10.0, 11.0, 12.0, 11.0, 11.0, 13.0]))).orderBy("datetime")
    rows = out.collect()
    assert [r.close_pct_change for r in rows][1:] == pytest.approx([0.1, 0.090909, -0.083333, 0.0, 0.181818], abs=1e-6)
    assert rows[0].close_pct_change is None
    assert [r.sma_5 for r in rows][4:] == pytest.approx([11.0, 11.6])
    assert [r.ema_5 for r in rows][:4] == [None] * 4
    assert [r.ema_5 for r in rows][4:] == pytest.approx([10.950617, 11.633745], abs=1e-6)
    assert [r.rsi_14 for r in rows] == [None, None, None, pytest.approx(64.168190, abs=1e-6),
                                        pytest.approx(64.168190, abs=1e-6), pytest.approx(80.431842, abs=1e-6)]
    assert [r.target for r in rows] == [1, 1, 0, 0, 1, 0]
    cum = feat.cumulative_return(out).orderBy("datetime").collect()
    assert [r.cumulative_return for r in cum] == pytest.approx([0.0, 0.1, 0.2, 0.1, 0.1, 0.3])


def _brute_force(closes):
    out, e5, e10, g, l_ = [], None, None, 0.0, 0.0
    for i, c in enumerate(closes):
        d = 0.0 if i == 0 else c - closes[i - 1]
        e5 = c if i == 0 else e5 + (2 / 6) * (c - e5)
        e10 = c if i == 0 else e10 + (2 / 11) * (c - e10)
        g = g + (max(d, 0) - g) / 14
        l_ = l_ + (max(-d, 0) - l_) / 14
        rsi = None if l_ == 0 else 100 - 100 / (1 + g / l_)
        sma10 = float(np.mean(closes[i - 9:i + 1])) if i >= 9 else None
        out.append((e5 if i >= 4 else None, e10 if i >= 9 else None, rsi, sma10))
    return out


@pytest.mark.parametrize("chunk,fanin", [(16, 1024), (23, 1024), (1024, 1024), (16, 2), (23, 3)])
def test_chunked_scan_equals_sequential_recursion(spark, chunk, fanin):
    rng = np.random.default_rng(7)
    series = {"A": [float(x) for x in 100 + np.cumsum(rng.normal(size=140))],
              "B": [float(x) for x in 50 + np.cumsum(rng.normal(size=3))],
              "C": [20.0] * 40}
    rows = []
    for s, closes in series.items():
        # irregular gaps: several bars a day, skipped days
        times = [T0 + timedelta(hours=int(h)) for h in np.cumsum(rng.integers(1, 40, size=len(closes)))]
        rows += [(s, t, c, c, c, c, 1.0, 1, c) for t, c in zip(times, closes)]
    df = spark.createDataFrame(rows, BARS)
    got = feat.base_features(df, chunk_rows=chunk, scan_fanin=fanin).orderBy("symbol", "datetime").collect()
    want = [w for s in sorted(series) for w in _brute_force(series[s])]
    assert len(got) == len(want)
    for r, (e5, e10, rsi, sma10) in zip(got, want):
        for a, b in ((r.ema_5, e5), (r.ema_10, e10), (r.rsi_14, rsi), (r.sma_10, sma10)):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("fanin", [2, 1024])
def test_running_product_across_scan_levels(spark, fanin):
    rng = np.random.default_rng(11)
    returns = [float(x) for x in rng.normal(0, 0.01, size=150)]
    returns[7] = None
    returns[40] = -1.0
    times = [T0 + timedelta(minutes=i) for i in range(len(returns))]
    df = spark.createDataFrame([("A", t, r) for t, r in zip(times, returns)],
                               "symbol string, datetime timestamp, close_pct_change double")
    got = [r.cumulative_return for r in feat.cumulative_return(df, chunk_rows=16, scan_fanin=fanin)
           .orderBy("datetime").collect()]
    want = list(np.cumprod([1.0 + (r or 0.0) for r in returns]) - 1.0)
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_peer_carry_across_scan_levels(spark):
    from barflow.operators.peers import peer_features
    rng = np.random.default_rng(5)
    own = [float(x) for x in 100 + np.cumsum(rng.normal(size=120))]
    rows = [("A", T0 + timedelta(minutes=i), c, c, c, c, 1.0, 1, c) for i, c in enumerate(own)]
    # the peer trades on few minutes, with a long silent stretch longer than several chunks
    traded = [i for i in range(120) if i % 7 == 0 and not 30 <= i < 90]
    rows += [("P", T0 + timedelta(minutes=i), 50.0 + i, 50.0 + i, 50.0 + i, 50.0 + i, 1.0, 1, 50.0 + i)
             for i in traded]
    bars = bars_df(spark, rows)
    pairs = spark.createDataFrame([("A", "P")], "symbol string, peer string")
    cols = ["datetime", "peer_close", "peer_return", "corr_12", "spread"]
    small = peer_features(bars, pairs, chunk_rows=16, scan_fanin=2).orderBy("datetime").select(*cols).collect()
    plain = peer_features(bars, pairs).orderBy("datetime").select(*cols).collect()
    assert len(small) == len(plain) == 120
    for a, b in zip(small, plain):
        assert a.datetime == b.datetime
        for x, y in zip(a[1:], b[1:]):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9, abs=1e-12)
    # carried peer close: the return is 0 across the silent stretch, not null
    assert small[60].peer_return == 0.0


@pytest.mark.parametrize("chunk", [16, 1024])
def test_resumed_features_equal_full_series(spark, chunk):
    rng = np.random.default_rng(9)
    closes = [float(x) for x in 100 + np.cumsum(rng.normal(size=90))]
    times = [T0 + timedelta(hours=int(h)) for h in np.cumsum(rng.integers(1, 30, size=len(closes)))]
    rows = [("A", t, c, c, c, c, 1.0, 1, c) for t, c in zip(times, closes)]
    rows += [("N", T0 + timedelta(minutes=i), 5.0 + i % 4, 5.0, 5.0, 5.0 + i % 4, 1.0, 1, 5.0) for i in range(12)]
    bars = bars_df(spark, rows)
    full = feat.base_features(bars, label=False, chunk_rows=chunk, with_state=True)
    cut = times[57]
    # state of the last row before the cut-off, as a stored feature table would hold it
    before = full.where((F.col("symbol") == "A") & (F.col("datetime") < F.lit(cut)))
    anchor = before.orderBy(F.col("datetime").desc()).limit(1)
    plan = (bars.select("symbol").distinct()
            .join(anchor.select("symbol", *feat.STATE_COLUMNS), "symbol", "left")
            .withColumn("_start", F.when(F.col("symbol") == "A", F.lit(cut)).otherwise(F.lit(T0)))
            .withColumn("_first", F.coalesce(F.col("state_seq") + 1, F.lit(0)))
            .withColumn("_from", F.coalesce("state_back", "_start")))
    rows_in = bars.join(plan.select("symbol", "_start", "_first", "_from"), "symbol") \
        .where(F.col("datetime") >= F.col("_from")).drop("_from")
    assert rows_in.where(F.col("datetime") < F.col("_start")).count() == 10
    resumed = feat.base_features(rows_in, label=False, chunk_rows=chunk, start="_start", first_seq="_first",
                                 initial=plan.where(F.col("state_seq").isNotNull()), with_state=True)
    got = {(r.symbol, r.datetime): r for r in resumed.collect()}
    want = {(r.symbol, r.datetime): r for r in full.where(F.col("datetime") >= F.when(
        F.col("symbol") == "A", F.lit(cut)).otherwise(F.lit(T0))).collect()}
    assert set(got) == set(want) and len(got) == 90 - 57 + 12
    for k, w in want.items():
        for c in w.asDict():
            a, b = got[k][c], w[c]
            assert (a is None and b is None) or a == b or a == pytest.approx(b, rel=1e-9, abs=1e-12), (k, c)


def test_bucket_edges_and_plain_mean_vwap(spark):
    t = datetime(2024, 1, 5, 9, 30, tzinfo=UTC)
    rows = [("A", t, 1.0, 2.0, 0.5, 1.5, 1.0, 3, 10.0),
            ("A", t + timedelta(minutes=29), 1.6, 1.7, 1.1, 1.2, 9.0, None, 20.0),
            ("A", t + timedelta(minutes=30), 2.0, 2.0, 2.0, 2.0, 1.0, None, None)]
    out = bar_ops.resample_bars(spark.createDataFrame(rows, BARS)).orderBy("datetime").collect()
    assert len(out) == 2
    assert (out[0].open, out[0].high, out[0].low, out[0].close, out[0].volume) == (1.0, 2.0, 0.5, 1.2, 10.0)
    assert out[0].vwap == 15.0 and out[0].trade_count == 3
    assert out[1].trade_count == 0 and out[1].vwap is None


def test_landed_copies_nan_and_missing_close(spark):
    from barflow.schemas import MINUTE_BARS
    t = T0
    rows = [("A", t, 1.0, 1.0, 1.0, 1.0, 0.0, 0, float("nan")),
            ("A", t, 1.0, 1.0, 1.0, 1.0, 0.0, 0, float("nan")),
            ("A", t + timedelta(minutes=1), 1.0, 1.0, 1.0, None, 5.0, None, None),
            ("A", t + timedelta(minutes=1), 1.0, 1.0, 1.0, None, 5.0, None, None)]
    raw = spark.createDataFrame(rows, MINUTE_BARS)
    good, bad = bar_ops.clean_minute_bars(raw)
    g = good.collect()
    assert len(g) == 1 and g[0].vwap is None
    assert bad.count() == 1
    audit = bar_ops.audit_minute_bars(raw).collect()[0]
    assert (audit.rows, audit.copies, audit.bars, audit.null_close, audit.nan_vwap, audit.zero_volume) == \
        (4, 2, 2, 1, 1, 1)


def test_zero_divisors_give_null(spark):
    rows = bar_rows("A", [10.0] * 13, volumes=[0.0, 5.0] + [1.0] * 11, vwaps=[0.0] + [10.0] * 12)
    snap = feat.snapshot_indicators(bars_df(spark, rows)).orderBy("datetime").collect()
    assert snap[1].volume_change is None
    assert snap[0].vwap_diff is None
    assert all(r.rsi_14 is None for r in snap)


def test_missing_headline_counts_with_length_zero(spark):
    t = datetime(2024, 1, 5, 15, 1, tzinfo=UTC)
    raw = spark.createDataFrame(
        [(1, "A", t, t, "abcd", None), (2, "A", t, t, None, "x"),
         (2, "A", t, t - timedelta(hours=1), "older version", None)],
        "id long, symbol string, created_at timestamp, updated_at timestamp, headline string, summary string")
    cur = news.current_versions(raw, ["id", "symbol", "created_at", "updated_at", "headline", "summary"])
    lex = spark.createDataFrame([("abcd", 2.0)], "token string, valence double")
    b = news.news_buckets(news.score_headlines(cur, lex)).collect()[0]
    assert (b.news_count, b.avg_headline_len, b.avg_summary_len) == (2, 2.0, 0.5)
    assert b.avg_sentiment == pytest.approx((2 / (4 + 15) ** 0.5) / 2)


def test_sentiment_tokens_ignore_case_digits_and_emoji(spark):
    df = spark.createDataFrame([(1, "A", "GOOD good9good 🙂 Bad!")], "id long, symbol string, headline string")
    lex = spark.createDataFrame([("good", 1.0), ("bad", -2.0)], "token string, valence double")
    s = news.score_headlines(df, lex).collect()[0].sentiment
    assert s == pytest.approx(1.0 / (1.0 + 15) ** 0.5)


def test_split_cut_offs_and_buckets(spark):
    t = datetime(2023, 12, 31, tzinfo=UTC)
    df = spark.createDataFrame([(t,), (t + timedelta(minutes=1),), (datetime(2025, 1, 2, tzinfo=UTC),)], "datetime timestamp")
    assert [r.s for r in df.select(time_split("datetime").alias("s")).collect()] == ["train", "val", "test"]
    x = spark.createDataFrame([(-0.2,), (0.19,), (0.2,), (None,)], "x double")
    assert [r.b for r in x.select(sentiment_bucket("x").alias("b")).collect()] == \
        ["negative", "neutral", "positive", "neutral"]


def test_training_statistics(spark):
    df = spark.createDataFrame([("A", v) for v in (1.0, 2.0, 3.0, 10.0, None)], "symbol string, f double")
    st = ds.fit_scaler(df, ["f"]).collect()[0]
    assert (st.n, st.mean) == (4, 4.0) and st.std == pytest.approx(3.535534, abs=1e-6)
    med = ds.fit_medians(df, ["f"]).collect()[0]
    assert med.median == 2.5
    filled = ds.impute(df, ds.fit_medians(df, ["f"]), ["f"]).where(F.col("f") == 2.5).count()
    assert filled == 1


def test_exact_quantiles_match_numpy_with_heavy_duplicates(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=3000)) + [0.0] * 2000 + list(rng.integers(0, 5, size=500).astype(float))
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("h", 1.0)], "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "g", "v", [0.25, 0.5, 0.75, 0.9]).collect()}
    want = np.quantile(np.array(vals), [0.25, 0.5, 0.75, 0.9])
    assert [got["g"].q_0, got["g"].q_1, got["g"].q_2, got["g"].q_3] == pytest.approx(list(want))
    assert got["h"].n == 1 and got["h"].q_1 == 1.0


def test_tied_scores_auc_and_curve(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)],
                               "g string, target int, probability double") \
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    assert metrics.roc_auc(df, ["g"]).collect()[0].auc == pytest.approx(0.875)
    curve = metrics.roc_curve(df, ["g"]).orderBy("point").collect()
    assert [(r.fpr, r.tpr) for r in curve] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    one_class = df.where(F.col("target") == 1)
    assert metrics.roc_auc(one_class, ["g"]).collect()[0].auc is None


def test_bunched_scores_auc_and_curve_match_brute_force(spark):
    rng = np.random.default_rng(3)
    n = 4000
    # scores of a weak model: bunched near 0.5, rounded so some repeat
    p = np.round(0.5 + rng.normal(0, 2e-4, size=n), 6)
    y = (rng.random(n) < 0.5 + (p - 0.5) * 500).astype(int)
    rows = [("g", float(a), int(b)) for a, b in zip(p, y)]
    df = spark.createDataFrame(rows, "g string, probability double, target int")
    pos, neg = p[y == 1], p[y == 0]
    greater = (pos[:, None] > neg[None, :]).sum()
    ties = (pos[:, None] == neg[None, :]).sum()
    want_auc = (greater + 0.5 * ties) / (len(pos) * len(neg))
    got = metrics.roc_auc(df, ["g"]).collect()[0]
    assert (got.positives, got.negatives) == (len(pos), len(neg))
    assert got.auc == pytest.approx(want_auc, rel=1e-12)
    curve = metrics.roc_curve(df, ["g"]).orderBy("point").collect()
    thresholds = sorted(set(p.tolist()), reverse=True)
    assert [r.point for r in curve] == list(range(len(thresholds) + 1))
    for r, t in zip(curve[1:], thresholds):
        assert r.threshold == t
        assert r.tpr == pytest.approx((pos >= t).sum() / len(pos), abs=1e-15)
        assert r.fpr == pytest.approx((neg >= t).sum() / len(neg), abs=1e-15)


def test_majority_tie_and_confusion_cells(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 1)], "g string, target int, prediction int")
    cells = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_matrix(df, ["g"]).collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_entry_and_exit_edges(spark):
    t = datetime(2025, 6, 30, 20, 0, tzinfo=UTC)
    scores = spark.createDataFrame([("A", t, 0.55), ("B", t, 0.56), ("C", t, None)],
                                   "symbol string, bar_start timestamp, probability double")
    assert [(r.symbol, r.qty, r.side) for r in signals.entry_orders(scores).collect()] == [("B", 1, "BUY")]
    as_of = datetime(2025, 6, 30, 21, 0, tzinfo=UTC)
    pos = spark.createDataFrame(
        [(1, "A", 2.7, as_of - timedelta(minutes=30)), (2, "A", 2.7, as_of - timedelta(minutes=31)),
         (3, "A", -2.7, as_of - timedelta(hours=2)), (4, "A", 0.5, as_of - timedelta(hours=2)),
         (4, "A", 0.5, as_of - timedelta(hours=2)), (5, "A", 3.0, None), (6, "A", 3.0, as_of + timedelta(days=1))],
        "account long, symbol string, qty double, opened_at timestamp")
    got = sorted((r.account, r.side, r.qty) for r in signals.exit_orders(pos).collect())
    assert got == [(2, "SELL", 2), (3, "SELL", 2), (4, "SELL", 0)]


def test_histogram_keeps_empty_bins_and_flat_groups(spark):
    df = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("a", 10.0), ("b", 3.0), ("b", 3.0)], "s string, x double")
    h = {(r.s, r.bin): r for r in profile.histogram(df, "s", "x", 5).collect()}
    assert h[("a", 1)]["count"] == 1 and h[("a", 5)]["count"] == 2 and h[("a", 3)]["count"] == 0
    assert h[("b", 1)]["count"] == 2 and ("b", 2) not in h
    assert (h[("b", 1)].lower, h[("b", 1)].upper) == (3.0, 3.0)


def test_linear_fit_standard_error(spark):
    xs = np.array([0.0, 1.0, 2.0, 3.0, 4.0])
    ys = np.array([1.0, 3.1, 4.9, 7.2, 8.8])
    df = spark.createDataFrame([("a", float(x), float(y)) for x, y in zip(xs, ys)], "s string, x double, y double")
    r = profile.linear_fit(df, "s", "x", "y").collect()[0]
    slope, intercept = np.polyfit(xs, ys, 1)
    resid = ys - (slope * xs + intercept)
    se = np.sqrt((resid ** 2).sum() / 3 / ((xs - xs.mean()) ** 2).sum())
    assert (r.slope, r.intercept, r.slope_se) == (pytest.approx(slope), pytest.approx(intercept), pytest.approx(se))


def test_growing_medians_match_numpy(spark):
    import random

    import numpy as np

    from barflow.operators.quantiles import growing_medians

    rng = random.Random(8)
    rows = [(rng.choice("ab"), rng.randrange(5), rng.choice([None, 0.0, rng.random()])) for _ in range(500)] + [("late", 4, 1.0)]
    found = growing_medians(spark.createDataFrame(rows, "g string, quarter int, v double"), ["g"], "v", "quarter", [1, 3, 4])
    for r in found.collect():
        before = [v for g, q, v in rows if g == r["g"] and q < r["quarter"] and v is not None]
        assert r["median"] == (pytest.approx(np.median(before)) if before else None)


@pytest.mark.parametrize("block", [3, 256])
def test_closest_peers_across_blocks_match_numpy(spark, monkeypatch, block):
    import numpy as np

    from barflow.operators import peers

    monkeypatch.setattr(peers, "BLOCK_SYMBOLS", block)
    monkeypatch.setattr(peers, "SLICE_SECONDS", 1800 * 16)
    rng = np.random.default_rng(9)
    common = rng.normal(size=60)
    closes = {f"S{k}": 100 * np.exp(np.cumsum(0.01 * (common * (k % 4) + rng.normal(size=60)))) for k in range(10)} | {"FLAT": np.full(60, 5.0)}
    rows = [(s, 1800 * t, float(c)) for s, series in closes.items() for t, c in enumerate(series)] + [("SHORT", 1800 * t, 1.0 + t % 3) for t in range(12)]
    bars = spark.createDataFrame(rows, "symbol string, t long, close double").withColumn("datetime", F.timestamp_seconds("t"))
    found = {(r["symbol"], r["rank"]): (r["peer"], r["n"], r["corr"]) for r in peers.closest_peers(bars).collect()}
    moves = {s: c[1:] / c[:-1] - 1 for s, c in closes.items() if s != "FLAT"}
    for s in moves:
        best = sorted(((-np.corrcoef(moves[s], moves[p])[0, 1], p) for p in moves if p != s))[:2]
        for rank, (corr, peer) in enumerate(best, 1):
            assert found.pop((s, rank)) == (peer, 59, pytest.approx(-corr))
    assert not found

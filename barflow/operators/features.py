"""Technical indicators and the next-bar direction label over bar series.

All frames count rows, not time: a series crosses nights, weekends and gaps.
Indicators run on the skew-safe ``Sequence`` engine, so one busy symbol is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.scalar import ratio_change, safe_div
from barflow.operators.series import CHUNK, HALO, SCAN_FANIN, SEQ, Sequence, ema_alpha, rsi_alpha
from barflow.schemas import BAR_COLUMNS

EMA_SPANS = (5, 10)
SMA_WINDOWS = (5, 10)
RSI_PERIOD = 14
BASE_OUT = ["close_pct_change", "sma_5", "sma_10", "ema_5", "ema_10", "rsi_14"]


def _rsi(gain: str, loss: str) -> F.Column:
    """``100 - 100 / (1 + G / L)``; null when the smoothed loss is 0."""
    return F.lit(100.0) - F.try_divide(F.lit(100.0), F.lit(1.0) + F.try_divide(F.col(gain), F.col(loss)))


def _gain_loss(seq: Sequence, x: str = "close"):
    d = F.coalesce(F.col(x) - seq.lag(x), F.lit(0.0))
    return {"_gain": F.greatest(d, F.lit(0.0)), "_loss": F.greatest(-d, F.lit(0.0))}


def indicator_specs():
    specs = {f"ema_{n}": ("close", ema_alpha(n)) for n in EMA_SPANS}
    specs.update({"_g": ("_gain", rsi_alpha(RSI_PERIOD)), "_l": ("_loss", rsi_alpha(RSI_PERIOD))})
    return specs


STATE_COLUMNS = ["state_seq", "state_ema_5", "state_ema_10", "state_gain", "state_loss", "state_back"]


def base_features(bars: DataFrame, mask_ema: bool = True, label: bool = True, keep_last: bool = True,
                  chunk_rows: int = 1024, keep_seq: bool = False, scan_fanin: int = SCAN_FANIN,
                  start: str | None = None, first_seq: str | None = None, initial: DataFrame | None = None,
                  with_state: bool = False) -> DataFrame:
    """Bars plus ``close_pct_change, sma_5, sma_10, ema_5, ema_10, rsi_14`` and the label.

    ``ema_n`` follows ``y_0 = close_0``, ``y_t = y_(t-1) + a (close_t - y_(t-1))``
    with ``a = 2 / (n + 1)``; with ``mask_ema`` its first ``n - 1`` values are
    shown as null.  ``rsi_14`` smooths gains and losses of ``d = close - previous``
    (0 on the first row) with ``a = 1/14`` from the first row.  ``close_next`` is
    the next close and ``target`` is 1 if it is strictly higher, else 0; the
    last bar keeps ``target`` 0 unless ``keep_last`` is off, which drops it.

    Resuming a series that was computed before: the ``start`` column of the
    bars holds the first bar to compute and ``first_seq`` its row number in the
    whole series; earlier bars (the 9 before it are enough) only feed the
    trailing frames and are not returned.  ``initial`` holds, per symbol,
    the ``state_*`` columns of the last row before ``start`` (none for a new
    series).  ``with_state`` adds those ``state_*`` columns to every row:
    the row number, the unmasked EMAs, the smoothed gain and loss and the
    time of the first bar of the row's 10-bar frame.
    """
    specs = indicator_specs()
    helpers = [c for c in (start, first_seq) if c]
    extra = [c for c in bars.columns if c not in BAR_COLUMNS and c not in helpers]
    seq = Sequence(bars, "symbol", "datetime", lookback=max(SMA_WINDOWS) - 1,
                   lookahead=1 if label else 0, chunk_rows=chunk_rows,
                   alphas=[a for _, a in specs.values()], scan_fanin=scan_fanin, start=start)
    f = seq.frame.withColumns({
        "close_pct_change": ratio_change(F.col("close"), seq.lag("close")),
        **{f"sma_{n}": seq.full_mean("close", n) for n in SMA_WINDOWS},
        **_gain_loss(seq),
        **({"close_next": seq.lead("close")} if label else {}),
        **({"state_back": F.min("datetime").over(seq.trailing(max(SMA_WINDOWS)))} if with_state else {}),
    })
    resumed = None
    if initial is not None:
        resumed = initial.select("symbol", *[F.col(f"state_{k}").alias(k) for k in ("ema_5", "ema_10")],
                                 F.col("state_gain").alias("_g"), F.col("state_loss").alias("_l"))
    f = seq.smooth(f, specs, resumed)
    row = F.col(SEQ) + (F.col(first_seq) if first_seq else F.lit(0))
    cols = {"rsi_14": _rsi("_g", "_l")}
    if with_state:
        cols.update({"state_seq": row, "state_ema_5": F.col("ema_5"), "state_ema_10": F.col("ema_10"),
                     "state_gain": F.col("_g"), "state_loss": F.col("_l")})
    if mask_ema:
        cols.update({f"ema_{n}": F.when(row >= n - 1, F.col(f"ema_{n}")) for n in EMA_SPANS})
    if label:
        cols["target"] = F.coalesce((F.col("close_next") > F.col("close")).cast("int"), F.lit(0))
    f = f.withColumns(cols)
    f = seq.finish(f.where(F.col(SEQ) >= 0) if start else f, keep_seq=keep_seq)
    if label and not keep_last:
        f = f.where(F.col("close_next").isNotNull())
    out = [*BAR_COLUMNS, *extra, "close_pct_change", "sma_5", "sma_10", "ema_5", "ema_10", "rsi_14"]
    if label:
        out += ["close_next", "target"]
    return f.select(*out, *([SEQ] if keep_seq else []), *(STATE_COLUMNS if with_state else []))


PREPARED_EXTRA = ["return", "ema_diff", "ema_diff_change", "rsi_change", "vol_6", "vol_12", "vol_ratio",
                  "return_acc", "vwap_diff", "volume_change", "news_sentiment_change", "news_active"]


def dynamics(base: DataFrame, chunk_rows: int = 1024) -> DataFrame:
    """Changes, volatility and ratios over base features that still carry ``_seq``.

    ``return`` is ``close_pct_change``; ``*_change`` and ``return_acc`` are
    differences from the previous row; ``vol_6`` and ``vol_12`` are sample
    standard deviations of the last 6 and 12 returns (null until full);
    ratios with a zero or missing divisor are null.
    """
    seq = Sequence(base, "symbol", "datetime", lookback=12, chunk_rows=chunk_rows, indexed=True)
    f = seq.frame.withColumns({"return": F.col("close_pct_change"),
                               "ema_diff": F.col("ema_5") - F.col("ema_10")})
    f = f.withColumns({
        "ema_diff_change": F.col("ema_diff") - seq.lag("ema_diff"),
        "rsi_change": F.col("rsi_14") - seq.lag("rsi_14"),
        "vol_6": seq.full_stddev("return", 6),
        "vol_12": seq.full_stddev("return", 12),
        "return_acc": F.col("return") - seq.lag("return"),
        "vwap_diff": safe_div(F.col("close") - F.col("vwap"), F.col("vwap")),
        "volume_change": ratio_change(F.col("volume"), seq.lag("volume")),
        "news_sentiment_change": F.col("avg_sentiment") - seq.lag("avg_sentiment"),
        "news_active": (F.col("news_count") > 0).cast("int"),
    })
    f = f.withColumn("vol_ratio", safe_div("vol_6", "vol_12"))
    return seq.finish(f)


def _snapshot_parts(bars: DataFrame) -> DataFrame:
    """Bars with ``_seq``, the changes that a snapshot shows, and smoothers that start at the oldest bar."""
    specs = indicator_specs()
    seq = Sequence(bars, "symbol", "datetime", lookback=1, alphas=[a for _, a in specs.values()])
    f = seq.frame.withColumns({
        "return": ratio_change(F.col("close"), seq.lag("close")),
        "volume_change": ratio_change(F.col("volume"), seq.lag("volume")),
        "vwap_diff": safe_div(F.col("close") - F.col("vwap"), F.col("vwap")),
        **_gain_loss(seq),
    })
    return seq.finish(seq.smooth(f, specs), keep_seq=True)


def snapshot_indicators(bars: DataFrame) -> DataFrame:
    """Indicators of a short recent history, smoothers restarting at its oldest bar.

    Adds ``return, ema_5, ema_10, rsi_14, volume_change, vwap_diff`` (EMAs shown
    from the first row) to every bar of the input.
    """
    return _snapshot_parts(bars).withColumn("rsi_14", _rsi("_g", "_l")).drop("_gain", "_loss", "_g", "_l", SEQ)


def replayed_snapshots(bars: DataFrame, history: int) -> DataFrame:
    """The snapshot that was live at each bar: the newest complete row of the ``history`` bars up to it.

    Bars without one are left out.  ``datetime`` is that of the bar, not of the row.  The history is not smoothed again for each bar:
    a smoother that restarts at bar s differs from one over the whole series only by what it held at s, which has since decayed.
    """
    held = ["close", "ema_5", "ema_10", "_g", "_l"]
    shown = ["return", "volume_change", "vwap_diff"]
    seq = Sequence(_snapshot_parts(bars), "symbol", "datetime", lookback=history - 1, indexed=True)
    recent = seq.trailing(history)
    f = seq.frame.withColumn("_fell", F.max(F.when(F.col("_loss") > 0, F.col(SEQ))).over(recent))
    complete = F.when(F.forall(F.array(*shown), lambda v: v.isNotNull()), F.struct(SEQ, "_fell", *shown, *held))
    f = seq.finish(f.withColumns({"_from": F.first(F.struct(SEQ, *held)).over(recent), "_row": F.last(complete, ignorenulls=True).over(recent)}))
    # without a fall after the oldest bar, the relative strength of every row is null
    f = f.where(F.col("_row._fell") > F.col(f"_from.{SEQ}"))
    passed = F.col(f"_row.{SEQ}") - F.col(f"_from.{SEQ}")

    def restarted(name: str, first: F.Column) -> F.Column:
        decay = F.pow(F.lit(1.0 - indicator_specs()[name][1]), passed)
        return F.col(f"_row.{name}") + decay * (first - F.col(f"_from.{name}"))

    f = f.select("symbol", "datetime", *[F.col(f"_row.{c}").alias(c) for c in shown],
                 *[restarted(c, F.col("_from.close")).alias(c) for c in ("ema_5", "ema_10")],
                 *[F.greatest(restarted(c, F.lit(0.0)), F.lit(0.0)).alias(c) for c in ("_g", "_l")])
    return f.withColumn("rsi_14", _rsi("_g", "_l")).drop("_g", "_l")


def cumulative_return(features: DataFrame, r: str = "close_pct_change", chunk_rows: int = 1024,
                      scan_fanin: int = SCAN_FANIN) -> DataFrame:
    """Running product of ``1 + r`` minus 1 per symbol; a missing ``r`` counts as 0.

    The running product is taken inside each chunk and multiplied by the
    product of all earlier chunks, read from a per-chunk summary table.  A
    product, not a sum of logarithms, keeps ``r = -1`` (all later values -1).
    """
    seq = Sequence(features.select("symbol", "datetime", r), "symbol", "datetime", chunk_rows=chunk_rows,
                   scan_fanin=scan_fanin)
    g = F.when(~F.col(HALO), F.coalesce(F.col(r), F.lit(0.0)) + F.lit(1.0)).otherwise(F.lit(1.0))
    f = seq.frame.withColumn("_g", g).withColumn("_run", F.product("_g").over(seq.running()))
    totals = f.where(~F.col(HALO)).groupBy("symbol", F.col(CHUNK).alias("_i")).agg(F.product("_g").alias("tot"))
    earlier = seq.scan(totals, ["tot"], lambda first, then: {"tot": first["tot"] * then["tot"]}, {"tot": F.lit(1.0)})
    prefix = earlier.select("symbol", F.col("_i").alias(CHUNK), F.col("p_tot").alias("_pre"))
    f = f.join(prefix, ["symbol", CHUNK], "left")
    value = F.col("_run") * F.col("_pre") - F.lit(1.0)
    return seq.finish(f.withColumn("cumulative_return", value)).select("symbol", "datetime", "cumulative_return")


def direction_labels(bars: DataFrame) -> DataFrame:
    """``target`` per bar: 1 when the next bar of the symbol closes strictly higher, else 0."""
    seq = Sequence(bars.select("symbol", "datetime", "close"), "symbol", "datetime", lookahead=1)
    f = seq.frame.withColumn("target", F.coalesce((seq.lead("close") > F.col("close")).cast("int"), F.lit(0)))
    return seq.finish(f).select("symbol", "datetime", "target")


def outcomes_ahead(bars: DataFrame, horizons) -> DataFrame:
    """``outcomes`` of every bar: for each horizon with so many later bars, whether the close there is above the bar's own.

    An entry holds ``horizon`` and ``outcome`` (1 if strictly higher, else 0).  All horizons are read in one pass.
    """
    seq = Sequence(bars.select("symbol", "datetime", "close"), "symbol", "datetime", lookahead=max(horizons))
    entries = []
    for h in horizons:
        later = seq.lead("close", h)
        entries.append(F.when(later.isNotNull(), F.struct(F.lit(h).alias("horizon"), (later > F.col("close")).cast("int").alias("outcome"))))
    return seq.finish(seq.frame.withColumn("outcomes", F.array_compact(F.array(*entries)))).select("symbol", "datetime", "outcomes")

"""Cross-symbol features: a peer's close aligned to a symbol's bars."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import ratio_change, safe_corr_parts, safe_div
from barflow.operators.joins import sized_broadcast
from barflow.operators.series import SCAN_FANIN, Sequence

CORR_ROWS = 12
BLOCK_SYMBOLS = 256
SLICE_SECONDS = 64 * 86_400


def align_peers(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per pair and bar of the pair's symbol, with the peer's close at exactly that time.

    A missing peer bar gives a null ``peer_close``; times where only the peer
    traded do not appear.  The pair list is a small reference table.
    """
    pairs = sized_broadcast(pairs.select("symbol", "peer").distinct())
    own = bars.select("symbol", "datetime", "close").join(pairs, "symbol")
    peer = bars.select(F.col("symbol").alias("peer"), "datetime", F.col("close").alias("peer_close"))
    return own.join(peer, ["peer", "datetime"], "left")


def peer_features(bars: DataFrame, pairs: DataFrame, corr_rows: int = CORR_ROWS, chunk_rows: int = 1024,
                  scan_fanin: int = SCAN_FANIN, fill: bool = True) -> DataFrame:
    """Rolling return correlation and price spread per ``(symbol, peer)`` and symbol bar.

    ``peer_return`` is the return of the peer close carried forward over gaps
    (0 across a gap, null before the first peer close); without ``fill`` it
    is null at a gap and right behind it.  ``corr_12`` needs all
    ``corr_rows`` pairs non-null and gives null when either side is constant.
    ``spread`` uses the uncarried peer close.
    """
    aligned = align_peers(bars, pairs)
    seq = Sequence(aligned, ["symbol", "peer"], "datetime", lookback=corr_rows, chunk_rows=chunk_rows,
                   scan_fanin=scan_fanin)
    f = seq.forward_fill(seq.frame, "peer_close", "_c", "_c_prev")
    f = f.withColumns({
        "return": ratio_change(F.col("close"), seq.lag("close")),
        "peer_return": ratio_change(*((F.col("_c"), F.col("_c_prev")) if fill else (F.col("peer_close"), seq.lag("peer_close")))),
    })
    w = seq.trailing(corr_rows)
    r, p = F.col("return"), F.col("peer_return")
    corr = F.when(F.regr_count(p, r).over(w) == corr_rows,
                  safe_corr_parts(F.regr_sxy(p, r).over(w), F.regr_sxx(p, r).over(w), F.regr_syy(p, r).over(w)))
    f = f.withColumns({
        "corr_12": corr,
        "spread": safe_div(F.col("close") - F.col("peer_close"), F.col("peer_close")),
    })
    return seq.finish(f).select("symbol", "peer", "datetime", "peer_close", "peer_return", "corr_12", "spread")


def pivot_peers(features: DataFrame, peers) -> DataFrame:
    """One row per ``(symbol, datetime)`` with ``corr_<peer>`` and ``spread_<peer>`` per listed peer."""
    peers = list(peers)
    wide = (features.groupBy("symbol", "datetime").pivot("peer", peers)
            .agg(F.first("corr_12").alias("corr"), F.first("spread").alias("spread")))
    out = []
    for p in peers:
        out += [F.col(f"{p}_corr").alias(f"corr_{p.lower()}"), F.col(f"{p}_spread").alias(f"spread_{p.lower()}")]
    return wide.select("symbol", "datetime", *out)


def _pair_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Sums over the common times of each pair of symbols in one time slice, as products of two matrices."""
    symbol, names = pd.factorize(rows["symbol"], sort=True)
    moment, moments = pd.factorize(rows["moment"])
    known, returns = np.zeros((2, len(names), len(moments)))
    known[symbol, moment], returns[symbol, moment] = 1, rows["return"]
    block = np.zeros(len(names), int)
    block[symbol] = rows["block"]
    n, total, squares, products = known @ known.T, returns @ known.T, returns ** 2 @ known.T, returns @ returns.T
    inside = rows["low"].iat[0] == rows["high"].iat[0]  # else pairs within a block belong to another task
    a, b = np.nonzero(np.triu(n, 1) * (inside | (block[:, None] != block)))
    return pd.DataFrame({"a": names[a], "b": names[b], "n": n[a, b].astype(int), "sum_a": total[a, b], "sum_b": total[b, a],
                         "squares_a": squares[a, b], "squares_b": squares[b, a], "products": products[a, b]})


def closest_peers(bars: DataFrame, peers: int = 2, overlap: int = CORR_ROWS) -> DataFrame:
    """``symbol, rank, peer, n, corr``: the ``peers`` symbols whose returns correlate most with each symbol's.

    Returns are changes of the close from one bar of a symbol to its next.  A pair is compared over the ``n`` times at which both
    have one; it needs ``overlap`` of them and no constant side.  Equal correlations go by the peer's name.

    All pairs of symbols are compared.  Symbols lie in blocks and times in slices; for two blocks and a slice one task multiplies their
    matrices of returns, so a pair costs a row per slice and not per bar.
    """
    seq = Sequence(bars.select("symbol", "datetime", "close"), "symbol", "datetime", lookback=1)
    returns = seq.finish(seq.frame.withColumn("return", ratio_change(F.col("close"), seq.lag("close")))).where(F.col("return").isNotNull())
    blocks = -(-max(1, bars.select("symbol").distinct().count()) // BLOCK_SYMBOLS)
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = (returns.select("symbol", "return", F.unix_micros("datetime").alias("moment"), F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"))
             .withColumn("other", other).withColumn("slice", F.floor(F.col("moment") / (SLICE_SECONDS * 1_000_000)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    sums = ["n", "sum_a", "sum_b", "squares_a", "squares_b", "products"]
    pairs = (dealt.groupBy("slice", "low", "high").applyInPandas(_pair_sums, "a string, b string, n long, " + ", ".join(f"{c} double" for c in sums[1:]))
             .groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in sums]).where(F.col("n") >= overlap))
    spread = {s: F.col("n") * F.col(f"squares_{s}") - F.col(f"sum_{s}") ** 2 for s in "ab"}
    varies = [spread[s] > 1e-12 * F.col("n") * F.col(f"squares_{s}") for s in "ab"]  # less is rounding of a constant side
    corr = (F.col("n") * F.col("products") - F.col("sum_a") * F.col("sum_b")) / F.sqrt(spread["a"]) / F.sqrt(spread["b"])
    found = pairs.where(varies[0] & varies[1]).select("a", "b", "n", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr)).alias("corr"))
    sides = found.select(F.inline(F.array(F.struct(F.col("a").alias("symbol"), F.col("b").alias("peer"), "n", "corr"),
                                          F.struct(F.col("b").alias("symbol"), F.col("a").alias("peer"), "n", "corr"))))
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("corr"), "peer"))
    return sides.withColumn("rank", rank).where(F.col("rank") <= peers).select("symbol", "rank", "peer", "n", "corr")

"""Row-ordered series operations that stay parallel on very long, skewed series.

Bar features count rows, not time: ``lag``, trailing means over ``n`` rows and
exponential smoothers all follow the row order of each series.  A plain
``Window.partitionBy("symbol")`` puts a whole symbol in one task, and a busy
symbol may hold a large share of all rows.  ``Sequence`` instead

1. numbers the rows of each series: rows are ranked inside day blocks
   (one shuffle on ``(key, day)``) and a small per-block count table gives
   each block's offset;
2. cuts each series into chunks of ``chunk_rows`` consecutive rows and copies
   the last ``lookback`` rows of each chunk into the next one (and the first
   row into the previous one when ``lookahead`` is set), so every trailing
   frame, ``lag`` and ``lead`` is exact inside a chunk partition;
3. runs exponential smoothers as a blocked scan: inside a chunk,
   ``y_p = A_p * carry + A_p * sum_{i<=p} a * x_i / A_i`` with
   ``A_p = (1 - a) ** (p + 1)``; the carry of every chunk comes from folding
   the per-chunk summaries ``((1 - a) ** n, B)`` of its series in order.

Carries across chunks (smoother state, the last known value, a running
product) are prefix scans over the per-chunk summary table.  The scan folds
groups of at most ``scan_fanin`` consecutive chunks, then folds the group
totals the same way, level by level, so no task ever holds more than
``scan_fanin`` entries of a series however long the series is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import day_number
from barflow.session import materialize

SEQ, CHUNK, POS, HALO = "_seq", "_chunk", "_pos", "_halo"
_HELPERS = [SEQ, CHUNK, POS, HALO, "_blk"]
# most chunk summaries one task folds in a carry scan
SCAN_FANIN = 1024


def _max_chunk_rows(alphas) -> int:
    """Largest chunk for which ``(1 - a) ** -p`` stays far from overflow."""
    worst = max((-math.log(1.0 - a) for a in alphas if 0 < a < 1), default=0.0)
    return 1 << 20 if worst == 0 else max(16, int(600 / worst))


class Sequence:
    """A table split into ordered series by ``keys`` and ordered by ``order``.

    ``frame`` holds the input rows plus halo copies, with ``_seq`` (0-based row
    position within the series), ``_chunk``, ``_pos`` (position within the chunk)
    and ``_halo``.  Compute window expressions over ``window`` on ``frame``, then
    call ``finish`` to drop the halo copies and helper columns.
    """

    def __init__(self, df: DataFrame, keys, order: str, lookback: int = 0, lookahead: int = 0,
                 chunk_rows: int = 1024, alphas=(), indexed: bool = False, scan_fanin: int = SCAN_FANIN,
                 start: str | None = None):
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.order = order
        self.lookback = lookback
        self.alphas = tuple(alphas)
        self.chunk_rows = min(chunk_rows, _max_chunk_rows(self.alphas))
        if lookback >= self.chunk_rows:
            raise ValueError(f"lookback {lookback} must be below the chunk size {self.chunk_rows}")
        if scan_fanin < 2:
            raise ValueError("scan_fanin must be at least 2")
        self.scan_fanin = scan_fanin
        self.indexed = indexed
        if start is not None and indexed:
            raise ValueError("start needs the rows to be numbered here")
        self.start = start
        # the input feeds both the block ranking and the block counts: compute it once
        self._input = materialize(df)
        self._longest = None
        base = self._input if indexed else self._indexed(self._input)
        self.frame = self._chunked(base, lookback, lookahead)

    # -- row numbering -------------------------------------------------
    def _indexed(self, df: DataFrame) -> DataFrame:
        """Number rows from 0 per series; with ``start``, rows before it get -1, -2, ... (warm-up rows)."""
        keys, order = self.keys, self.order
        blocked = df.withColumn("_blk", day_number(order))
        warm = (F.col(order) < F.col(self.start)) if self.start else F.lit(False)
        in_block = blocked.withColumn(
            "_rn", F.row_number().over(Window.partitionBy(*keys, "_blk").orderBy(order)) - 1)
        offsets = (blocked.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("count"),
                                                      F.count_if(F.coalesce(warm, F.lit(False))).alias("_w"))
                   .withColumn("_off", F.coalesce(
                       F.sum("count").over(Window.partitionBy(*keys).orderBy("_blk")
                                           .rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)) - F.sum("_w").over(Window.partitionBy(*keys)))
                   .drop("count", "_w"))
        return (in_block.join(offsets, [*keys, "_blk"])
                .withColumn(SEQ, (F.col("_off") + F.col("_rn")).cast("long"))
                .drop("_off", "_rn", "_blk"))

    def _chunked(self, df: DataFrame, lookback: int, lookahead: int) -> DataFrame:
        c = self.chunk_rows
        chunk = F.floor(F.col(SEQ) / c).cast("long")
        pos = F.pmod(F.col(SEQ), F.lit(c))
        targets = [F.struct(chunk.alias("c"), F.lit(False).alias("h"))]
        if lookback > 0:
            targets.append(F.when(pos >= c - lookback,
                                  F.struct((chunk + 1).alias("c"), F.lit(True).alias("h"))))
        if lookahead > 0:
            targets.append(F.when((pos < lookahead) & (chunk > 0),
                                  F.struct((chunk - 1).alias("c"), F.lit(True).alias("h"))))
        arr = F.filter(F.array(*targets), lambda t: t.isNotNull())
        return (df.withColumn("_t", F.explode(arr))
                .withColumn(CHUNK, F.col("_t.c"))
                .withColumn(HALO, F.col("_t.h"))
                .withColumn(POS, F.col(SEQ) - F.col(CHUNK) * c)
                .drop("_t"))

    # -- windows ---------------------------------------------------------
    @property
    def window(self):
        return Window.partitionBy(*self.keys, CHUNK).orderBy(SEQ)

    def trailing(self, n: int):
        """The frame of the last ``n`` rows, current row included."""
        return self.window.rowsBetween(1 - n, 0)

    def running(self):
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    def lag(self, c, n: int = 1) -> Column:
        return F.lag(c, n).over(self.window)

    def lead(self, c, n: int = 1) -> Column:
        return F.lead(c, n).over(self.window)

    def full_mean(self, c, n: int) -> Column:
        """Mean of the last ``n`` values, null until ``n`` non-null values exist."""
        w = self.trailing(n)
        return F.when(F.count(c).over(w) == n, F.avg(c).over(w))

    def full_stddev(self, c, n: int) -> Column:
        w = self.trailing(n)
        return F.when(F.count(c).over(w) == n, F.stddev_samp(c).over(w))

    # -- exponential smoothing -------------------------------------------
    def smooth(self, df: DataFrame, specs: dict, initial: DataFrame | None = None) -> DataFrame:
        """Add exponentially smoothed columns.

        ``specs`` maps an output name to ``(input column, a)``; the output is
        ``y_0 = x_0``, ``y_t = (1 - a) * y_(t-1) + a * x_t`` over the whole series.
        ``df`` must be ``frame`` (or a projection of it) with the inputs present.
        ``initial`` (series keys and one column per output name) resumes a
        series: a non-null value is ``y_(-1)``, so row 0 is smoothed onto it.
        Warm-up rows (numbered below 0) are never smoothed.
        """
        for name, (_, a) in specs.items():
            if a not in self.alphas:
                raise ValueError(f"smoothing factor of {name} was not declared for the chunk size")
        keys = self.keys
        pos1 = (F.col(POS) + 1).cast("double")
        terms = {}
        for name, (x, a) in specs.items():
            decay = F.pow(F.lit(1.0 - a), pos1)
            terms[f"_a_{name}"] = decay
            terms[f"_t_{name}"] = F.when(~F.col(HALO), F.lit(a) * F.col(x) / decay)
        df = df.withColumns(terms)
        df = df.withColumns({f"_s_{name}": F.sum(f"_t_{name}").over(self.running()) for name in specs})
        # the windowed rows feed both the chunk summary and the final values: compute them once
        df = materialize(df)

        own = df.where(~F.col(HALO) & (F.col(CHUNK) >= 0))
        summary = own.groupBy(*keys, CHUNK).agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(f"_t_{name}").alias(f"s_{name}") for name in specs],
            *[F.max(F.when(F.col(SEQ) == 0, F.col(x))).alias(f"x0_{name}") for name, (x, _) in specs.items()],
        )
        carries = self._carries(summary, specs, initial)
        joined = df.join(carries, [*keys, CHUNK], "left")
        out = {
            name: F.when(~F.col(HALO), F.col(f"_a_{name}") * (F.col(f"_c_{name}") + F.col(f"_s_{name}")))
            for name in specs
        }
        drop = [f"_{p}_{name}" for name in specs for p in ("a", "t", "s", "c")]
        return joined.withColumns(out).drop(*drop)

    def _carries(self, summary: DataFrame, specs: dict, initial: DataFrame | None = None) -> DataFrame:
        """Smoother value before the first row of every chunk.

        Each chunk maps the value before it to the value at its end by
        ``y -> d * y + e`` with ``d = (1 - a) ** n`` and ``e = d * B``.  An extra
        first item, the constant map to ``x_0``, starts every series, so the
        exclusive prefix of chunk ``c`` (item ``c + 1``) maps anything to the
        carry.  Composing maps multiplies factors of at most 1: nothing overflows.
        """
        keys, names = self.keys, list(specs)
        decay = {k: F.pow(F.lit(1.0 - specs[k][1]), F.col("n").cast("double")) for k in names}
        steps = summary.select(*keys, (F.col(CHUNK) + 1).alias("_i"),
                               *[decay[k].alias(f"d_{k}") for k in names],
                               *[(decay[k] * F.col(f"s_{k}")).alias(f"e_{k}") for k in names])
        firsts = summary.where(F.col(CHUNK) == 0)
        if initial is not None:
            firsts = firsts.join(initial.select(*keys, *[F.col(k).alias(f"y_{k}") for k in names]), keys, "left")
            firsts = firsts.withColumns({f"x0_{k}": F.coalesce(f"y_{k}", f"x0_{k}") for k in names})
        starts = firsts.select(
            *keys, F.lit(0).cast("long").alias("_i"),
            *[F.lit(0.0).alias(f"d_{k}") for k in names], *[F.col(f"x0_{k}").alias(f"e_{k}") for k in names])
        fields = [f"{p}_{k}" for k in names for p in ("d", "e")]

        def compose(first, then):
            out = {}
            for k in names:
                out[f"d_{k}"] = then[f"d_{k}"] * first[f"d_{k}"]
                out[f"e_{k}"] = then[f"d_{k}"] * first[f"e_{k}"] + then[f"e_{k}"]
            return out

        identity = {**{f"d_{k}": F.lit(1.0) for k in names}, **{f"e_{k}": F.lit(0.0) for k in names}}
        prefix = self.scan(steps.unionByName(starts), fields, compose, identity, extra_items=1)
        return prefix.where(F.col("_i") >= 1).select(
            *keys, (F.col("_i") - 1).alias(CHUNK), *[F.col(f"p_e_{k}").alias(f"_c_{k}") for k in names])

    # -- prefix scans over chunk summaries ---------------------------------
    def _levels(self, extra_items: int = 0) -> int:
        """Scan levels needed so every fold holds at most ``scan_fanin`` items of a series."""
        if self._longest is None:
            if self.indexed:
                longest = self._input.agg(F.max(SEQ)).first()[0]
                longest = 0 if longest is None else longest + 1
            else:
                longest = self._input.groupBy(*self.keys).count().agg(F.max("count")).first()[0] or 0
            self._longest = int(longest)
        items = -(-self._longest // self.chunk_rows) + extra_items
        levels = 1
        while items > self.scan_fanin:
            items = -(-items // self.scan_fanin)
            levels += 1
        return levels

    def scan(self, items: DataFrame, fields, combine, identity: dict, extra_items: int = 0,
             keep=()) -> DataFrame:
        """Exclusive prefix of ``combine`` over each series' items in ``_i`` order.

        ``items`` has the series keys, a 0-based item index ``_i`` and the
        ``fields``; ``combine(first, then)`` maps two dicts of field columns to
        the dict of their composition and must be associative, with
        ``identity`` its neutral element.  Returns the keys, ``_i``, the
        ``keep`` columns and ``p_<field>``, the composition of all earlier
        items of the series (``identity`` for the first).
        """
        return self._scan_level(items, list(fields), combine, identity, self._levels(extra_items), list(keep))

    def _scan_level(self, items, fields, combine, identity, levels, keep):
        keys, fan = self.keys, self.scan_fanin
        types = dict(items.select(*fields, *keep).dtypes)
        group = F.floor(F.col("_i") / F.lit(fan)).cast("long")
        listed = F.array_sort(F.collect_list(F.struct(F.col("_i"), *[F.col(c) for c in fields + keep])))
        grouped = items.groupBy(*keys, group.alias("_g")).agg(listed.alias("_items"))
        sentinel = F.struct(F.lit(-1).cast("long").alias("_i"),
                            *[F.lit(None).cast(types[c]).alias(c) for c in fields + keep])
        init = F.struct(*[identity[c].cast(types[c]).alias(c) for c in fields], F.array(sentinel).alias("_out"))

        def step(acc, e):
            mark = F.struct(e["_i"].alias("_i"), *[acc[c].alias(c) for c in fields], *[e[c].alias(c) for c in keep])
            nxt = combine({c: acc[c] for c in fields}, {c: e[c] for c in fields})
            return F.struct(*[nxt[c].cast(types[c]).alias(c) for c in fields],
                            F.concat(acc["_out"], F.array(mark)).alias("_out"))

        folded = grouped.select(*keys, "_g", F.aggregate("_items", init, step).alias("_r"))
        marks = F.slice("_r._out", 2, F.size("_r._out") - 1)  # all but the leading sentinel
        inner = folded.select(*keys, "_g", F.inline(marks))
        if levels == 1:
            return inner.select(*keys, "_i", *keep, *[F.col(c).alias(f"p_{c}") for c in fields])
        totals = folded.select(*keys, F.col("_g").alias("_i"), *[F.col(f"_r.{c}").alias(c) for c in fields])
        outer = self._scan_level(totals, fields, combine, identity, levels - 1, [])
        joined = inner.join(outer.withColumnRenamed("_i", "_g"), [*keys, "_g"])
        both = combine({c: F.col(f"p_{c}") for c in fields}, {c: F.col(c) for c in fields})
        return joined.select(*keys, "_i", *keep, *[both[c].cast(types[c]).alias(f"p_{c}") for c in fields])

    # -- carrying the last known value ------------------------------------
    def forward_fill(self, df: DataFrame, c: str, upto: str, before: str) -> DataFrame:
        """Add the last non-null ``c`` at or before each row (``upto``) and strictly before it (``before``).

        Correct on halo rows too: each partition's carry is the last non-null
        value before the partition's first row, taken from a per-chunk summary.
        """
        keys, body = self.keys, self.chunk_rows - self.lookback
        known = F.col(c).isNotNull()
        summary = (df.where(~F.col(HALO)).groupBy(*keys, CHUNK).agg(
            F.max_by(F.col(c), F.when(known, F.col(SEQ))).alias("_all"),
            F.max_by(F.col(c), F.when(known & (F.col(POS) < body), F.col(SEQ))).alias("_body")))
        # the chunk's own carry: its last known value outside the rows copied forward
        items = summary.select(*keys, F.col(CHUNK).alias("_i"), F.col("_all").alias("last"),
                               F.col("_body" if self.lookback > 0 else "_all").alias("_own"))
        earlier = self.scan(items, ["last"], lambda first, then: {"last": F.coalesce(then["last"], first["last"])},
                            {"last": F.lit(None)}, keep=["_own"])
        carry = earlier.select(*keys, (F.col("_i") + 1).alias(CHUNK),
                               F.coalesce(F.col("_own"), F.col("p_last")).alias("_carry"))
        w = self.window
        out = df.join(carry, [*keys, CHUNK], "left").withColumns({
            upto: F.coalesce(F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                             F.col("_carry")),
            before: F.coalesce(F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                               F.col("_carry")),
        })
        return out.drop("_carry")

    def finish(self, df: DataFrame, keep_seq: bool = False) -> DataFrame:
        df = df.where(~F.col(HALO))
        drop = [c for c in _HELPERS if c in df.columns and not (keep_seq and c == SEQ)]
        return df.drop(*drop)


def ema_alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def rsi_alpha(period: int) -> float:
    return 1.0 / period

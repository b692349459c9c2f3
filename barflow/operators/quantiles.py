"""Exact and approximate quantiles per group that never hold a whole group in one task.

Spark's exact ``percentile`` buffers every value of a group in one task.  Here equal values are counted first (a third of a
group may be one value), the distinct ones get their range of ranks by running totals in sorted order, and
the order statistics at ``p (n - 1)`` are read off the ranges and interpolated linearly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.operators.ranks import running_totals


def _order_statistics(counted: DataFrame, groups: list[str], counts: dict[str, Column], probs) -> DataFrame:
    """Per group and name in ``counts`` the size ``<name>_total`` and the quantiles ``<name>_q<i>`` of the values ``_v``."""
    ranged = running_totals(counted, groups, F.col("_v"), counts)
    picks, out = [], []
    for name, count in counts.items():
        start, end, n = F.col(name) - count, F.col(name), F.col(f"{name}_total")
        picks.append(F.first(n).alias(f"{name}_total"))
        for i, p in enumerate(probs):
            at = F.lit(p) * (n - 1)
            for side, rank in (("lo", F.floor(at)), ("hi", F.ceil(at))):
                picks.append(F.max(F.when((start <= rank) & (rank < end), F.col("_v"))).alias(f"_{name}_{side}{i}"))
            low, high = F.col(f"_{name}_lo{i}"), F.col(f"_{name}_hi{i}")
            out.append((low + (at - F.floor(at)) * (high - low)).alias(f"{name}_q{i}"))
    return ranged.groupBy(*groups).agg(*picks).select(*groups, *[f"{name}_total" for name in counts], *out)


def exact_quantiles(df: DataFrame, groups, value: str, probs) -> DataFrame:
    """One row per group with ``n`` and one column ``q_<i>`` per entry of ``probs``.

    Quantiles interpolate linearly between order statistics at position
    ``p (n - 1)`` from 0; nulls are ignored; a group without values has no row.
    """
    groups = [groups] if isinstance(groups, str) else list(groups)
    probs = list(probs)
    counted = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_k")))
    found = _order_statistics(counted, groups, {"r": F.col("_k")}, probs)
    return found.select(*groups, F.col("r_total").cast("long").alias("n"), *[F.col(f"r_q{i}").alias(f"q_{i}") for i in range(len(probs))])


def growing_medians(df: DataFrame, groups: list[str], value: str, period: str, periods: list) -> DataFrame:
    """Exact medians of all values before each of ``periods``: ``groups``, ``period`` and ``median``, in one pass for all.

    A value is counted for every period that it comes before; the ranks of all periods then run along the same sorted
    values.  Periods before a group's first value give null.
    """
    counts = [F.count_if(F.col(period) < F.lit(p)).alias(f"_k{i}") for i, p in enumerate(periods)]
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_v")).agg(*counts)
    found = _order_statistics(counted, groups, {f"p{i}": F.col(f"_k{i}") for i in range(len(periods))}, [0.5])
    rows = F.array(*[F.struct(F.lit(p).alias(period), F.col(f"p{i}_q0").alias("median")) for i, p in enumerate(periods)])
    return found.select(*groups, F.inline(rows))


def approx_quantiles(df: DataFrame, groups, value: str, probs, accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles: each result is an actual value whose rank is within ``n / accuracy``."""
    groups = [groups] if isinstance(groups, str) else list(groups)
    q = F.percentile_approx(value, list(probs), accuracy)
    return (df.where(F.col(value).isNotNull()).groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*groups, "n", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))]))

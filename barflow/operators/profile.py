"""Exploratory statistics over feature tables, returned as numbers rather than charts.

Every statistic is a grouped aggregate with map-side partial aggregation;
quantiles use the rank-based operator in ``quantiles`` so no group is held
in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import SENTIMENT_BUCKETS, safe_corr
from barflow.operators.quantiles import approx_quantiles, exact_quantiles
from barflow.session import materialize

QUARTILES = [0.25, 0.5, 0.75]


def to_long(df: DataFrame, by, columns, name: str = "column", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into ``(by..., name, value)`` rows, keeping null values."""
    by = [by] if isinstance(by, str) else list(by)
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value))
                                for c in columns]))
    return df.select(*by, cells.alias("_c")).select(*by, "_c.*")


def describe(df: DataFrame, by, columns, exact: bool = True) -> DataFrame:
    """Per group and column: count, mean, sample std, min, quartiles, max of non-null values."""
    by = [by] if isinstance(by, str) else list(by)
    long = materialize(to_long(df, by, columns))
    keys = [*by, "column"]
    basic = long.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quant = (exact_quantiles if exact else approx_quantiles)(long, keys, "value", QUARTILES)
    quant = quant.select(*keys, F.col("q_0").alias("q25"), F.col("q_1").alias("q50"), F.col("q_2").alias("q75"))
    return (basic.join(quant, keys, "left")
            .select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def label_balance(df: DataFrame, by, label: str = "target") -> DataFrame:
    """Rows and share per group and label value; shares within a group sum to 1."""
    by = [by] if isinstance(by, str) else list(by)
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("rows") / total)


def correlation_matrix(df: DataFrame, by: str, columns) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns`` per group, pairwise-complete."""
    aggs = [safe_corr(a, b).alias(f"{i}_{j}") for i, a in enumerate(columns) for j, b in enumerate(columns)]
    wide = df.groupBy(by).agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"{i}_{j}").alias("corr"))
        for i, a in enumerate(columns) for j, b in enumerate(columns)]))
    return wide.select(by, cells.alias("_c")).select(by, "_c.*")


def target_correlation(df: DataFrame, columns, label: str = "target") -> DataFrame:
    """Correlation of each column with the label, ranked by value descending, nulls last."""
    wide = df.agg(*[safe_corr(c, label).alias(f"_{i}") for i, c in enumerate(columns)])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_{i}").alias("corr"))
                                for i, c in enumerate(columns)]))
    long = wide.select(cells.alias("_c")).select("_c.*")
    rank = F.row_number().over(Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column")))
    return long.withColumn("rank", rank.cast("int"))


def histogram(df: DataFrame, by: str, value: str, bins: int) -> DataFrame:
    """Equal-width bins over ``[min, max]`` per group; the last bin holds the maximum.

    Empty bins are kept with count 0.  A group whose values are all equal gets
    one bin with both edges at that value.
    """
    vals = df.where(F.col(value).isNotNull()).select(by, F.col(value).alias("_v"))
    rng = vals.groupBy(by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"),
                               F.count(F.lit(1)).alias("_n"))
    rng = rng.withColumn("_bins", F.when(F.col("_hi") > F.col("_lo"), F.lit(bins)).otherwise(F.lit(1)))
    return _binned(vals, rng, by)


def auto_bins(df: DataFrame, by: str, value: str) -> DataFrame:
    """Bin count per group from the smaller of Sturges' width and ``max(FD, sqrt / 2)``."""
    vals = materialize(df.where(F.col(value).isNotNull()).select(by, F.col(value).alias("_v")))
    q = exact_quantiles(vals, by, "_v", [0.25, 0.75]).select(by, (F.col("q_1") - F.col("q_0")).alias("_iqr"))
    rng = vals.groupBy(by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    rng = rng.join(q, by)
    r = F.col("_hi") - F.col("_lo")
    n = F.col("_n").cast("double")
    sturges = r / (F.log2(n) + 1)
    sqrt_w = r / F.sqrt(n)
    fd = F.lit(2.0) * F.col("_iqr") * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.least(F.greatest(fd, sqrt_w / 2), sturges)
    bins = F.when(r > 0, F.greatest(F.ceil(F.try_divide(r, width)), F.lit(1))).otherwise(F.lit(1))
    return vals, rng.withColumn("_bins", bins.cast("int")).drop("_iqr")


def density_histogram(df: DataFrame, by: str, value: str) -> DataFrame:
    """Automatic-bin histogram with ``density = count / (n * width)``; a zero range gets one unit bin."""
    vals, rng = auto_bins(df, by, value)
    hist = _binned(vals, rng, by, unit_when_flat=True)
    width = F.col("upper") - F.col("lower")
    return (hist.join(rng.select(by, "_n"), by)
            .withColumn("density", F.col("count") / (F.col("_n") * width)).drop("_n"))


def _binned(vals: DataFrame, rng: DataFrame, by: str, unit_when_flat: bool = False) -> DataFrame:
    r = F.col("_hi") - F.col("_lo")
    b = F.least(F.floor((F.col("_v") - F.col("_lo")) / r * F.col("_bins")).cast("int") + 1, F.col("_bins"))
    counts = (vals.join(rng, by)
              .withColumn("bin", F.when(r > 0, b).otherwise(F.lit(1)))
              .groupBy(by, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(by, "_lo", "_hi", "_bins", F.explode(F.sequence(F.lit(1), F.col("_bins"))).alias("bin"))
    w = r / F.col("_bins")
    flat_lo = (F.col("_lo") - 0.5) if unit_when_flat else F.col("_lo")
    flat_hi = (F.col("_lo") + 0.5) if unit_when_flat else F.col("_lo")
    lower = F.when(r > 0, F.col("_lo") + (F.col("bin") - 1) * w).otherwise(flat_lo)
    upper = F.when(r > 0, F.when(F.col("bin") == F.col("_bins"), F.col("_hi"))
                   .otherwise(F.col("_lo") + F.col("bin") * w)).otherwise(flat_hi)
    return (grid.join(counts, [by, "bin"], "left")
            .select(by, F.col("bin").cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def kernel_density(df: DataFrame, by: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from ``min - 3h`` to ``max + 3h``.

    ``h`` is the sample std times ``n ** (-1/5)``.  Each value adds its kernel
    to every grid point; the sum per group and point is a partial aggregate,
    so the shuffle holds at most ``points`` rows per group and task.
    """
    vals = df.where(F.col(value).isNotNull()).select(by, F.col(value).alias("_v"))
    stats = (vals.groupBy(by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_v").alias("_sd"),
                                  F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
             .where((F.col("_n") >= 2) & (F.col("_sd") > 0))
             .withColumn("_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
             .withColumn("_x0", F.col("_lo") - 3 * F.col("_h"))
             .withColumn("_dx", (F.col("_hi") - F.col("_lo") + 6 * F.col("_h")) / (points - 1)))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    grid = F.sequence(F.lit(1), F.lit(points))
    contrib = (vals.join(stats, by)
               .select(by, "_n", "_h", "_x0", "_dx", F.posexplode(F.transform(grid, lambda p: F.exp(
                   -F.pow((F.col("_x0") + (p - 1) * F.col("_dx") - F.col("_v")) / F.col("_h"), 2) / 2)))
                   .alias("_p", "_k")))
    return (contrib.groupBy(by, "_p").agg(F.sum("_k").alias("_s"), F.first("_n").alias("_n"),
                                          F.first("_h").alias("_h"), F.first("_x0").alias("_x0"),
                                          F.first("_dx").alias("_dx"))
            .select(by, (F.col("_p") + 1).cast("int").alias("point"),
                    (F.col("_x0") + F.col("_p") * F.col("_dx")).alias("x"),
                    (F.col("_s") / F.col("_n") * F.lit(norm) / F.col("_h")).alias("density")))


def box_stats(df: DataFrame, by, value: str, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and the outlier count."""
    by = [by] if isinstance(by, str) else list(by)
    vals = materialize(df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v")))
    q = (exact_quantiles(vals, by, "_v", QUARTILES) if exact
         else approx_quantiles(vals, by, "_v", QUARTILES, accuracy))
    q = q.select(*by, "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    whisk = (vals.join(q, by).groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= lo_fence, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi_fence, F.col("_v"))).alias("upper_whisker")))
    joined = vals.join(whisk, by)
    outliers = joined.groupBy(*by).agg(F.count_if(
        (F.col("_v") < F.col("lower_whisker")) | (F.col("_v") > F.col("upper_whisker"))).alias("outliers"))
    return (q.join(whisk, by).join(outliers, by)
            .select(*by, "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                    F.col("outliers").cast("long").alias("outliers")))


def linear_fit(df: DataFrame, by: str, x: str, y: str) -> DataFrame:
    """Least-squares ``y = intercept + slope * x`` per group with the slope's standard error."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    g = pairs.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("_sxx"), F.regr_sxy(y, x).alias("_sxy"),
        F.regr_syy(y, x).alias("_syy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    slope = F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))
    sse = F.greatest(F.col("_syy") - F.col("_sxy") * F.col("_sxy") / F.col("_sxx"), F.lit(0.0))
    se = F.when((F.col("n") >= 3) & (F.col("_sxx") > 0), F.sqrt(sse / (F.col("n") - 2) / F.col("_sxx")))
    return g.select(by, F.col("n").cast("long").alias("n"), slope.alias("slope"),
                    (F.col("_my") - slope * F.col("_mx")).alias("intercept"), se.alias("slope_se"))


def bucket_grid(groups: DataFrame, by: str, name: str = "sentiment_bucket") -> DataFrame:
    """Every group with each of the three sentiment buckets."""
    return groups.select(by, F.explode(F.array(*[F.lit(b) for b in SENTIMENT_BUCKETS])).alias(name))


def earliest(df: DataFrame, by: str, order: str, n: int) -> DataFrame:
    """The first ``n`` rows per group by ``order`` with their rank; a partial top-k before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(order))
    return df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)

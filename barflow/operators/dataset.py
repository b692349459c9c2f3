"""Model datasets: chronological split, training-only scaling and median imputation.

Statistics are fitted per symbol on training rows only and joined back by
symbol, so validation and test rows never change a fitted value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.scalar import TRAIN_END, VAL_END, time_split
from barflow.operators.quantiles import exact_quantiles


def with_split(df: DataFrame, train_end: str = TRAIN_END, val_end: str = VAL_END, ts: str = "datetime") -> DataFrame:
    return df.withColumn("split", time_split(ts, train_end, val_end))


def fit_scaler(train: DataFrame, features, by: str = "symbol") -> DataFrame:
    """Per symbol and feature: non-null count, mean, population std and the scale (std, or 1 when 0 or null)."""
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    wide = train.groupBy(by).agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"),
                                         F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"))
                                for c in features]))
    long = wide.select(by, stack.alias("_s")).select(by, "_s.*")
    return long.withColumn("scale", F.when((F.col("std") == 0) | F.col("std").isNull(), F.lit(1.0))
                           .otherwise(F.col("std"))).withColumn("n", F.col("n").cast("long"))


def _wide(stats: DataFrame, features, fields, by: str = "symbol") -> DataFrame:
    """One row per symbol with ``<feature>_<field>`` columns."""
    wide = (stats.groupBy(by).pivot("feature", list(features))
            .agg(*[F.first(f).alias(f) for f in fields]))
    if len(fields) == 1:
        wide = wide.select(by, *[F.col(c).alias(f"{c}_{fields[0]}") for c in features])
    return wide


def standardize(df: DataFrame, stats: DataFrame, features, by: str = "symbol") -> DataFrame:
    """``(x - mean) / scale`` per symbol with the fitted statistics; null stays null."""
    wide = _wide(stats, features, ["mean", "scale"], by)
    joined = df.join(wide, by, "left")
    cols = {c: (F.col(c).cast("double") - F.col(f"{c}_mean")) / F.col(f"{c}_scale") for c in features}
    return joined.withColumns(cols).drop(*[f"{c}_{s}" for c in features for s in ("mean", "scale")])


def fit_medians(train: DataFrame, features, by: str = "symbol") -> DataFrame:
    """Exact training median per symbol and feature, interpolating an even count."""
    long = train.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])).alias("_s")
    ).select(by, "_s.*")
    med = exact_quantiles(long, [by, "feature"], "value", [0.5])
    return med.select(by, "feature", F.col("q_0").alias("median"))


def impute(df: DataFrame, medians: DataFrame, features, by: str = "symbol") -> DataFrame:
    """Replace null features with the fitted median of their symbol and feature."""
    wide = _wide(medians, features, ["median"], by)
    joined = df.join(wide, by, "left")
    cols = {c: F.coalesce(F.col(c), F.col(f"{c}_median")) for c in features}
    return joined.withColumns(cols).drop(*[f"{c}_median" for c in features])

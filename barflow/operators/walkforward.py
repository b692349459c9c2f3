"""Walk-forward folds: a model for each period, prepared and fitted with all earlier rows only.

What a fold needs to know about its training rows is carried from period to period.  Counts, means, squares and extremes are taken once
per symbol and period and added up over the earlier ones; medians of all folds come from one sorted pass.  Only the fit itself reads the
earlier rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.scalar import day_number
from barflow.operators import models as mdl
from barflow.operators.quantiles import growing_medians
from barflow.session import materialize


def quarter_start(ts) -> Column:
    """The first instant of the calendar quarter in UTC."""
    day = F.trunc(F.date_from_unix_date(day_number(ts).cast("int")), "quarter")
    return F.timestamp_seconds(F.unix_date(day) * F.lit(86_400))


def fold_statistics(rows: DataFrame, features: list[str], period: str, periods: list, by: str = "symbol") -> DataFrame:
    """``<feature>_mean``, ``_scale`` and ``_median`` of all rows before each of ``periods``, per symbol and period.

    The scale is the population standard deviation, or 1 for a constant feature.
    """
    parts = []
    for c in features:
        parts += [F.count(c).alias(f"{c}_n"), F.sum(c).alias(f"{c}_sum"), F.var_pop(c).alias(f"{c}_var"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    later = F.filter(F.array(*[F.lit(p) for p in periods]), lambda p: p > F.col("_own"))
    carried = rows.groupBy(by, F.col(period).alias("_own")).agg(*parts).withColumn(period, F.explode(later))
    sums, out = [], []
    for c in features:
        n, mean = F.sum(f"{c}_n"), F.sum(f"{c}_sum") / F.sum(f"{c}_n")
        squares = F.sum(F.col(f"{c}_n") * (F.col(f"{c}_var") + (F.col(f"{c}_sum") / F.col(f"{c}_n")) ** 2))
        std = F.sqrt(F.greatest(squares / n - mean ** 2, F.lit(0.0)))
        varies = (F.min(f"{c}_min") < F.max(f"{c}_max")) & (std > 0)
        sums += [mean.alias(f"{c}_mean"), F.when(varies, std).otherwise(1.0).alias(f"{c}_scale")]
    moments = carried.groupBy(by, period).agg(*sums)
    missing = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
    gaps = [c for c in features if missing[c]]  # only these need a median
    if gaps:
        long = rows.select(by, period, F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in gaps])))
        medians = growing_medians(long, [by, "feature"], "value", period, periods)
        wide = medians.groupBy(by, period).pivot("feature", gaps).agg(F.first("median"))
        moments = moments.join(wide.select(by, period, *[F.col(c).alias(f"{c}_median") for c in gaps]), [by, period], "left")
    return moments.select("*", *[F.lit(None).cast("double").alias(f"{c}_median") for c in features if c not in gaps])


def prepared(rows: DataFrame, statistics: DataFrame, features: list[str], by: str = "symbol") -> DataFrame:
    """``rows`` with their features filled by the median and standardised, with one period's statistics."""
    joined = rows.join(statistics, by, "left")
    ready = {c: (F.coalesce(c, f"{c}_median") - F.col(f"{c}_mean")) / F.col(f"{c}_scale") for c in features}
    return joined.withColumns(ready).select(*rows.columns)


def walk_forward(rows: DataFrame, features: list[str], period: str = "quarter") -> DataFrame:
    """The rows of every period but the first with the ``probability`` that a logistic model of all earlier rows gives.

    ``rows`` has ``symbol``, ``datetime``, ``target``, the period and the features, and should be a stored table.  ``baseline`` is the
    commonest earlier target, 0 on a tie.  Rows with a feature that no earlier row fills have a null probability, as have
    those of a period whose earlier rows hold one class only.
    """
    rows = rows.select("symbol", "datetime", period, "target", *[F.col(c).cast("double").alias(c) for c in features])
    periods = sorted(r[0] for r in rows.select(period).distinct().collect())[1:]
    if not periods:
        return rows.select("symbol", "datetime", period, "target", F.lit(None).cast("double").alias("probability"), F.lit(0).alias("baseline")).limit(0)
    statistics = materialize(fold_statistics(rows, features, period, periods))

    def fold(start):
        known = statistics.where(F.col(period) == F.lit(start)).drop(period)
        train = mdl.compact(prepared(rows.where(F.col(period) < F.lit(start)), known, features)).persist()
        complete = F.forall(F.array(*features), lambda x: x.isNotNull())
        n, usable, up, low, high = train.agg(F.count("*"), F.count_if(complete), F.sum("target"), F.min(F.when(complete, F.col("target"))),
                                             F.max(F.when(complete, F.col("target")))).first()
        probability = F.lit(None).cast("double")
        if usable and low != high:
            *weights, intercept = mdl.logistic_weights(train, features)
            probability = 1 / (1 + F.exp(-sum((F.col(c) * w for c, w in zip(features, weights)), F.lit(intercept))))
        train.unpersist()
        now = prepared(rows.where(F.col(period) == F.lit(start)), known, features)
        return now.select("symbol", "datetime", period, "target", probability.alias("probability"), F.lit(int(2 * up > n)).alias("baseline"))

    return reduce(DataFrame.unionByName, mdl.side_by_side(rows.sparkSession, fold, periods))

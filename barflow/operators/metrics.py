"""Evaluation of scored bars: accuracy, confusion counts, class report, ROC curve and AUC.

Every metric takes a scored table with ``probability``, ``prediction`` and
``target`` and any grouping columns.  The ROC curve needs running sums over
scores in descending order; ``running_totals`` spreads them over ranges of
distinct scores, so one large group is never sorted in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.scalar import time_split
from barflow.operators.ranks import running_totals

THRESHOLD = 0.5


def latest_scores(score_log: DataFrame, keys=("model", "granularity", "symbol", "bar_start")) -> DataFrame:
    """The newest version of each scored key: latest ``scored_at``, then the larger probability."""
    keys = list(keys)
    order = F.struct("scored_at", "probability")
    return (score_log.groupBy(*keys)
            .agg(F.max_by("probability", order).alias("probability"), F.max("scored_at").alias("scored_at")))


def scored_bars(score_log: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Latest non-null score per bar joined with the bar's label and split.

    ``labels`` has ``granularity, symbol, datetime, target``; scores without a
    labelled bar are dropped.  ``prediction`` is 1 when the probability is
    strictly above ``threshold``.
    """
    latest = latest_scores(score_log).where(F.col("probability").isNotNull())
    lab = labels.select("granularity", "symbol", F.col("datetime").alias("bar_start"), "target")
    return (latest.join(lab, ["granularity", "symbol", "bar_start"])
            .select("model", "granularity", "symbol", "bar_start",
                    time_split("bar_start").alias("split"), "probability",
                    (F.col("probability") > threshold).cast("int").alias("prediction"), "target"))


def accuracy(scored: DataFrame, by) -> DataFrame:
    by = list(by)
    hit = (F.col("prediction") == F.col("target")).cast("long")
    return (scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def confusion_matrix(scored: DataFrame, by) -> DataFrame:
    """Counts per actual and predicted class, all four cells per group."""
    by = list(by)
    counts = scored.groupBy(*by, F.col("target").alias("actual"), F.col("prediction").alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                for a in (0, 1) for p in (0, 1)]))
    grid = scored.select(*by).distinct().select(*by, cells.alias("_c")).select(*by, "_c.*")
    return (grid.join(counts, [*by, "actual", "predicted"], "left")
            .select(*by, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def classification_report(scored: DataFrame, by) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy, macro and weighted means."""
    by = list(by)

    def cnt(a, p):
        return F.sum(((F.col("target") == a) & (F.col("prediction") == p)).cast("long"))

    g = scored.groupBy(*by).agg(cnt(0, 0).alias("tn"), cnt(0, 1).alias("fp"), cnt(1, 0).alias("fn"),
                                cnt(1, 1).alias("tp"))
    z = F.lit(0.0)

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), z)

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    n = tp + fp + fn + tn
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), z)

    s0, s1 = tn + fp, tp + fn
    acc = ratio(tp + tn, n)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("accuracy", null, null, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row("weighted avg", ratio(p0 * s0 + p1 * s1, n), ratio(r0 * s0 + r1 * s1, n),
            ratio(f1(p0, r0) * s0 + f1(p1, r1) * s1, n), n),
    )
    return g.select(*by, F.explode(rows).alias("_r")).select(*by, "_r.*")


def _score_counts(scored: DataFrame, by) -> DataFrame:
    """Positives and negatives per group and distinct score, and those of this and all higher scores."""
    per_score = scored.where(F.col("probability").isNotNull()).groupBy(*by, "probability").agg(
        F.sum(F.col("target").cast("long")).alias("pos"),
        F.sum((1 - F.col("target")).cast("long")).alias("neg"))
    totals = running_totals(per_score, list(by), F.desc("probability"), {"cum_pos": F.col("pos"), "cum_neg": F.col("neg"), "point": F.lit(1)})
    return totals.withColumnsRenamed({"cum_pos_total": "P", "cum_neg_total": "N"}).withColumn("point", F.col("point").cast("int"))


def roc_curve(scored: DataFrame, by) -> DataFrame:
    """One point per distinct score, highest first, after the origin (point 0)."""
    by = list(by)
    pts = _score_counts(scored, by)
    curve = pts.select(*by, "point", F.col("probability").alias("threshold"),
                       F.try_divide(F.col("cum_neg"), F.col("N")).alias("fpr"),
                       F.try_divide(F.col("cum_pos"), F.col("P")).alias("tpr"))
    origin = (pts.select(*by, "P", "N").distinct()
              .select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                      F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr")))
    return origin.unionByName(curve)


def roc_auc(scored: DataFrame, by) -> DataFrame:
    """Area under the ROC curve: the chance a positive outscores a negative, ties counting half."""
    by = list(by)
    pts = _score_counts(scored, by)
    above = F.col("cum_pos") - F.col("pos")
    g = pts.groupBy(*by).agg(F.first("P").alias("positives"), F.first("N").alias("negatives"),
                             F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("_w"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_w") / (F.col("positives") * F.col("negatives")))
    return g.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def roc_auc_binned(scored: DataFrame, by, thresholds: int = 1000) -> DataFrame:
    """AUC from at most ``thresholds`` score cut points taken as sketch quantiles of the scores.

    Scores between two cut points count as tied.  Equal-frequency cuts bound
    the error by about ``1 / (2 * thresholds)`` for balanced classes.
    """
    by = list(by)
    probs = [i / thresholds for i in range(1, thresholds)]
    cuts = scored.groupBy(*by).agg(F.array_distinct(F.percentile_approx("probability", probs, 10 * thresholds))
                                   .alias("_cuts"))
    binned = (scored.join(cuts, by)
              .withColumn("_bin", F.size(F.filter("_cuts", lambda c: c < F.col("probability")))))
    per_bin = binned.groupBy(*by, "_bin").agg(F.sum(F.col("target").cast("long")).alias("pos"),
                                              F.sum((1 - F.col("target")).cast("long")).alias("neg"))
    above_w = Window.partitionBy(*by).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, -1)
    g = (per_bin.withColumn("_above", F.coalesce(F.sum("pos").over(above_w), F.lit(0)))
         .groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                           F.sum(F.col("neg") * (F.col("_above") + F.col("pos") / 2.0)).alias("_w")))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_w") / (F.col("positives") * F.col("negatives")))
    return g.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def overfit_gap(auc: DataFrame, by, limit: float = 0.05) -> DataFrame:
    """Train, validation and test AUC side by side, and the train-minus-validation flag."""
    by = list(by)
    wide = auc.groupBy(*by).pivot("split", ["train", "val", "test"]).agg(F.first("auc"))
    gap = F.col("train") - F.col("val")
    return wide.select(*by, F.col("train").alias("train_auc"), F.col("val").alias("val_auc"),
                       F.col("test").alias("test_auc"), gap.alias("gap"), (gap > limit).alias("overfit"))


def score_revisions(score_log: DataFrame) -> DataFrame:
    """Rows, copies, keys, revised keys and keys whose newest version has no probability, per model."""
    mg = ["model", "granularity"]
    distinct_rows = score_log.groupBy(*score_log.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*mg, "symbol", "bar_start").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("scored_at").alias("_versions"),
        F.max_by("probability", F.struct("scored_at", "probability")).alias("_latest"))
    return per_key.groupBy(*mg).agg(
        F.sum("_rows").cast("long").alias("rows"),
        (F.sum("_rows") - F.sum("_distinct")).cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if(F.col("_versions") > 1).cast("long").alias("revised"),
        F.count_if(F.col("_latest").isNull()).cast("long").alias("null_latest"))

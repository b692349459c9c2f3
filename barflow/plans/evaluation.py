"""Evaluation jobs over the deployed models' score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import features as feat
from barflow.operators import metrics
from barflow.plans import sql, tables
from barflow.session import materialize
from barflow.sources import landed

GROUP = ["model", "granularity", "split"]


def bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised next-bar direction of every clean 1-minute and 30-minute bar, tagged by bar size."""
    one = feat.direction_labels(tables.clean_bars(spark, data_dir)).withColumn("granularity", F.lit("1Min"))
    thirty = feat.direction_labels(tables.bars_30min(spark, data_dir)).withColumn("granularity", F.lit("30Min"))
    return one.unionByName(thirty)


def scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's latest non-null score per bar with the bar's realised direction and split."""
    return metrics.scored_bars(landed.score_log(spark, data_dir), bar_labels(spark, data_dir))


def _scored(spark, data_dir):
    return materialize(scored_bars(spark, data_dir))


def accuracy_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct direction predictions per model, bar size and split."""
    return metrics.accuracy(_scored(spark, data_dir), GROUP)


def accuracy_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, up share and AUC per model, bar size, symbol and split."""
    by = ["model", "granularity", "symbol", "split"]
    s = _scored(spark, data_dir)
    acc = s.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                             F.avg((F.col("prediction") == F.col("target")).cast("double")).alias("accuracy"),
                             F.avg(F.col("target").cast("double")).alias("up_share"))
    return acc.join(metrics.roc_auc(s, by).select(*by, "auc"), by).select(*by, "rows", "accuracy", "up_share", "auc")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored bars per actual and predicted direction, zero cells included."""
    return metrics.confusion_matrix(_scored(spark, data_dir), GROUP)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and macro and weighted means."""
    return metrics.classification_report(_scored(spark, data_dir), GROUP)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score per model, bar size and split."""
    return metrics.roc_curve(_scored(spark, data_dir), GROUP)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per model, bar size and split."""
    return metrics.roc_auc(_scored(spark, data_dir), GROUP)


def roc_auc_binned_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve from at most 1,000 score thresholds per group."""
    return metrics.roc_auc_binned(_scored(spark, data_dir), GROUP, 1000)


def overfit_gap(spark: SparkSession, data_dir: str, limit: float = 0.05) -> DataFrame:
    """Train, validation and test AUC per model and bar size, flagged when train exceeds validation by ``limit``."""
    return metrics.overfit_gap(roc_auc(spark, data_dir), ["model", "granularity"], limit)


def bar_size_accuracy_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by model and split with one column per bar size."""
    acc = accuracy_by_split(spark, data_dir)
    wide = acc.groupBy("model", "split").pivot("granularity", ["1Min", "30Min"]).agg(F.first("accuracy"))
    return wide.select("model", "split", F.col("1Min").alias("accuracy_1min"), F.col("30Min").alias("accuracy_30min"))


def score_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, copies, keys, rewritten keys and null newest scores per model and bar size."""
    return metrics.score_revisions(landed.score_log(spark, data_dir))


HORIZONS = [1, 2, 4, 8, 16]


def horizon_evaluation(spark: SparkSession, data_dir: str, horizons=HORIZONS) -> DataFrame:
    """How well logged scores predict the direction several bars ahead, per model, bar size, split and distance.

    Bars are counted as rows across nights and gaps; a scored bar takes part in the distances that its series still reaches.
    """
    sizes = {"1Min": tables.clean_bars(spark, data_dir), "30Min": tables.bars_30min(spark, data_dir)}
    ahead = [feat.outcomes_ahead(bars, horizons).withColumn("granularity", F.lit(size)) for size, bars in sizes.items()]
    outcomes = ahead[0].unionByName(ahead[1]).withColumnRenamed("datetime", "bar_start")
    by = [*GROUP, "horizon"]
    judged = materialize(_scored(spark, data_dir).join(outcomes, ["granularity", "symbol", "bar_start"])
                         .select(*GROUP, "probability", "prediction", F.inline("outcomes")).withColumnRenamed("outcome", "target"))
    shares = judged.groupBy(*by).agg(F.count("*").alias("rows"), F.avg("target").alias("up_share"),
                                     F.avg((F.col("prediction") == F.col("target")).cast("int")).alias("accuracy"))
    return shares.join(metrics.roc_auc(judged, by).select(*by, "auc"), by)


# -- reference SQL ---------------------------------------------------------------

SCORED_CTE = """
labels AS (
  SELECT '1Min' AS granularity, symbol, datetime,
         CASE WHEN lead(close) OVER (PARTITION BY symbol ORDER BY datetime) > close THEN 1 ELSE 0 END AS target
  FROM clean_bars
  UNION ALL
  SELECT '30Min', symbol, datetime,
         CASE WHEN lead(close) OVER (PARTITION BY symbol ORDER BY datetime) > close THEN 1 ELSE 0 END
  FROM bars_30min
),
latest AS (
  SELECT model, granularity, symbol, bar_start AT TIME ZONE 'UTC' AS bar_start, probability FROM (
    SELECT *, row_number() OVER (PARTITION BY model, granularity, symbol, bar_start
                                 ORDER BY scored_at DESC, probability DESC NULLS LAST) AS k FROM score_log)
  WHERE k = 1
),
scored AS (
  SELECT l.model, l.granularity, l.symbol, l.bar_start,
         CASE WHEN l.bar_start <= TIMESTAMP '2023-12-31 00:00:00' THEN 'train'
              WHEN l.bar_start <= TIMESTAMP '2024-12-31 00:00:00' THEN 'val' ELSE 'test' END AS split,
         l.probability, CASE WHEN l.probability > 0.5 THEN 1 ELSE 0 END AS prediction, b.target
  FROM latest l JOIN labels b ON b.granularity = l.granularity AND b.symbol = l.symbol AND b.datetime = l.bar_start
  WHERE l.probability IS NOT NULL
)"""

_SCORED = sql.with_ctes(sql.CLEAN_BARS_CTE, sql.BARS_30MIN_CTE, SCORED_CTE)
SCORED_BARS_SQL = _SCORED + " SELECT * FROM scored"

ACCURACY_BY_SPLIT_SQL = _SCORED + """
SELECT model, granularity, split, count(*) AS rows, sum(CASE WHEN prediction = target THEN 1 ELSE 0 END) AS correct,
       avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY 1, 2, 3"""

CONFUSION_MATRIX_SQL = _SCORED + """
SELECT g.model, g.granularity, g.split, a.actual, p.predicted,
       (SELECT count(*) FROM scored s WHERE s.model = g.model AND s.granularity = g.granularity
           AND s.split = g.split AND s.target = a.actual AND s.prediction = p.predicted) AS count
FROM (SELECT DISTINCT model, granularity, split FROM scored) g
CROSS JOIN (SELECT unnest([0, 1]) AS actual) a CROSS JOIN (SELECT unnest([0, 1]) AS predicted) p"""

_PAIR_AUC = """
pairs AS (
  SELECT p.{g}, sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5
                         ELSE 0 END) AS w
  FROM scored p JOIN scored n ON {join} AND p.target = 1 AND n.target = 0
  GROUP BY ALL
),
cls AS (SELECT {gs}, sum(target) AS positives, count(*) - sum(target) AS negatives FROM scored GROUP BY ALL)"""


def _auc_sql(group) -> str:
    g = ", p.".join(group)
    join = " AND ".join(f"p.{c} = n.{c}" for c in group)
    using = " AND ".join(f"c.{c} = x.{c}" for c in group)
    return _SCORED + "," + _PAIR_AUC.format(g=g, join=join, gs=", ".join(group)) + f"""
SELECT c.*, CASE WHEN c.positives > 0 AND c.negatives > 0 THEN x.w / (c.positives * c.negatives) END AS auc
FROM cls c LEFT JOIN pairs x ON {using}"""


ROC_AUC_SQL = _auc_sql(GROUP)

OVERFIT_GAP_SQL = "WITH a AS (" + ROC_AUC_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1) + """)
SELECT model, granularity, max(auc) FILTER (WHERE split = 'train') AS train_auc,
       max(auc) FILTER (WHERE split = 'val') AS val_auc, max(auc) FILTER (WHERE split = 'test') AS test_auc,
       max(auc) FILTER (WHERE split = 'train') - max(auc) FILTER (WHERE split = 'val') AS gap,
       max(auc) FILTER (WHERE split = 'train') - max(auc) FILTER (WHERE split = 'val') > 0.05 AS overfit
FROM a GROUP BY 1, 2"""

ROC_CURVE_SQL = _SCORED + """,
d AS (SELECT model, granularity, split, probability, sum(target) AS pos, count(*) - sum(target) AS neg
      FROM scored GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cp, sum(neg) OVER w AS cn,
             row_number() OVER (PARTITION BY model, granularity, split ORDER BY probability DESC) AS point,
             sum(pos) OVER (PARTITION BY model, granularity, split) AS P,
             sum(neg) OVER (PARTITION BY model, granularity, split) AS N
      FROM d WINDOW w AS (PARTITION BY model, granularity, split ORDER BY probability DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model, granularity, split, CAST(point AS INTEGER) AS point, probability AS threshold,
       cn / nullif(N, 0) AS fpr, cp / nullif(P, 0) AS tpr FROM c
UNION ALL
SELECT DISTINCT model, granularity, split, 0, NULL, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM c"""

BAR_SIZE_ACCURACY_PIVOT_SQL = "WITH a AS (" + ACCURACY_BY_SPLIT_SQL + """)
SELECT model, split, max(accuracy) FILTER (WHERE granularity = '1Min') AS accuracy_1min,
       max(accuracy) FILTER (WHERE granularity = '30Min') AS accuracy_30min
FROM a GROUP BY 1, 2"""

SCORE_REVISIONS_SQL = """
WITH d AS (SELECT model, granularity, symbol, bar_start, probability, scored_at, count(*) AS n FROM score_log GROUP BY ALL),
k AS (SELECT model, granularity, symbol, bar_start, sum(n) AS r, count(*) AS dn, count(DISTINCT scored_at) AS v,
             arg_max(probability, (scored_at, coalesce(probability, -1e308))) AS latest,
             max_by(probability IS NULL, (scored_at, coalesce(probability, -1e308))) AS latest_null
      FROM d GROUP BY ALL)
SELECT model, granularity, CAST(sum(r) AS BIGINT) AS rows, CAST(sum(r) - sum(dn) AS BIGINT) AS copies,
       count(*) AS keys, count(*) FILTER (WHERE v > 1) AS revised, count(*) FILTER (WHERE latest_null) AS null_latest
FROM k GROUP BY 1, 2"""

CLASSIFICATION_REPORT_SQL = _SCORED + """,
g AS (SELECT model, granularity, split,
             count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE target = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE target = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp
      FROM scored GROUP BY ALL),
m AS (SELECT *, tn + fp + fn + tp AS n,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0 FROM g),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             tn + fp AS s0, tp + fn AS s1 FROM m)
SELECT model, granularity, split, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT model, granularity, split, '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT model, granularity, split, 'accuracy', NULL, NULL, coalesce((tp + tn) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT model, granularity, split, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model, granularity, split, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
                 coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM f"""

_BY_SYMBOL = ["model", "granularity", "symbol", "split"]
ACCURACY_BY_SYMBOL_SQL = "WITH a AS (" + _auc_sql(_BY_SYMBOL) + "), s AS (" + _SCORED + """
SELECT model, granularity, symbol, split, count(*) AS rows, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(target) AS up_share FROM scored GROUP BY ALL)
SELECT s.*, a.auc FROM s JOIN a USING (model, granularity, symbol, split)"""

HORIZON_EVALUATION_SQL = _SCORED + """,
closes AS (
  SELECT '1Min' AS granularity, symbol, datetime, close, row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS n FROM clean_bars
  UNION ALL
  SELECT '30Min', symbol, datetime, close, row_number() OVER (PARTITION BY symbol ORDER BY datetime) FROM bars_30min
),
judged AS (
  SELECT s.model, s.granularity, s.split, h.horizon, s.probability, s.prediction, CASE WHEN later.close > own.close THEN 1 ELSE 0 END AS outcome
  FROM scored s CROSS JOIN (SELECT CAST(unnest([1, 2, 4, 8, 16]) AS INTEGER) AS horizon) h
  JOIN closes own ON own.granularity = s.granularity AND own.symbol = s.symbol AND own.datetime = s.bar_start
  JOIN closes later ON later.granularity = s.granularity AND later.symbol = s.symbol AND later.n = own.n + h.horizon
),
ranked AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY model, granularity, split, horizon, probability) - 1) / 2.0 AS place
  FROM judged WINDOW w AS (PARTITION BY model, granularity, split, horizon ORDER BY probability)
)
SELECT model, granularity, split, horizon, count(*) AS rows, avg(outcome) AS up_share, avg(CAST(prediction = outcome AS INTEGER)) AS accuracy,
       CASE WHEN sum(outcome) > 0 AND sum(outcome) < count(*)
            THEN (sum(place) FILTER (WHERE outcome = 1) - sum(outcome) * (sum(outcome) + 1) / 2) / (sum(outcome) * (count(*) - sum(outcome))) END AS auc
FROM ranked GROUP BY 1, 2, 3, 4"""

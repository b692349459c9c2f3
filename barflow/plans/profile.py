"""Exploration jobs: distributions, label balance, correlations and sentiment analyses.

They run on the 30-minute base feature table (and the prepared table for the
label correlation and per-split summaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.scalar import sentiment_bucket
from barflow.operators import profile as prof
from barflow.operators.dataset import with_split
from barflow.plans import features as pf
from barflow.plans import news as pn
from barflow.plans import sql, tables

SUMMARY_COLUMNS = ["open", "high", "low", "close", "volume", "trade_count", "vwap", "close_pct_change", "sma_5",
                   "sma_10", "ema_5", "ema_10", "rsi_14", "news_count", "avg_headline_len", "avg_summary_len",
                   "avg_sentiment", "close_next", "target"]
NEWS_CORR_COLUMNS = ["return", "news_count", "avg_headline_len", "avg_summary_len", "avg_sentiment"]


def feature_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of every numeric 30-minute base feature."""
    return prof.describe(tables.base_features_30min(spark, data_dir), "symbol", SUMMARY_COLUMNS)


def feature_summary_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``feature_summary_stats`` with sketch quartiles, for very long histories."""
    return prof.describe(tables.base_features_30min(spark, data_dir), "symbol", SUMMARY_COLUMNS, exact=False)


def feature_summary_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every prepared feature per symbol and time split."""
    prepared = with_split(pf.prepared_features(spark, data_dir))
    cols = [c for c in prepared.columns if c not in ("symbol", "datetime", "split")]
    return prof.describe(prepared, ["symbol", "split"], cols)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of up and not-up labels per symbol in the 30-minute base features."""
    return prof.label_balance(tables.base_features_30min(spark, data_dir), "symbol").select(
        "symbol", "target", "rows", "share")


def class_balance_by_split(spark: SparkSession, data_dir: str, granularity: str = "1Min") -> DataFrame:
    """Share of labels per symbol and split of a model dataset (``1Min`` or ``30Min``)."""
    data = pf.labels_1min(spark, data_dir) if granularity == "1Min" else pf.model_dataset_30min(spark, data_dir)
    return prof.label_balance(data, ["symbol", "split"]).select("symbol", "split", "target", "rows", "share")


def news_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of bar return and the four news measures per symbol."""
    base = tables.base_features_30min(spark, data_dir).withColumn("return", F.col("close_pct_change"))
    return prof.correlation_matrix(base, "symbol", NEWS_CORR_COLUMNS)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric prepared feature of the main symbol ranked by correlation with the label."""
    prepared = pf.prepared_features(spark, data_dir)
    cols = [c for c in prepared.columns if c not in ("symbol", "datetime")]
    return prof.target_correlation(prepared, cols).select("column", "corr", "rank")


def _news_bars(spark, data_dir):
    return pn.news_bar_returns(spark, data_dir)


def mean_return_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return of news bars per symbol and sentiment bucket, always three buckets."""
    bars = _news_bars(spark, data_dir)
    stats = bars.groupBy("symbol", "sentiment_bucket").agg(F.count(F.lit(1)).alias("bars"),
                                                           F.avg("return").alias("mean_return"))
    grid = prof.bucket_grid(bars.select("symbol").distinct(), "symbol")
    return (grid.join(stats, ["symbol", "sentiment_bucket"], "left")
            .select("symbol", "sentiment_bucket", F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
                    "mean_return"))


def sentiment_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """News bars, articles and share of bars per symbol and sentiment bucket."""
    bars = _news_bars(spark, data_dir)
    stats = bars.groupBy("symbol", "sentiment_bucket").agg(F.count(F.lit(1)).alias("bars"),
                                                           F.sum("news_count").alias("articles"))
    grid = prof.bucket_grid(bars.select("symbol").distinct(), "symbol")
    out = (grid.join(stats, ["symbol", "sentiment_bucket"], "left")
           .select("symbol", "sentiment_bucket", F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
                   F.coalesce("articles", F.lit(0)).cast("long").alias("articles")))
    from pyspark.sql import Window
    return out.withColumn("share", F.col("bars") / F.sum("bars").over(Window.partitionBy("symbol")))


def rsi_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of 30-minute RSI per symbol, empty bins included."""
    return prof.histogram(tables.base_features_30min(spark, data_dir), "symbol", "rsi_14", 50)


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of 30-minute returns per symbol with an automatic bin count."""
    return prof.density_histogram(tables.base_features_30min(spark, data_dir), "symbol", "close_pct_change")


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of 30-minute returns per symbol on a 200-point grid."""
    return prof.kernel_density(tables.base_features_30min(spark, data_dir), "symbol", "close_pct_change", 200)


def return_box_stats_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of news-bar returns per symbol and sentiment bucket."""
    return prof.box_stats(_news_bars(spark, data_dir), ["symbol", "sentiment_bucket"], "return")


def return_box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quartiles and whiskers of 30-minute bar returns per symbol."""
    from barflow.operators.features import base_features
    bars = base_features(tables.bars_30min(spark, data_dir), label=False)
    return prof.box_stats(bars, "symbol", "close_pct_change", exact=False, accuracy=10_000)


def return_sentiment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of news-bar return on average sentiment per symbol."""
    return prof.linear_fit(_news_bars(spark, data_dir), "symbol", "avg_sentiment", "return")


def earliest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five 30-minute feature rows of each symbol."""
    return prof.earliest(tables.base_features_30min(spark, data_dir), "symbol", "datetime", 5).select(
        "symbol", "rank", "datetime", "close", "ema_5", "target")


# -- reference SQL ---------------------------------------------------------------

_B30 = sql.with_ctes(*sql.BASE_30MIN_CTES)
_NEWS_BARS = sql.with_ctes(*sql.BASE_30MIN_CTES, pn.NEWS_BAR_RETURNS_CTE)


def _describe_sql(source: str, by: str, columns) -> str:
    names = ", ".join(f"'{c}'" for c in columns)
    vals = ", ".join(f"CAST({c} AS DOUBLE)" for c in columns)
    return f"""
long AS (SELECT {by}, unnest([{names}]) AS "column", unnest([{vals}]) AS value FROM {source})
SELECT {by}, "column", count(value) AS count, avg(value) AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY ALL"""


FEATURE_SUMMARY_STATS_SQL = _B30 + "," + _describe_sql("base_30min", "symbol", SUMMARY_COLUMNS)

CLASS_BALANCE_SQL = _B30 + """
SELECT symbol, target, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM base_30min GROUP BY 1, 2"""

CLASS_BALANCE_BY_SPLIT_SQL = sql.with_ctes(*pf.DATASET_1MIN_CTES) + """
SELECT symbol, split, target, count(*) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY symbol, split) AS share
FROM dataset_1min GROUP BY 1, 2, 3"""

NEWS_RETURN_CORRELATION_SQL = _B30 + """,
b AS (SELECT *, close_pct_change AS "return" FROM base_30min)
SELECT symbol, c.col_a, c.col_b, c.corr
FROM (SELECT symbol, unnest([""" + ", ".join(
    f"{{'col_a': '{a}', 'col_b': '{b}', 'corr': regr_sxy({qb}, {qa}) / "
    f"nullif(sqrt(regr_sxx({qb}, {qa}) * regr_syy({qb}, {qa})), 0)}}"
    for a in NEWS_CORR_COLUMNS for b in NEWS_CORR_COLUMNS
    for qa, qb in [('"return"' if a == "return" else a, '"return"' if b == "return" else b)]) + \
    """]) AS c FROM b GROUP BY symbol)"""

MEAN_RETURN_BY_SENTIMENT_SQL = _NEWS_BARS + """
SELECT s.symbol, g.sentiment_bucket, count(n.datetime) AS bars, avg(n."return") AS mean_return
FROM (SELECT DISTINCT symbol FROM news_bar_returns) s
CROSS JOIN (SELECT unnest(['negative', 'neutral', 'positive']) AS sentiment_bucket) g
LEFT JOIN news_bar_returns n ON n.symbol = s.symbol AND n.sentiment_bucket = g.sentiment_bucket
GROUP BY 1, 2"""

SENTIMENT_BUCKET_COUNTS_SQL = _NEWS_BARS + """
SELECT s.symbol, g.sentiment_bucket, count(n.datetime) AS bars, CAST(coalesce(sum(n.news_count), 0) AS BIGINT) AS articles,
       count(n.datetime) / sum(count(n.datetime)) OVER (PARTITION BY s.symbol) AS share
FROM (SELECT DISTINCT symbol FROM news_bar_returns) s
CROSS JOIN (SELECT unnest(['negative', 'neutral', 'positive']) AS sentiment_bucket) g
LEFT JOIN news_bar_returns n ON n.symbol = s.symbol AND n.sentiment_bucket = g.sentiment_bucket
GROUP BY 1, 2"""

RSI_HISTOGRAM_SQL = _B30 + """,
v AS (SELECT symbol, rsi_14 AS x FROM base_30min WHERE rsi_14 IS NOT NULL),
r AS (SELECT symbol, min(x) AS lo, max(x) AS hi, CASE WHEN max(x) > min(x) THEN 50 ELSE 1 END AS bins
      FROM v GROUP BY symbol),
c AS (SELECT v.symbol, CASE WHEN r.hi > r.lo THEN least(CAST(floor((x - r.lo) / (r.hi - r.lo) * r.bins) AS INTEGER) + 1, r.bins)
                            ELSE 1 END AS bin, count(*) AS n
      FROM v JOIN r USING (symbol) GROUP BY 1, 2),
g AS (SELECT symbol, lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM r)
SELECT g.symbol, CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi > lo THEN lo + (g.bin - 1) * (hi - lo) / bins ELSE lo END AS lower,
       CASE WHEN hi > lo THEN CASE WHEN g.bin = bins THEN hi ELSE lo + g.bin * (hi - lo) / bins END ELSE lo END AS upper,
       coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.symbol = g.symbol AND c.bin = g.bin"""

RETURN_BOX_STATS_BY_SENTIMENT_SQL = _NEWS_BARS + """,
v AS (SELECT symbol, sentiment_bucket, "return" AS x FROM news_bar_returns WHERE "return" IS NOT NULL),
q AS (SELECT symbol, sentiment_bucket, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY 1, 2),
w AS (SELECT q.*, q3 - q1 AS iqr,
             (SELECT min(x) FROM v WHERE v.symbol = q.symbol AND v.sentiment_bucket = q.sentiment_bucket
                AND x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
             (SELECT max(x) FROM v WHERE v.symbol = q.symbol AND v.sentiment_bucket = q.sentiment_bucket
                AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT w.*, (SELECT count(*) FROM v WHERE v.symbol = w.symbol AND v.sentiment_bucket = w.sentiment_bucket
             AND (x < w.lower_whisker OR x > w.upper_whisker)) AS outliers
FROM w"""

RETURN_SENTIMENT_FIT_SQL = _NEWS_BARS + """,
v AS (SELECT symbol, avg_sentiment AS x, "return" AS y FROM news_bar_returns
      WHERE avg_sentiment IS NOT NULL AND "return" IS NOT NULL),
g AS (SELECT symbol, count(*) AS n, regr_sxx(y, x) AS sxx, regr_sxy(y, x) AS sxy, regr_syy(y, x) AS syy,
             avg(x) AS mx, avg(y) AS my FROM v GROUP BY symbol)
SELECT symbol, n, CASE WHEN sxx > 0 THEN sxy / sxx END AS slope,
       my - (CASE WHEN sxx > 0 THEN sxy / sxx END) * mx AS intercept,
       CASE WHEN n >= 3 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_se
FROM g"""

EARLIEST_BARS_SQL = _B30 + """
SELECT symbol, CAST(rank AS INTEGER) AS rank, datetime, close, ema_5, target FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime) AS rank FROM base_30min) WHERE rank <= 5"""

RETURN_DENSITY_SQL = _B30 + """,
v AS (SELECT symbol, close_pct_change AS x FROM base_30min WHERE close_pct_change IS NOT NULL),
s AS (SELECT symbol, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
      FROM v GROUP BY symbol HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT symbol, n, h, unnest(range(0, 200)) AS p, lo - 3 * h AS x0, (hi - lo + 6 * h) / 199 AS dx FROM s)
SELECT g.symbol, CAST(g.p + 1 AS INTEGER) AS point, g.x0 + g.p * g.dx AS x,
       avg(exp(-pow((g.x0 + g.p * g.dx - v.x) / g.h, 2) / 2)) / (g.h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (symbol) GROUP BY g.symbol, g.p, g.x0, g.dx, g.h"""


FEATURE_SUMMARY_BY_SPLIT_SQL = sql.with_ctes(*pf.PREPARED_CTES) + """,
split_prepared AS (SELECT *, """ + pf.SPLIT_EXPR + """ AS split FROM prepared),
""" + _describe_sql("split_prepared", "symbol, split", [
    "open", "high", "low", "close", "volume", "trade_count", "vwap", "close_pct_change", "sma_5", "sma_10", "ema_5",
    "ema_10", "rsi_14", "news_count", "avg_headline_len", "avg_summary_len", "avg_sentiment", "close_next", "target",
    '"return"', "ema_diff", "ema_diff_change", "rsi_change", "vol_6", "vol_12", "vol_ratio", "return_acc",
    "vwap_diff", "volume_change", "news_sentiment_change", "news_active", "corr_wjx", "spread_wjx", "corr_ykf",
    "spread_ykf"]).replace("""'"return"'""", "'return'")

_TARGET_COLUMNS = [
    "open", "high", "low", "close", "volume", "trade_count", "vwap", "close_pct_change", "sma_5", "sma_10", "ema_5",
    "ema_10", "rsi_14", "news_count", "avg_headline_len", "avg_summary_len", "avg_sentiment", "close_next", "target",
    "return", "ema_diff", "ema_diff_change", "rsi_change", "vol_6", "vol_12", "vol_ratio", "return_acc", "vwap_diff",
    "volume_change", "news_sentiment_change", "news_active", "corr_wjx", "spread_wjx", "corr_ykf", "spread_ykf"]

TARGET_CORRELATION_SQL = sql.with_ctes(*pf.PREPARED_CTES) + """,
c AS (SELECT unnest([""" + ", ".join(
    f"{{'column': '{c}', 'corr': regr_sxy(target, {q}) / nullif(sqrt(regr_sxx(target, {q}) * regr_syy(target, {q})), 0)}}"
    for c in _TARGET_COLUMNS for q in ['"return"' if c == "return" else c]) + """]) AS x FROM prepared)
SELECT x.column AS "column", x.corr AS corr,
       CAST(row_number() OVER (ORDER BY x.corr DESC NULLS LAST, x.column) AS INTEGER) AS rank FROM c"""

RETURN_HISTOGRAM_SQL = _B30 + """,
v AS (SELECT symbol, close_pct_change AS x FROM base_30min WHERE close_pct_change IS NOT NULL),
s AS (SELECT symbol, count(*) AS n, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v GROUP BY symbol),
w AS (SELECT *, hi - lo AS r,
             least(greatest(2 * iqr * pow(n, -1.0 / 3), (hi - lo) / sqrt(n) / 2), (hi - lo) / (log2(n) + 1)) AS width
      FROM s),
b AS (SELECT *, CASE WHEN r > 0 THEN greatest(CAST(ceil(r / width) AS INTEGER), 1) ELSE 1 END AS bins FROM w),
c AS (SELECT v.symbol, CASE WHEN b.r > 0 THEN least(CAST(floor((x - b.lo) / b.r * b.bins) AS INTEGER) + 1, b.bins)
                            ELSE 1 END AS bin, count(*) AS k
      FROM v JOIN b USING (symbol) GROUP BY 1, 2),
g AS (SELECT symbol, n, lo, hi, r, bins, unnest(range(1, bins + 1)) AS bin FROM b),
e AS (SELECT g.symbol, CAST(g.bin AS INTEGER) AS bin,
             CASE WHEN r > 0 THEN lo + (g.bin - 1) * r / bins ELSE lo - 0.5 END AS lower,
             CASE WHEN r > 0 THEN CASE WHEN g.bin = bins THEN hi ELSE lo + g.bin * r / bins END ELSE lo + 0.5 END AS upper,
             coalesce(c.k, 0) AS count, n
      FROM g LEFT JOIN c ON c.symbol = g.symbol AND c.bin = g.bin)
SELECT symbol, bin, lower, upper, count, count / (n * (upper - lower)) AS density FROM e"""

"""Reference SQL fragments (DuckDB dialect) over the landed tables.

The jobs' reference SQL statements are composed from these common table
expressions; tests run them in DuckDB and compare with the Spark jobs.
Timestamps come out as UTC wall-clock values.
"""

CLEAN_BARS_CTE = """
clean_bars AS (
  SELECT DISTINCT symbol, "timestamp" AT TIME ZONE 'UTC' AS datetime, open, high, low, close, volume,
         trade_count, CASE WHEN isnan(vwap) THEN NULL ELSE vwap END AS vwap
  FROM minute_bars
  WHERE close IS NOT NULL
    AND "timestamp" >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
    AND "timestamp" < TIMESTAMPTZ '2025-11-22 00:00:00+00'
)"""

BARS_30MIN_CTE = """
bars_30min AS (
  SELECT symbol, time_bucket(INTERVAL 30 MINUTE, datetime) AS datetime,
         arg_min(open, datetime) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, datetime) AS close, sum(volume) AS volume,
         CAST(coalesce(sum(trade_count), 0) AS BIGINT) AS trade_count, avg(vwap) AS vwap
  FROM clean_bars GROUP BY 1, 2
)"""

CURRENT_NEWS_CTE = """
current_news AS (
  SELECT id, symbol, created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at,
         coalesce(headline, '') AS headline, coalesce(summary, '') AS summary, author, source, url, content
  FROM (SELECT *, row_number() OVER (PARTITION BY id, symbol ORDER BY updated_at DESC) AS k
        FROM news_articles
        WHERE created_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
          AND created_at < TIMESTAMPTZ '2025-11-22 00:00:00+00')
  WHERE k = 1
)"""

SCORED_NEWS_CTE = """
news_tokens AS (
  SELECT id, symbol, lower(unnest(regexp_extract_all(headline, '\\p{L}+'))) AS token FROM current_news
),
news_sums AS (
  SELECT t.id, t.symbol, sum(l.valence) AS s
  FROM news_tokens t JOIN sentiment_lexicon l ON l.token = t.token GROUP BY 1, 2
),
scored_news AS (
  SELECT n.*, coalesce(s.s, 0) / sqrt(coalesce(s.s, 0) * coalesce(s.s, 0) + 15) AS sentiment
  FROM current_news n LEFT JOIN news_sums s USING (id, symbol)
)"""

NEWS_BUCKETS_CTE = """
news_buckets AS (
  SELECT symbol, time_bucket(INTERVAL 30 MINUTE, created_at) AS datetime, count(*) AS news_count,
         avg(length(headline)) AS avg_headline_len, avg(length(summary)) AS avg_summary_len,
         avg(sentiment) AS avg_sentiment
  FROM scored_news GROUP BY 1, 2
)"""


def features_cte(source: str, name: str) -> str:
    """Indicators and label over the bars of ``source``: a recursive scan for the smoothers."""
    return f"""
{name}_seq AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY datetime) - 1 AS rn,
         lag(close) OVER (PARTITION BY symbol ORDER BY datetime) AS prev_close
  FROM {source}
),
{name}_rec AS (
  SELECT symbol, rn, close AS e5, close AS e10, CAST(0 AS DOUBLE) AS g, CAST(0 AS DOUBLE) AS l
  FROM {name}_seq WHERE rn = 0
  UNION ALL
  SELECT s.symbol, s.rn,
         r.e5 + (2.0 / 6.0) * (s.close - r.e5),
         r.e10 + (2.0 / 11.0) * (s.close - r.e10),
         r.g + (1.0 / 14.0) * (greatest(s.close - s.prev_close, 0) - r.g),
         r.l + (1.0 / 14.0) * (greatest(s.prev_close - s.close, 0) - r.l)
  FROM {name}_rec r JOIN {name}_seq s ON s.symbol = r.symbol AND s.rn = r.rn + 1
),
{name} AS (
  SELECT s.symbol, s.datetime, s.open, s.high, s.low, s.close, s.volume, s.trade_count, s.vwap,
         s.close / nullif(s.prev_close, 0) - 1 AS close_pct_change,
         CASE WHEN count(s.close) OVER w5 = 5 THEN avg(s.close) OVER w5 END AS sma_5,
         CASE WHEN count(s.close) OVER w10 = 10 THEN avg(s.close) OVER w10 END AS sma_10,
         CASE WHEN s.rn >= 4 THEN r.e5 END AS ema_5,
         CASE WHEN s.rn >= 9 THEN r.e10 END AS ema_10,
         r.e5 AS ema_5_full, r.e10 AS ema_10_full,
         CASE WHEN r.l = 0 THEN NULL ELSE 100 - 100 / (1 + r.g / r.l) END AS rsi_14,
         lead(s.close) OVER w AS close_next,
         CASE WHEN lead(s.close) OVER w > s.close THEN 1 ELSE 0 END AS target
  FROM {name}_seq s JOIN {name}_rec r ON r.symbol = s.symbol AND r.rn = s.rn
  WINDOW w AS (PARTITION BY s.symbol ORDER BY s.datetime),
         w5 AS (PARTITION BY s.symbol ORDER BY s.datetime ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY s.symbol ORDER BY s.datetime ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)"""


BASE_30MIN_CTE = """
base_30min AS (
  SELECT f.symbol, f.datetime, f.open, f.high, f.low, f.close, f.volume, f.trade_count, f.vwap,
         f.close_pct_change, f.sma_5, f.sma_10, f.ema_5, f.ema_10, f.rsi_14,
         coalesce(n.news_count, 0) AS news_count, coalesce(n.avg_headline_len, 0) AS avg_headline_len,
         coalesce(n.avg_summary_len, 0) AS avg_summary_len, coalesce(n.avg_sentiment, 0) AS avg_sentiment,
         f.close_next, f.target, f.ema_5_full, f.ema_10_full
  FROM feat_30min f LEFT JOIN news_buckets n ON n.symbol = f.symbol AND n.datetime = f.datetime
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",".join(ctes)


BASE_30MIN_CTES = (CLEAN_BARS_CTE, BARS_30MIN_CTE, CURRENT_NEWS_CTE, SCORED_NEWS_CTE, NEWS_BUCKETS_CTE,
                   features_cte("bars_30min", "feat_30min"), BASE_30MIN_CTE)
BASE_1MIN_CTES = (CLEAN_BARS_CTE, features_cte("clean_bars", "feat_1min"))

BAR_COLS = "symbol, datetime, open, high, low, close, volume, trade_count, vwap"
BASE_COLS = BAR_COLS + ", close_pct_change, sma_5, sma_10, ema_5, ema_10, rsi_14"
BASE_30MIN_COLS = BASE_COLS + ", news_count, avg_headline_len, avg_summary_len, avg_sentiment, close_next, target"

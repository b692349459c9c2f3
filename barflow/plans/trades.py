"""Jobs that follow prices after a score or an article: backtest, entry thresholds, news reactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.scalar import ratio_change
from barflow.operators import holdings
from barflow.operators import news as news_ops
from barflow.operators import signals as sig
from barflow.operators import trades as ops
from barflow.operators.asof import FIRST_FROM, LAST_UP_TO, after, attach_nearest
from barflow.plans import sql, tables
from barflow.sources import files, landed

MINUTE = 60_000_000


def _every_trade(spark, data_dir, threshold: float | None) -> DataFrame:
    scores = ops.first_scores(landed.score_log(spark, data_dir)).where(~F.isnan("probability") & F.col("probability").isNotNull())
    if threshold is not None:
        scores = scores.where(F.col("probability") > threshold)
    return ops.simulated_trades(scores, tables.clean_bars(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str, threshold: float = sig.ENTRY_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """Every trade that the live rules would have made: buy on a first score above ``threshold``, sell after half an hour.

    Trades may overlap and cost nothing.  The table is written, replacing earlier output.
    """
    out = _every_trade(spark, data_dir, threshold).select(*ops.SCORE_KEY, "scored_at", "probability", "entry_time", "entry_price", "exit_time",
                                                          "exit_price", "return")
    return files.stored(out, out_dir, "backtest", ["model"])


FIRST_SCORES_CTE = """
first_scores AS (
  SELECT model, granularity, symbol, bar_start AT TIME ZONE 'UTC' AS bar_start, scored_at AT TIME ZONE 'UTC' AS scored_at, probability
  FROM (SELECT *, row_number() OVER (PARTITION BY model, granularity, symbol, bar_start ORDER BY scored_at) AS k FROM score_log)
  WHERE k = 1 AND probability IS NOT NULL AND NOT isnan(probability)
),
entries AS (
  SELECT s.*, b.datetime AS entry_time, b.open AS entry_price
  FROM first_scores s ASOF LEFT JOIN clean_bars b ON b.symbol = s.symbol AND b.datetime >= s.scored_at
),
trades AS (
  SELECT e.*, x.datetime AS exit_time, x.open AS exit_price, x.open / nullif(e.entry_price, 0) - 1 AS "return"
  FROM entries e ASOF LEFT JOIN clean_bars x ON x.symbol = e.symbol AND x.datetime > e.entry_time + INTERVAL 30 MINUTE
)"""

STRATEGY_BACKTEST_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, FIRST_SCORES_CTE) + " SELECT * FROM trades WHERE probability > 0.55"


def position_replay(spark: SparkSession, data_dir: str, threshold: float = sig.ENTRY_THRESHOLD, out_dir: str | None = None) -> DataFrame:
    """The positions that the live rules would have held, with profit and drawdown of each model over all symbols.

    Unlike the single trades of ``strategy_backtest``, buys of a symbol pile up and are sold together.
    """
    positions = holdings.piled_positions(_every_trade(spark, data_dir, threshold))
    return files.stored(holdings.with_drawdown(positions, ["model", "granularity"]), out_dir, "positions_held", ["model"])


POSITION_REPLAY_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, FIRST_SCORES_CTE) + """,
buys AS (
  SELECT model, granularity, symbol, entry_time, any_value(exit_time) AS exit_time, any_value(exit_price) AS exit_price,
         count(*) AS shares, sum(entry_price) AS cost
  FROM trades WHERE probability > 0.55 AND entry_time IS NOT NULL GROUP BY 1, 2, 3, 4
),
followed AS (
  SELECT b.*, n.entry_time AS following
  FROM buys b ASOF LEFT JOIN buys n ON n.model = b.model AND n.granularity = b.granularity AND n.symbol = b.symbol AND n.entry_time > b.exit_time
),
openings AS (
  SELECT * FROM followed f
  WHERE entry_time = (SELECT min(entry_time) FROM buys b WHERE b.model = f.model AND b.granularity = f.granularity AND b.symbol = f.symbol)
  UNION ALL
  SELECT f.* FROM openings o JOIN followed f
    ON f.model = o.model AND f.granularity = o.granularity AND f.symbol = o.symbol AND f.entry_time = o.following
),
positions_held AS (
  SELECT o.model, o.granularity, o.symbol, o.entry_time AS opened_at, o.exit_time AS closed_at, sum(b.shares)::BIGINT AS shares,
         sum(b.cost) AS cost, sum(b.shares) * o.exit_price - sum(b.cost) AS profit
  FROM openings o JOIN buys b ON b.model = o.model AND b.granularity = o.granularity AND b.symbol = o.symbol
   AND b.entry_time >= o.entry_time AND (o.exit_time IS NULL OR b.entry_time <= o.exit_time)
  GROUP BY 1, 2, 3, 4, 5, o.exit_price
),
totals AS (
  SELECT *, CASE WHEN closed_at IS NOT NULL THEN sum(profit) OVER (PARTITION BY model, granularity ORDER BY closed_at) END AS total
  FROM positions_held
)
SELECT *, CASE WHEN closed_at IS NOT NULL
               THEN greatest(0, max(total) OVER (PARTITION BY model, granularity ORDER BY closed_at)) - total END AS drawdown
FROM totals"""


def entry_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ten entry thresholds from 0.50 to 0.95 would have traded and earned, per model and bar size."""
    groups = landed.score_log(spark, data_dir).select("model", "granularity").distinct()
    return ops.threshold_report(_every_trade(spark, data_dir, None), groups)


ENTRY_THRESHOLD_REPORT_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, FIRST_SCORES_CTE) + """,
steps AS (SELECT DISTINCT model, granularity, k / 100.0::DOUBLE AS threshold FROM score_log, range(50, 100, 5) r(k))
SELECT s.model, s.granularity, s.threshold, count(*) FILTER (WHERE t.probability > s.threshold) AS signals,
       count(t."return") FILTER (WHERE t.probability > s.threshold) AS trades,
       count(*) FILTER (WHERE t.probability > s.threshold AND t."return" > 0) AS wins,
       avg(t."return") FILTER (WHERE t.probability > s.threshold) AS mean_return, avg(t."return") AS all_mean_return
FROM steps s LEFT JOIN trades t ON t.model = s.model AND t.granularity = s.granularity GROUP BY 1, 2, 3"""


def _moves(spark, data_dir, measure: Column, minutes: int) -> DataFrame:
    """Price moves around every current article, with one ``measure`` of the article."""
    news = tables.scored_news(spark, data_dir).select("id", "symbol", "created_at", measure)
    around = attach_nearest(news, tables.clean_bars(spark, data_dir), "symbol", "datetime", ["open", "close"], {
        "before": (after("created_at", -MINUTE), LAST_UP_TO), "after": (after("created_at", minutes * MINUTE), FIRST_FROM)})
    return around.select(*news.columns, F.col("before.datetime").alias("before_time"), F.col("before.close").alias("price_before"),
                         F.col("after.datetime").alias("after_time"), F.col("after.open").alias("price_after"),
                         ratio_change(F.col("after.open"), F.col("before.close")).alias("return"))


def news_event_returns(spark: SparkSession, data_dir: str, minutes: int = 30, out_dir: str | None = None) -> DataFrame:
    """Each article's price move from the last bar that had ended by publication to the first bar ``minutes`` after it.

    No price printed after publication enters ``price_before``.  Articles on symbols without such bars keep their row.
    """
    return files.stored(_moves(spark, data_dir, F.col("sentiment"), minutes), out_dir, "news_event_returns", ["symbol"])


NEWS_MOVES_CTE = """
news_moves AS (
  SELECT n.id, n.symbol, n.created_at, n.sentiment, n.headline, b.datetime AS before_time, b.close AS price_before, a.datetime AS after_time,
         a.open AS price_after, a.open / nullif(b.close, 0) - 1 AS "return"
  FROM scored_news n
  ASOF LEFT JOIN clean_bars b ON b.symbol = n.symbol AND b.datetime <= n.created_at - INTERVAL 1 MINUTE
  ASOF LEFT JOIN clean_bars a ON a.symbol = n.symbol AND a.datetime >= n.created_at + INTERVAL 30 MINUTE
)"""

NEWS_EVENT_RETURNS_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, sql.CURRENT_NEWS_CTE, sql.SCORED_NEWS_CTE, NEWS_MOVES_CTE) + """
SELECT * EXCLUDE headline FROM news_moves"""


def headline_word_returns(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """How prices moved after headlines with each word, per split of time, beside the word's value in the sentiment lexicon.

    A word that moves prices one way in every split, but is missing from the lexicon or valued the other way, asks for a change there.
    """
    words = F.array_distinct(news_ops.headline_tokens("headline")).alias("words")
    return news_ops.word_returns(_moves(spark, data_dir, words, minutes), landed.sentiment_lexicon(spark, data_dir))


HEADLINE_WORD_RETURNS_SQL = sql.with_ctes(sql.CLEAN_BARS_CTE, sql.CURRENT_NEWS_CTE, sql.SCORED_NEWS_CTE, NEWS_MOVES_CTE) + """,
words AS (
  SELECT unnest(list_distinct(list_transform(regexp_extract_all(headline, '\\p{L}+'), lambda w: lower(w)))) AS word, "return" AS r,
         CASE WHEN created_at <= TIMESTAMP '2023-12-31' THEN 'train' WHEN created_at <= TIMESTAMP '2024-12-31' THEN 'val' ELSE 'test' END AS split
  FROM news_moves WHERE "return" IS NOT NULL
)
SELECT word, split, count(*) AS articles, avg(r) AS mean_return,
       CASE WHEN min(r) < max(r) THEN avg(r) / (stddev_samp(r) / sqrt(count(*))) END AS t, any_value(valence) AS valence
FROM words LEFT JOIN sentiment_lexicon ON token = word GROUP BY 1, 2"""

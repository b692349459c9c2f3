"""News versions, headline sentiment and per-bucket news measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.scalar import bucket_start, text_length, time_split
from barflow.operators.joins import sized_broadcast
from barflow.schemas import NEWS_COLUMNS, NEWS_MEASURES

# VADER-style normalisation constant: sentiment = s / sqrt(s * s + 15).
SENTIMENT_ALPHA = 15.0

# A token is a maximal run of Unicode letters.
TOKEN_PATTERN = r"\p{L}+"


def current_versions(news: DataFrame, columns=NEWS_COLUMNS, fill_text: bool = True) -> DataFrame:
    """The latest version (greatest ``updated_at``) of each article and tagged symbol.

    Rows with equal ``(id, symbol, updated_at)`` are identical copies, so the
    maximum is unique.  The aggregate is partial on the map side.  Missing
    headline and summary become ``""`` when ``fill_text`` is set.
    """
    rest = [c for c in columns if c not in ("id", "symbol")]
    latest = (news.groupBy("id", "symbol")
              .agg(F.max_by(F.struct(*rest), "updated_at").alias("_v"))
              .select("id", "symbol", *[F.col(f"_v.{c}").alias(c) for c in rest]))
    if fill_text:
        latest = latest.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in ("headline", "summary")
                                     if c in columns})
    return latest.select(*columns)


def headline_tokens(c) -> F.Column:
    """Lower-cased letter runs of a text; empty for missing text."""
    runs = F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return F.transform(runs, lambda t: F.lower(t))


def score_headlines(news: DataFrame, lexicon: DataFrame, key=("id", "symbol"),
                    text: str = "headline") -> DataFrame:
    """Add ``sentiment`` in (-1, 1): ``s / sqrt(s^2 + 15)`` with ``s`` the summed valence.

    Every token occurrence that equals a lexicon token adds its valence; other
    tokens add 0, and a text without matches scores 0.  Tokens are exploded
    per row and joined to the lexicon (broadcast when it is small), then summed
    per key; ``news`` is expected to be unique on ``key``.
    """
    key = list(key)
    tokens = news.select(*key, F.explode(headline_tokens(text)).alias("token"))
    lex = sized_broadcast(lexicon.select("token", "valence"))
    sums = (tokens.join(lex, "token")
            .groupBy(*key).agg(F.sum("valence").alias("_s")))
    s = F.coalesce(F.col("_s"), F.lit(0.0))
    return (news.join(sums, key, "left")
            .withColumn("sentiment", s / F.sqrt(s * s + F.lit(SENTIMENT_ALPHA)))
            .drop("_s"))


def news_buckets(scored: DataFrame, seconds: int = 1800) -> DataFrame:
    """Count and mean text lengths and sentiment per symbol and publication bucket.

    Lengths count code points of the filled texts, so an empty headline counts
    as one article of length 0.
    """
    return (scored.withColumn("datetime", bucket_start("created_at", seconds))
            .groupBy("symbol", "datetime")
            .agg(F.count(F.lit(1)).alias("news_count"),
                 F.avg(text_length("headline")).cast("double").alias("avg_headline_len"),
                 F.avg(text_length("summary")).cast("double").alias("avg_summary_len"),
                 F.avg("sentiment").alias("avg_sentiment"))
            .select("symbol", "datetime", *NEWS_MEASURES))


def word_returns(moves: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Mean ``return`` and its t value for each of the ``words`` and each split, with the word's ``valence`` in the lexicon.

    Rows without a return do not count.  ``t`` is null for a single article and where all returns are equal.
    """
    each = moves.where(F.col("return").isNotNull()).select(F.explode("words").alias("word"), time_split("created_at").alias("split"), "return")
    error = F.stddev_samp("return") / F.sqrt(F.count("*"))
    measured = each.groupBy("word", "split").agg(
        F.count("*").alias("articles"), F.avg("return").alias("mean_return"),
        F.when(F.min("return") < F.max("return"), F.try_divide(F.avg("return"), error)).alias("t"))
    return measured.join(sized_broadcast(lexicon.select(F.col("token").alias("word"), "valence")), "word", "left")


def join_news(bars: DataFrame, buckets: DataFrame) -> DataFrame:
    """Left-join news measures onto bars by exact bucket start; bars without news get 0."""
    if buckets is None:
        return bars.withColumns({"news_count": F.lit(0).cast("long"),
                                 **{c: F.lit(0.0) for c in NEWS_MEASURES[1:]}})
    return (bars.join(buckets, ["symbol", "datetime"], "left")
            .withColumns({"news_count": F.coalesce("news_count", F.lit(0)).cast("long"),
                          **{c: F.coalesce(c, F.lit(0.0)) for c in NEWS_MEASURES[1:]}}))

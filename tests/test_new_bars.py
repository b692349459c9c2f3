"""A stored feature table that is extended against one built afresh, and the ledger of set-aside bars."""

import math
import random

import pytest
from pyspark.sql import functions as F

from barflow.operators import features as feat
from barflow.plans import scoring
from barflow.schemas import BAR_COLUMNS, MINUTE_BARS

LAYOUT = "symbol string, minute long, open double, high double, low double, close double, volume double, trade_count long, vwap double"


def bars_of(spark, rows):
    return spark.createDataFrame(rows, LAYOUT).withColumn("datetime", F.timestamp_seconds(F.col("minute") * 60)).select(*BAR_COLUMNS)


def made_bars():
    """Made-up prices: a long series, one that was silent for months, one that starts late and one that ended."""
    rng, rows = random.Random(3), []
    spans = {"LONG": range(0, 90_000, 37), "SILENT": [*range(0, 900, 7), *range(300_000, 300_050)], "LATE": range(299_990, 300_040), "ENDED": range(0, 500, 9)}
    for symbol, minutes in spans.items():
        price = 50.0
        for m in [*minutes, *(range(299_000, 300_100, 13) if symbol == "LONG" else [])]:
            price = round(price * math.exp(rng.gauss(0, 0.01)), 2)
            rows.append((symbol, m, price, price + 1, price - 1, price, 10.0, 3, price))
    return rows


def as_rows(df):
    columns = [*BAR_COLUMNS, *feat.BASE_OUT, "close_next", "target"]
    return {(r["symbol"], r["datetime"]): tuple(r)[2:] for r in df.select(*columns).collect()}


def test_extending_equals_building_afresh_and_repeats_change_nothing(spark, tmp_path):
    rows = made_bars()
    cuts = [0, 40_000, 299_995, 300_020, 400_000]
    table = scoring.feature_table(spark, str(tmp_path))
    scoring.start_feature_table(spark, bars_of(spark, [r for r in rows if r[1] < cuts[1]]), str(tmp_path))
    for low, high in [*zip(cuts[1:], cuts[2:]), (cuts[-2], cuts[-1])]:
        fresh = scoring.extend_features(table, bars_of(spark, [r for r in rows if low <= r[1] < high]))
        assert fresh.count() == sum(low <= r[1] < high for r in rows)
    found, want = as_rows(table.read()), as_rows(feat.base_features(bars_of(spark, rows)))
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values, nan_ok=True), key
    assert scoring.extend_features(table, bars_of(spark, rows).limit(0)).count() == 0


def test_ledger_keeps_the_first_batch(spark, tmp_path):
    from barflow.streaming.jobs import StreamState, folder_stream, stream_quarantine

    def land(name, rows):
        made = spark.createDataFrame(rows, "symbol string, minute long, close double").select(
            "symbol", F.timestamp_seconds(F.col("minute") * 60).alias("timestamp"), F.lit(1.0).alias("open"), F.lit(1.0).alias("high"), F.lit(1.0).alias("low"),
            "close", F.lit(0.0).alias("volume"), F.lit(None).cast("long").alias("trade_count"), F.lit(float("nan")).alias("vwap"))
        made.select(*MINUTE_BARS.fieldNames()).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")

    def ledger(state):
        found = stream_quarantine(spark, folder_stream(spark, f"{tmp_path}/bars", "minute_bars"), StreamState(f"{tmp_path}/{state}"))
        return {(r["symbol"], r["datetime"].minute): (r["batch_id"], r["reason"], math.isnan(r["vwap"])) for r in found.collect()}

    land("bars", [("A", 1, None), ("A", 1, None), ("A", 2, 5.0), ("B", 3, float("nan"))])
    first = ledger("state")
    assert first == {("A", 1): (0, "null_close", True)}
    land("bars", [("A", 1, None), ("C", 4, None)])
    assert ledger("state") == first | {("C", 4): (1, "null_close", True)}
    assert ledger("state") == first | {("C", 4): (1, "null_close", True)}
    assert ledger("afresh").keys() == {("A", 1), ("C", 4)}


def test_ledger_of_landed_bars(spark, data_root):
    from barflow.streaming.jobs import STREAMING_QUARANTINE_SQL, streaming_quarantine
    from oracle import compare

    compare(streaming_quarantine(spark, f"{data_root}/odd").drop("batch_id"), STREAMING_QUARANTINE_SQL, f"{data_root}/odd", ["symbol", "datetime"])

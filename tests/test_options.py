"""Time columns of other names, returns over gaps, and the newest rows among repeated deliveries."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from barflow.operators.bars import with_datetime
from barflow.operators.peers import peer_features
from barflow.operators.signals import newest_deliveries

START = datetime(2024, 1, 2, 15, tzinfo=timezone.utc)


@pytest.mark.parametrize("name", ["datetime", "date", "timestamp"])
def test_time_column_is_found_and_parsed(spark, name):
    rows = spark.createDataFrame([("2024-01-02 15:00:00",), ("2024-01-02T16:00:00+01:00",)], [name])
    assert {r.datetime for r in with_datetime(rows).select(F.unix_seconds("datetime").alias("datetime")).collect()} == {int(START.timestamp())}


def test_table_without_time_is_refused(spark):
    with pytest.raises(ValueError, match="no time column"):
        with_datetime(spark.range(1))


def test_peer_returns_with_and_without_filled_gaps(spark):
    closes = {"A": [1.0, 1.0, 1.0, 1.0, 1.0], "B": [10.0, 20.0, None, 30.0, 60.0]}
    bars = spark.createDataFrame([(s, START + timedelta(minutes=i), c) for s, values in closes.items() for i, c in enumerate(values) if c],
                                 "symbol string, datetime timestamp, close double")
    pairs = spark.createDataFrame([("A", "B")], "symbol string, peer string")
    for fill, expected in ((True, [None, 1.0, 0.0, 0.5, 1.0]), (False, [None, 1.0, None, None, 1.0])):
        assert [r.peer_return for r in peer_features(bars, pairs, fill=fill).orderBy("datetime").collect()] == expected


def test_copies_do_not_push_out_older_bars(spark):
    rows = [("A", START + timedelta(minutes=i), None if i == 5 else float(i)) for i in range(8) for _ in range(1 + 3 * (i > 5))]
    landed = spark.createDataFrame(rows, "symbol string, timestamp timestamp, close double")
    newest = newest_deliveries(landed, "2024-01-02 15:06:30", 3)
    assert sorted(r.close for r in newest.collect()) == [3.0, 4.0, 6.0, 6.0, 6.0, 6.0]

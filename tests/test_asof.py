"""Nearest rows in time against a search through all rows, on made-up prices."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from barflow.operators.asof import FIRST_FROM, LAST_UP_TO, after, attach_nearest


@pytest.mark.parametrize("block_seconds", [10, 100, 86_400])
def test_equals_a_search_through_all_rows(spark, block_seconds):
    rng = random.Random(1)
    times = {s: sorted(rng.sample(range(2000), n)) for s, n in (("A", 150), ("B", 1), ("C", 20))}
    rows = spark.createDataFrame([(s, t, float(t)) for s in times for t in times[s]], "symbol string, t long, price double")
    asked = [(k, rng.choice("ABCD"), rng.choice([None, rng.randrange(-50, 2100)])) for k in range(600)]
    events = spark.createDataFrame(asked, "id long, symbol string, t long").withColumn("seen", F.timestamp_seconds("t"))
    found = attach_nearest(events, rows.withColumn("at", F.timestamp_seconds("t")), "symbol", "at", ["price"], {
        "before": (after("seen", -3_000_000), LAST_UP_TO), "next": (F.col("seen"), FIRST_FROM)}, block_seconds * 1_000_000)
    got = {r["id"]: (r["before"] and r["before"]["price"], r["next"] and r["next"]["price"]) for r in found.collect()}
    want = {}
    for k, s, t in asked:
        known = times.get(s, [])
        low, high = (0, len(known)) if t is None else (bisect_right(known, t - 3), bisect_left(known, t))
        want[k] = (float(known[low - 1]) if low else None, float(known[high]) if high < len(known) else None)
    assert got == want


def test_no_rows_or_no_events(spark):
    rows = spark.createDataFrame([("A", 1.0)], "symbol string, price double").withColumn("at", F.timestamp_seconds(F.lit(5)))
    wanted = {"next": (F.col("at"), FIRST_FROM)}
    assert attach_nearest(rows.limit(0), rows, "symbol", "at", ["price"], wanted).count() == 0
    alone = attach_nearest(rows, rows.limit(0), "symbol", "at", ["price"], wanted).collect()
    assert len(alone) == 1 and alone[0]["next"] is None

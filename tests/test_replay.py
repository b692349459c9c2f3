"""Live snapshots replayed at every past bar."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from barflow.operators.features import replayed_snapshots
from barflow.operators.signals import SNAPSHOT_FEATURES, latest_bars, snapshot_features
from barflow.schemas import BARS

START = datetime(2024, 3, 1, 14, tzinfo=timezone.utc)


def test_replay_equals_the_live_job_at_each_bar(spark):
    """Includes rises only, bars without volume and a symbol with few bars."""
    rng = random.Random(5)
    rows, times = [], [START + timedelta(minutes=7 * i) for i in range(60)]
    for symbol, n in (("A", 60), ("B", 3)):
        price = 50.0
        for i, t in enumerate(times[:n]):
            price += rng.random() if 20 <= i < 34 else rng.uniform(-1, 1)
            rows.append((symbol, t, price, price, price, price, float(rng.choice([0, 100, 250])), 5, None if i % 9 == 0 else price + 0.1))
    fields = [f.name for f in BARS.fields]
    order = ["symbol", "datetime", "open", "high", "low", "close", "volume", "trade_count", "vwap"]
    bars = spark.createDataFrame([tuple(r[order.index(c)] if c != "trade_count" else r[7] for c in fields) for r in rows], BARS)
    got = {(r.symbol, r.datetime): r for r in replayed_snapshots(bars, 10).collect()}
    for i in (0, 1, 5, 12, 29, 31, 33, 36, 59):
        as_of = times[i].strftime("%Y-%m-%d %H:%M:%S")
        live = {r.symbol: r for r in snapshot_features(latest_bars(bars, as_of, 10)).collect()}
        moment = bars.where(f"datetime = timestamp_micros({int(times[i].timestamp())}000000)").select("symbol", "datetime").collect()
        for symbol, t in moment:
            assert ((symbol, t) in got) == (symbol in live)
            if symbol in live:
                assert [got[symbol, t][c] for c in SNAPSHOT_FEATURES] == pytest.approx([live[symbol][c] for c in SNAPSHOT_FEATURES], rel=1e-9)

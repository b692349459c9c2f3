"""Positions that pile up from trades."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from barflow.operators.holdings import chain, piled_positions, with_drawdown

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
TRADE = ("model string, granularity string, symbol string, entry_time timestamp, entry_price double, exit_time timestamp, "
         "exit_price double")


@pytest.mark.parametrize("blocks", [(), (50,), (20, 100, 400)])
def test_chain_meets_the_same_steps_with_any_blocks(spark, blocks):
    rng = random.Random(3)
    rows, expected = [], set()
    for series in ("a", "b"):
        at = sorted(rng.sample(range(1000), 300))
        following = {t: next((u for u in at if u > t + rng.randrange(1, 60)), None) for t in at}
        rows += [(series, t, u) for t, u in following.items()]
        t = at[0]
        while t is not None:
            expected.add((series, t))
            t = following[t]
    met = chain(spark.createDataFrame(rows, "series string, at long, next long"), blocks).collect()
    assert sorted(map(tuple, met)) == sorted(expected)


def test_buys_join_until_the_first_one_is_sold(spark):
    def at(minutes):
        return None if minutes is None else START + timedelta(minutes=minutes)

    trades = [(0, 10.0, 31, 12.0), (5, 11.0, 36, 9.0), (31, 12.0, 62, 8.0), (32, 8.0, 63, 7.0), (2000, 5.0, None, None),
              (2001, 6.0, None, None), (None, None, None, None)]
    rows = [("m", "1Min", "S", at(a), p, at(b), q) for a, p, b, q in trades]
    held = with_drawdown(piled_positions(spark.createDataFrame(rows, TRADE)), ["model", "granularity"]).orderBy("opened_at").collect()
    assert [(r.shares, r.cost, r.profit, r.total, r.drawdown) for r in held] == [
        (3, 33.0, 3.0, 3.0, 0.0), (1, 8.0, -1.0, 2.0, 1.0), (2, 11.0, None, None, None)]
    assert not piled_positions(spark.createDataFrame([], TRADE)).collect()

"""What jobs write replaces what it should, reads back as it was, and misses no landed row."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from barflow.plans import bars, features, live
from barflow.schemas import BARS
from barflow.sources import files
from barflow.streaming import jobs
from test_streaming import BAR_ARROW

LATE = datetime(2026, 6, 29, 15, tzinfo=timezone.utc)


def land(folder, symbols, parts=1):
    """Invented bars after every default date, stored as a folder of part files."""
    path = folder / "minute_bars.parquet"
    path.mkdir(parents=True)
    for k in range(parts):
        rows = [(s, LATE + timedelta(minutes=10 * k + m), 1.0, 2.0, 0.5, 1.5, 10.0, 3, 1.2) for s in symbols for m in range(10)]
        columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), BAR_ARROW)]
        pq.write_table(pa.Table.from_arrays(columns, schema=BAR_ARROW), path / f"part-{k}.parquet")
    return str(folder)


def test_live_bars_have_no_fixed_end(spark, tmp_path):
    data = land(tmp_path, ["A"])
    assert live.latest_bars(spark, data, as_of="2026-06-30 00:00:00").count() == 10


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    data = land(tmp_path / "landed", ["A", "B"], parts=3)
    assert jobs.streaming_bar_ingest(spark, data, str(tmp_path / "state")).count() == 60


def test_rerun_replaces_all_symbols_and_keeps_their_names(spark, tmp_path):
    data = land(tmp_path / "landed", ["0700", "B"])
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out = str(tmp_path / "out")
        both = bars.ingest_minute_bars(spark, data, end="2027-01-01", out_dir=out)
        assert {r.symbol for r in both.select("symbol").distinct().collect()} == {"0700", "B"}
        one = bars.ingest_minute_bars(spark, data, symbols=["0700"], end="2027-01-01", out_dir=out)
        assert {r.symbol for r in one.select("symbol").distinct().collect()} == {"0700"}
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_cycle_without_intents_replaces_its_earlier_ones(spark, tmp_path):
    intents = spark.createDataFrame([("entry", "A"), ("entry", "B")], "kind string, symbol string")
    live.write_intents(intents, str(tmp_path), "2025-06-30 21:00:00")
    live.write_intents(intents.limit(1), str(tmp_path), "2025-06-30 21:05:00")
    live.write_intents(intents.where("false"), str(tmp_path), "2025-06-30 21:00:00")
    kept = spark.read.parquet(f"{tmp_path}/intents")
    assert kept.count() == 1 and "cycle" in kept.columns


def test_cycles_go_on_at_the_first_unfinished_one(spark, tmp_path, data_root, monkeypatch):
    data, times = f"{data_root}/sf0.001", ["2025-06-30 20:00:00", "2025-06-30 21:00:00"]
    live.live_order_cycle(spark, data, times[0], str(tmp_path))
    ran, cycle = [], live.live_order_cycle
    monkeypatch.setattr(live, "live_order_cycle", lambda s, d, t, o: (ran.append(t), cycle(s, d, t, o)))
    live.live_order_cycles(spark, data, times, str(tmp_path))
    assert ran == times[1:]
    assert spark.read.parquet(f"{tmp_path}/intents").select("cycle").distinct().count() == 2


def test_csv_copy_tells_empty_from_missing(spark, tmp_path):
    rows = [("", 1), (None, 2), (" a,\"b\"\n", 3)]
    df = spark.createDataFrame(rows, "text string, n int")
    files.write_csv(df, str(tmp_path / "copy"))
    assert sorted(map(tuple, files.read_csv(spark, str(tmp_path / "copy"), df.schema).collect()), key=lambda r: r[1]) == rows

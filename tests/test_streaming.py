"""Streams over several landed files, stopped and restarted, equal the batch jobs."""

from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.operators import bars as bar_ops
from barflow.operators import features as feat
from barflow.operators import merge, news
from barflow.plans import upserts
from barflow.schemas import MINUTE_BARS, MINUTE_FEATURES, NEWS_ARTICLES, POSITIONS
from barflow.streaming import jobs

UTC = timezone.utc
T0 = datetime(2024, 3, 4, 14, 30, tzinfo=UTC)

BAR_ARROW = pa.schema([("symbol", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC")),
                       ("open", pa.float64()), ("high", pa.float64()), ("low", pa.float64()),
                       ("close", pa.float64()), ("volume", pa.float64()), ("trade_count", pa.int64()),
                       ("vwap", pa.float64())])


def bar(sym, minute, close, vwap=1.0):
    close = float(close)
    return (sym, T0 + timedelta(minutes=minute), close, close + 1, close - 1, close, 10.0, 3, vwap)


def deliveries():
    """Made-up deliveries: repeats, a late bar, a missing close and a NaN vwap."""
    first = [bar("A", m, 100 + m) for m in range(0, 40)] + [bar("B", m, 50 + m % 3) for m in range(0, 30)]
    second = [bar("A", m, 100 + m) for m in range(40, 80)] + [bar("A", 5, 105)] + \
        [("B", T0 + timedelta(minutes=31), 1.0, 1.0, 1.0, None, 1.0, None, None)]
    third = [bar("A", 200 + m, 90 + m) for m in range(10)] + [bar("A", 300, 112, float("nan"))] + \
        [bar("B", -300, 49.0)]  # late by five hours, before everything else of B
    return [first, second, third]


def land(folder, i, rows):
    cols = list(zip(*rows))
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, BAR_ARROW)], schema=BAR_ARROW)
    pq.write_table(table, f"{folder}/delivery_{i}.parquet")


def batch_truth(spark, batches):
    raw = spark.createDataFrame([r for b in batches for r in b], MINUTE_BARS)
    return bar_ops.clean_minute_bars(raw)[0]


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def run_in_two_parts(spark, tmp_path, runner):
    landing = tmp_path / "landing"
    landing.mkdir()
    state = jobs.StreamState(str(tmp_path / "state"))
    batches = deliveries()
    for i, b in enumerate(batches[:2]):
        land(landing, i, b)
    runner(jobs.folder_stream(spark, str(landing), "minute_bars"), state)
    land(landing, 2, batches[2])
    # a restart: a new stream over the same folder and the same checkpoint
    out = runner(jobs.folder_stream(spark, str(landing), "minute_bars"), state)
    return out, batch_truth(spark, batches)


def test_bar_ingest_stream_equals_batch_after_restart(spark, tmp_path):
    out, truth = run_in_two_parts(spark, tmp_path, lambda s, st: jobs.stream_bar_ingest(spark, s, st))
    cols = ["symbol", "datetime", "open", "close", "vwap"]
    assert rows(out, cols) == rows(truth, cols)


def test_a_backlog_of_small_files_is_merged_in_one_batch(spark, tmp_path):
    landing = tmp_path / "minute_bars.parquet"
    landing.mkdir()
    for i, b in enumerate(deliveries()):
        land(landing, i, b)
    state = jobs.StreamState(str(tmp_path / "state"))
    out = jobs.stream_bar_ingest(spark, jobs.landed_stream(spark, str(tmp_path), "minute_bars"), state)
    cols = ["symbol", "datetime", "open", "close", "vwap"]
    assert rows(out, cols) == rows(batch_truth(spark, deliveries()), cols)
    assert [p.name for p in (tmp_path / "state" / "quarantine").iterdir()] == ["batch=0"]


def test_resample_stream_updates_buckets_for_late_bars(spark, tmp_path):
    out, truth = run_in_two_parts(spark, tmp_path, lambda s, st: jobs.stream_bar_resample(spark, s, st))
    cols = ["symbol", "datetime", "open", "high", "low", "close", "volume", "trade_count", "vwap"]
    assert rows(out, cols) == rows(bar_ops.resample_bars(truth), cols)


def test_feature_stream_recomputes_after_late_bar(spark, tmp_path):
    out, truth = run_in_two_parts(spark, tmp_path, lambda s, st: jobs.stream_bar_features(spark, s, st))
    want = feat.base_features(truth, label=False)
    cols = ["symbol", "datetime", "ema_5", "rsi_14", "sma_10"]

    def rounded(df):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows(df, cols)]

    assert rounded(out) == rounded(want)


def test_feature_stream_resumes_across_long_silences(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    state = jobs.StreamState(str(tmp_path / "state"))
    day = 24 * 60
    # made-up deliveries: S trades a few bars, then nothing for 40 days; later a bar lands between
    # the two stretches, and a second symbol arrives that was never seen before
    batches = [[bar("S", m, 100 + m % 5) for m in range(12)],
               [bar("S", 40 * day + m, 90 + m % 3) for m in range(15)],
               [bar("S", 20 * day, 95.5), bar("S", 40 * day + 15, 91.0), bar("Q", 40 * day, 7.0)]]
    out = None
    for i, b in enumerate(batches):
        land(landing, i, b)
        out = jobs.stream_bar_features(spark, jobs.folder_stream(spark, str(landing), "minute_bars"), state)
    want = feat.base_features(batch_truth(spark, batches), label=False)
    cols = ["symbol", "datetime", "close_pct_change", "sma_5", "sma_10", "ema_5", "ema_10", "rsi_14"]

    def rounded(df):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows(df, cols)]

    assert rounded(out) == rounded(want)


def test_replayed_batch_is_idempotent(spark, tmp_path):
    state = jobs.StreamState(str(tmp_path / "state"))
    bars = jobs.bars_table(spark, state)
    raw = spark.createDataFrame(deliveries()[0], MINUTE_BARS)
    for _ in range(2):
        jobs._merge_bars(bars, None, raw, 0)
    assert bars.read().count() == batch_truth(spark, deliveries()[:1]).count()


def test_news_versions_never_go_back(spark, tmp_path):
    t = datetime(2024, 3, 4, 15, 0, tzinfo=UTC)
    base = dict(content=None, author=None, source="wire", url="u", symbols=["A"], images=[])
    # made-up articles: version 2 arrives before version 1 of article 1
    rows_ = [
        dict(id=1, symbol="A", created_at=t, updated_at=t + timedelta(hours=2), headline="Second", summary=None, **base),
        dict(id=2, symbol="A", created_at=t, updated_at=t, headline=None, summary="s", **base),
        dict(id=1, symbol="A", created_at=t, updated_at=t + timedelta(hours=1), headline="First", summary=None, **base),
        dict(id=1, symbol="A", created_at=t, updated_at=t + timedelta(hours=2), headline="Second", summary=None, **base),
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in NEWS_ARTICLES.fields) for r in rows_], NEWS_ARTICLES)
    table = upserts.news_store(spark, str(tmp_path))
    for i, r in enumerate(df.collect()):
        one = spark.createDataFrame([r], NEWS_ARTICLES)
        table.merge(merge.news_delivery(one), i,
                    lambda stored, changes: merge.upsert(stored, changes, merge.NEWS_KEY, ("updated_at",)))
    got = {(r.id, r.headline, r.summary) for r in table.read().collect()}
    assert got == {(1, "Second", ""), (2, "", "s")}
    batch = news.current_versions(df)
    assert {(r.id, r.headline) for r in batch.collect()} == {(1, "Second"), (2, "")}


def test_delivery_batches_are_consecutive_and_near_equal(spark, tmp_path, data_root):
    path = f"{data_root}/sf0.01/minute_bars.parquet"
    tagged = merge.with_delivery_batches(spark, path, MINUTE_BARS)
    sizes = sorted(r["count"] for r in tagged.groupBy("_batch").count().collect())
    assert len(sizes) == 10 and sizes[-1] - sizes[0] <= 1


def test_a_delivery_batch_reads_only_its_own_files(spark, tmp_path):
    made_up = [bar("A", m, 100 + m) for m in range(50)]
    (tmp_path / "landed").mkdir()
    for k in range(5):
        land(tmp_path / "landed", k, made_up[10 * k:10 * k + 10])
    batches = merge.with_delivery_batches(spark, str(tmp_path / "landed"), MINUTE_BARS, batches=4)
    minutes = [[(r.timestamp - T0.replace(tzinfo=None)).seconds // 60 for r in batches.where(f"_batch = {b}").sort("timestamp").collect()]
               for b in range(4)]
    assert minutes == [list(range(13)), list(range(13, 25)), list(range(25, 38)), list(range(38, 50))]
    plan = batches.where("_batch = 2")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1


def test_a_batch_commits_only_its_own_rows(spark, tmp_path):
    table = upserts.bars_store(spark, str(tmp_path))
    made_up = [[bar("A", 1440 * day + k, 10 * k) for day in range(3)] + [bar("A", 0, 7 + k)] for k in range(1, 6)]
    for version, delivery in enumerate(made_up):
        table.merge(merge.clean_bar_delivery(spark.createDataFrame(delivery, MINUTE_BARS))[0], version,
                    lambda stored, changes: merge.upsert(stored, changes, merge.BAR_KEY))
        assert spark.read.parquet(f"{tmp_path}/bars/staged/batch={version}").count() == 4
    found = {r.datetime: r.close for r in table.read().collect()}
    assert len(found) == 16 and found[min(found)] == 12.0  # the minute delivered by each batch has its last value


@pytest.mark.parametrize("resume_after", [3])
def test_upsert_resumes_at_first_uncommitted_batch(spark, tmp_path, data_root, resume_after):
    folder = f"{data_root}/sf0.01"
    state = str(tmp_path / "upsert")
    path = f"{folder}/minute_bars.parquet"
    batches = merge.with_delivery_batches(spark, path, MINUTE_BARS)
    table = upserts.bars_store(spark, state)
    upserts.merge_deliveries(batches, table, lambda b: merge.clean_bar_delivery(b)[0], merge.BAR_KEY,
                             count=resume_after)
    assert table.latest_version() == resume_after - 1
    full = upserts.upsert_minute_bars(spark, folder, state_dir=state)
    assert table.latest_version() == 9
    truth = bar_ops.clean_minute_bars(spark.read.schema(MINUTE_BARS).parquet(path))[0]
    assert full.count() == truth.count() == full.join(truth, ["symbol", "datetime"]).count()


def test_batch_merge_stopped_after_commit_is_finished_on_reopen(spark, tmp_path):
    state = str(tmp_path / "upsert")
    table = upserts.bars_store(spark, state)
    first, second = (merge.clean_bar_delivery(spark.createDataFrame(b, MINUTE_BARS))[0] for b in deliveries()[:2])

    def combine(stored, changes):
        return merge.upsert(stored, changes, merge.BAR_KEY)

    table.merge(first, 0, combine)

    def stop(version, parts=None):
        raise RuntimeError("stopped between commit and apply")

    table._apply = stop
    with pytest.raises(RuntimeError):
        table.merge(second, 1, combine)
    reopened = upserts.bars_store(spark, state)
    assert reopened.latest_version() == 1
    cols = ["symbol", "datetime", "close", "vwap"]
    assert rows(reopened.read(), cols) == rows(batch_truth(spark, deliveries()[:2]), cols)


NEWS_ARROW = pa.schema([("id", pa.int64()), ("symbol", pa.string()), ("created_at", pa.timestamp("us", tz="UTC")),
                        ("updated_at", pa.timestamp("us", tz="UTC")), ("headline", pa.string()),
                        ("summary", pa.string()), ("content", pa.string()), ("author", pa.string()),
                        ("source", pa.string()), ("url", pa.string()), ("symbols", pa.list_(pa.string())),
                        ("images", pa.list_(pa.struct([("size", pa.string()), ("url", pa.string())])))])


def article(i, sym, minute, version, headline, summary=None):
    t = T0 + timedelta(minutes=minute)
    return dict(id=i, symbol=sym, created_at=t, updated_at=t + timedelta(hours=version), headline=headline,
                summary=summary, content=None, author=None, source="wire", url="u", symbols=[sym], images=[])


def test_news_bucket_stream_applies_each_delivery_once(spark, tmp_path, data_root):
    from barflow.sources import landed
    # made-up headlines: new versions, a stale version arriving late, an exact copy and missing texts
    batches = [[article(1, "A", 0, 1, "Strong gains ahead"), article(2, "A", 5, 1, None, "s"),
                article(3, "B", 40, 1, "Weak outlook")],
               [article(1, "A", 0, 2, "Losses loom", "x"), article(4, "A", 70, 1, "Great quarter"),
                article(2, "A", 5, 1, None, "s")],
               [article(1, "A", 0, 0, "Stale first draft"), article(3, "B", 40, 3, "Strong recovery"),
                article(5, "B", 41, 1, "")]]
    landing = tmp_path / "landing"
    landing.mkdir()
    lexicon = landed.sentiment_lexicon(spark, f"{data_root}/sf0.001")
    state = jobs.StreamState(str(tmp_path / "state"))
    for i, b in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(b, schema=NEWS_ARROW), f"{landing}/delivery_{i}.parquet")
        out = jobs.stream_news_buckets(spark, jobs.folder_stream(spark, str(landing), "news_articles"), lexicon, state)
    everything = spark.createDataFrame([tuple(r[f.name] for f in NEWS_ARTICLES.fields) for b in batches for r in b],
                                       NEWS_ARTICLES)
    want = news.news_buckets(news.score_headlines(news.current_versions(everything), lexicon))
    cols = ["symbol", "datetime", "news_count", "avg_headline_len", "avg_summary_len", "avg_sentiment"]

    def rounded(df):
        return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows(df, cols)]

    assert rounded(out) == rounded(want)

    # every batch replayed (a new checkpoint over the same tables) changes nothing
    class Replay(jobs.StreamState):
        @property
        def checkpoint(self):
            return str(tmp_path / "replay-checkpoint")

    again = jobs.stream_news_buckets(spark, jobs.folder_stream(spark, str(landing), "news_articles"), lexicon,
                                     Replay(state.root))
    assert rounded(again) == rounded(want)


def test_live_trading_scores_each_new_bar_and_sells_each_position_once(spark, tmp_path):
    from barflow.operators import models as mdl
    # a model fitted on made-up rows, saved as the training jobs save theirs
    fitted = [tuple(float((i * k) % 7) for k in range(1, 14)) + (i % 2,) for i in range(60)]
    train = spark.createDataFrame(fitted, ", ".join(f"{c} double" for c in MINUTE_FEATURES) + ", target int")
    model = mdl.fit(mdl.logistic(60), train, MINUTE_FEATURES)
    mdl.save_artefact(str(tmp_path / "model"), mdl.Selection(model, list(MINUTE_FEATURES), ()), None, None)

    def price(m):
        return 100 + (m * 7) % 5

    # made-up deliveries: the second repeats a bar and brings one that is late
    batches = [[bar("A", m, price(m)) for m in range(0, 30) if m != 20],
               [bar("A", m, price(m)) for m in (20, 25, 30, 31)], [bar("A", 50, price(50)), bar("B", 50, 9)]]
    first = batches[0][0][1]
    opened = [(1, first - timedelta(days=1)), (2, first), (3, first + timedelta(days=1)), (4, None)]
    positions = spark.createDataFrame([(a, "A", 2.0, "long", 1.0, t, "us_equity") for a, t in opened], POSITIONS)
    landing = tmp_path / "landing"
    landing.mkdir()
    want, seen = {}, []
    for i, batch in enumerate(batches):
        land(landing, i, batch)
        out = jobs.stream_live_trading(spark, jobs.folder_stream(spark, str(landing), "minute_bars"), positions,
                                       str(tmp_path / "model"), jobs.StreamState(str(tmp_path / "state")), threshold=0.0)
        new = {(r[0], r[1]) for r in batch} - {(r[0], r[1]) for r in seen}
        seen += batch
        known = feat.base_features(batch_truth(spark, [seen]), label=False)
        for r in mdl.score(model, known, MINUTE_FEATURES).collect():
            if (r.symbol, r.datetime.replace(tzinfo=UTC)) in new and r.probability is not None:
                want[r.symbol, r.datetime] = r.probability
    got = out.collect()
    entries = [(r.symbol, r.bar_start) for r in got if r.kind == "entry"]
    assert len(entries) == len(set(entries)) and set(entries) == set(want) and len(want) > 15
    assert all(abs(r.probability - want[r.symbol, r.bar_start]) < 1e-9 for r in got if r.kind == "entry")
    assert sorted((r.account, r.batch_id) for r in got if r.kind == "exit") == [(1, 0), (2, 1)]

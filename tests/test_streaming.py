"""Streaming jobs reach the batch result, and a rerun from the checkpoint changes nothing."""

import glob
import os
import shutil
import tempfile

import pytest

from rankcast.plans import snapshots
from rankcast.session import STATE_STORE
from rankcast.streaming import feeds, versions

from .reference import rows


@pytest.fixture(autouse=True)
def state_on_disk(spark):
    """Streams keep their state as they do in a session of the library's own."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    yield
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")


def _copy_feed(src_dir):
    # A private landing folder, so new files can be dropped in while the stream runs.
    d = tempfile.mkdtemp(prefix="feed-")
    for t in ("free_agent_snapshots", "leagues"):
        shutil.copy(os.path.join(src_dir, f"{t}.parquet"), d)
    return d


def test_stream_state_restarts_without_double_counting(spark, sf0001):
    feed = _copy_feed(sf0001)
    first = rows(feeds.stream_snapshot_latest(spark, feed).toPandas())
    again = rows(feeds.stream_snapshot_latest(spark, feed).toPandas())
    batch = rows(snapshots.latest_snapshot_per_player(spark, feed).toPandas())
    assert first == again == batch
    assert rows(feeds.stream_final_ranking(spark, feed).toPandas()) == rows(snapshots.final_ranking(spark, feed).toPandas())


def test_live_rankings_keep_no_state_on_executors(spark, sf0001):
    """The stored table is the only state, and a batch's shuffles are split by size."""
    feed = _copy_feed(sf0001)
    assert rows(feeds.stream_projected_ranking(spark, feed).toPandas())
    assert not os.path.exists(feeds.work_path(spark, "live-state", feed).removeprefix("file:") + "/_ck/state")


def test_ingest_is_exactly_once(spark, sf0001):
    feed = _copy_feed(sf0001)
    a = feeds.ingest_provider_snapshots(spark, feed).count()
    b = feeds.ingest_provider_snapshots(spark, feed).count()
    assert a == b == snapshots.valid_records(spark, feed).count()


def test_daily_volume_counts_each_day_once(spark, sf0001):
    feed = _copy_feed(sf0001)
    out = feeds.stream_daily_fetch_volume(spark, feed)
    assert out.count() == out.select("league_id", "fetch_day").distinct().count()
    assert rows(feeds.stream_daily_fetch_volume(spark, feed).toPandas()) == rows(out.toPandas())


def _split_feed(spark, src_dir):
    # Split the feed by arrival time; records of the second part include late arrivals whose
    # fetch time is older than records already landed.
    raw = spark.read.parquet(os.path.join(src_dir, "free_agent_snapshots.parquet"))
    mid = raw.selectExpr("percentile_approx(ingested_at, 0.5)").first()[0]
    return raw.filter(raw.ingested_at <= mid), raw.filter(raw.ingested_at > mid)


def _land(part, landing_dir, name):
    staged = tempfile.mkdtemp(prefix="stage-")
    part.coalesce(1).write.mode("overwrite").parquet(f"{staged}/out")
    src = glob.glob(f"{staged}/out/part-*.parquet")[0]
    shutil.copy(src, os.path.join(landing_dir, name))


def test_stream_handles_late_records_across_batches(spark, sf0001):
    first, second = _split_feed(spark, sf0001)
    d = tempfile.mkdtemp(prefix="feed-split-")
    landing = os.path.join(d, "free_agent_snapshots.parquet")
    os.makedirs(landing)
    _land(first, landing, "part-1.parquet")
    feeds.stream_snapshot_latest(spark, d).count()
    _land(second, landing, "part-2.parquet")
    streamed = rows(feeds.stream_snapshot_latest(spark, d).toPandas())
    assert streamed == rows(snapshots.latest_snapshot_per_player(spark, sf0001).toPandas())
    ranked = rows(feeds.stream_projected_ranking(spark, d).toPandas())
    assert len(ranked) > 0


def test_daily_volume_is_the_same_when_landed_in_parts(spark, sf0001):
    first, second = _split_feed(spark, sf0001)
    d = tempfile.mkdtemp(prefix="feed-days-")
    landing = os.path.join(d, "free_agent_snapshots.parquet")
    os.makedirs(landing)
    _land(first, landing, "part-1.parquet")
    feeds.stream_daily_fetch_volume(spark, d, flush=False).count()
    _land(second, landing, "part-2.parquet")
    parts = rows(feeds.stream_daily_fetch_volume(spark, d).toPandas())
    whole = rows(feeds.stream_daily_fetch_volume(spark, _copy_feed(sf0001)).toPandas())
    assert parts == whole


def test_landing_in_two_parts_in_either_order_gives_the_whole_feed(spark, sf0001):
    whole = _copy_feed(sf0001)
    landed = rows(feeds.ingest_provider_snapshots(spark, whole).toPandas())
    volume = rows(feeds.stream_daily_fetch_volume(spark, whole, grace_hours=10**6).toPandas())
    for order in ((0, 1), (1, 0)):
        feed = tempfile.mkdtemp(prefix="feed-")
        os.mkdir(f"{feed}/free_agent_snapshots.parquet")
        shutil.copy(os.path.join(sf0001, "leagues.parquet"), feed)
        parts = _split_feed(spark, sf0001)
        for i in order:
            _land(parts[i], f"{feed}/free_agent_snapshots.parquet", f"part-{i}.parquet")
            got = feeds.ingest_provider_snapshots(spark, feed)
            counted = feeds.stream_daily_fetch_volume(spark, feed, grace_hours=10**6)
        assert rows(got.toPandas()) == landed
        assert rows(counted.toPandas()) == volume


@pytest.mark.parametrize("stopped_in", ["switch", "publish"])
def test_a_batch_stopped_during_its_write_is_made_up_for(spark, sf0001, monkeypatch, stopped_in):
    """The second of two batches stops after writing its tables (``switch``) or before (``publish``); until the next run readers see the first."""
    first, second = _split_feed(spark, sf0001)
    d = tempfile.mkdtemp(prefix="feed-stopped-")
    landing = os.path.join(d, "free_agent_snapshots.parquet")
    os.makedirs(landing)
    _land(first, landing, "part-1.parquet")
    shutil.copy(os.path.join(sf0001, "leagues.parquet"), d)
    before = rows(feeds.stream_snapshot_latest(spark, d).toPandas())
    _land(second, landing, "part-2.parquet")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(versions, stopped_in, stop)
        with pytest.raises(Exception, match="stopped"):
            feeds.stream_snapshot_latest(spark, d)
    root = feeds.work_path(spark, "live-state", d)
    assert rows(versions.read_current(spark, root, "state", feeds.RECORDS, feeds.STATE_PARTITIONS).toPandas()) == before
    assert rows(feeds.stream_snapshot_latest(spark, d).toPandas()) == rows(snapshots.latest_snapshot_per_player(spark, sf0001).toPandas())
    assert rows(feeds.stream_final_ranking(spark, d).toPandas()) == rows(snapshots.final_ranking(spark, d).toPandas())


def test_late_records_correct_the_status_history(spark, tmp_path):
    landing = tmp_path / "feed" / "free_agent_snapshots.parquet"
    landing.mkdir(parents=True)

    def land(name, *records):
        rows_ = [
            (i, 1, 2024, f"2024-09-{day:02d} 12:00:00", f"2024-09-{came:02d} 13:00:00", 7, "Abe B", "QB", team, status)
            for i, day, came, team, status in records
        ]
        cols = "record_id, league_id, season, fetched_at, ingested_at, provider_player_id, player_name, position, pro_team, injury_status"
        df = spark.createDataFrame(rows_, cols.replace(" ", "").split(","))
        df = df.selectExpr(*[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}" if f.name in df.columns else f"cast(null as {f.dataType.simpleString()}) {f.name}" for f in feeds.RECORDS])
        _land(df, str(landing), name)

    def history():
        found = feeds.player_status_history(spark, str(tmp_path / "feed")).orderBy("valid_from").collect()
        return [(r.valid_from.day, r.valid_to and r.valid_to.day, r.pro_team, r.injury_status, r.n_records) for r in found]

    land("a.parquet", (1, 1, 1, "X", "active"), (2, 2, 2, "X", "ACTIVE"), (4, 4, 4, "X", "Active"), (5, 5, 5, None, None))
    assert history() == [(1, 5, "X", "ACTIVE", 3), (5, None, None, None, 1)]
    # A record of the third arrives late, one of the second is superseded, and one is delivered again.
    land("b.parquet", (3, 3, 6, "X", "OUT"), (6, 2, 6, "X", "out"), (5, 5, 5, None, None))
    assert history() == [(1, 2, "X", "ACTIVE", 1), (2, 4, "X", "OUT", 2), (4, 5, "X", "ACTIVE", 1), (5, None, None, None, 1)]
    assert history()[0] == (1, 2, "X", "ACTIVE", 1)


def test_large_days_are_landed_by_several_tasks(spark, tmp_path, monkeypatch):
    """200 made-up records of one day, each delivered twice, land once and in more than one file."""
    monkeypatch.setattr(feeds, "SHARE", 20)
    made = {"record_id": "id % 200", "provider_player_id": "id % 200", "player_name": "'Abe B'", "position": "'QB'", "season": "2024"}
    made |= {c: "timestamp '2024-09-01 12:00:00'" for c in ("fetched_at", "ingested_at")}
    rows_ = spark.range(400).selectExpr(*[f"cast({made.get(f.name, 'null')} as {f.dataType.simpleString()}) {f.name}" for f in feeds.RECORDS])
    rows_.coalesce(1).write.parquet(str(tmp_path / "free_agent_snapshots.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        landed = feeds.ingest_provider_snapshots(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r[0] for r in landed.select("record_id").collect()) == list(range(200))
    assert len(landed.inputFiles()) > 1


def test_tasks_grow_in_number_with_the_stored_rows(spark, monkeypatch):
    rows_ = spark.range(1000).selectExpr("id % 50 k")
    assert feeds.spread(rows_, "k").rdd.getNumPartitions() == rows_.rdd.getNumPartitions()
    monkeypatch.setattr(feeds, "SHARE", 100)
    assert feeds.spread(rows_, "k").rdd.getNumPartitions() == 11


def test_live_tables_have_a_fixed_number_of_folders(spark, tmp_path):
    """Invented records of 150 leagues."""
    made = "id AS record_id, id AS league_id, 2024 AS season, timestamp'2024-09-01' AS fetched_at, timestamp'2024-09-01' AS ingested_at, 7L AS provider_player_id, 'Al Roe' AS player_name, 'QB' AS position"
    records = spark.range(150).selectExpr(*made.split(", "), "'X' AS pro_team", "'ACTIVE' AS injury_status", "1.0D AS percent_owned", "2.0D AS projected_total_points", "3.0D AS total_points")
    records.write.parquet(str(tmp_path / "free_agent_snapshots.parquet"))
    ranked = feeds.stream_final_ranking(spark, str(tmp_path)).collect()
    assert sorted((r.league_id, r["rank"]) for r in ranked) == [(i, 1) for i in range(150)]
    root = feeds.work_path(spark, "live-state", str(tmp_path)).removeprefix("file:")
    for name in ("state", "final", "projected"):
        assert 1 < len(glob.glob(f"{root}/{name}/version=*/*=*")) <= feeds.STATE_PARTS

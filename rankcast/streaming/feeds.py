"""Streaming jobs over the provider's free-agent record feed.

Records are read with Structured Streaming's file source from the folder the feed lands in.
Every job keeps its progress in a checkpoint under ``spark.checkpoint.dir``; sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers whose output for a batch is fully
determined by the batch, so a batch replayed after a failure gives the same tables. Jobs run
with ``availableNow`` triggers: they consume everything that has landed and stop, and the next
run continues from the checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankcast.operators import cleaning, spells
from rankcast.plans import snapshots as snapshot_jobs
from rankcast.session import is_directory, path_exists, work_path
from rankcast.sources import tables
from rankcast.streaming import versions

RECORDS = tables.FREE_AGENT_SNAPSHOTS
PLAYER_KEY = snapshot_jobs.PLAYER_KEY
#: Parts of the stored state. Their number is fixed, as a folder for each league and season would mean very many small files.
STATE_PARTS = 64
STATE_PARTITIONS = ["part"]
#: The live rankings and the points that order them.
RANKED_BY = {"final": "total_points", "projected": "projected_total_points"}
#: Parts that a micro-batch's shuffles begin with; small ones are joined.
SPLITS = 1000
#: Rows that one task takes at most, about.
SHARE = 1_000_000


def record_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """The landed provider records as a stream (explicit schema, new files picked up as they
    land). The table may be a folder that files are landed into, or a single file."""
    table = tables.table_path(data_dir, "free_agent_snapshots")
    reader = spark.readStream.schema(RECORDS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", "free_agent_snapshots.parquet").parquet(data_dir.rstrip("/") + "/")


def split_by_size(batch: DataFrame) -> SparkSession:
    """The session of a micro-batch, set to split its shuffles by their size.

    Spark turns adaptive execution off for streams, which would leave a fixed number of tasks whose share grows with the batch.
    The session belongs to the stream, so nothing else is affected."""
    session = batch.sparkSession
    session.conf.set("spark.sql.adaptive.enabled", "true")
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(SPLITS))
    return session


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` over as many tasks as their number asks for, so that a task's memory doesn't grow with a stored table."""
    parts = rows.count() // SHARE + 1
    return rows.repartition(max(parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys) if parts > 1 else rows


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------- landing


def ingest_provider_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land provider records as a validated table partitioned by season and arrival date.

    Valid records are landed once per record_id, however late or in whatever order their files come. A
    redelivered record repeats its arrival time, so a batch is compared only with the arrival dates
    that it contains. Each batch writes partitions of its own, so a batch replayed after a failure rewrites them. Invalid records go to
    a quarantine table with their reason. Returns the landed table.
    """
    root = work_path(spark, "snapshot-records", data_dir)
    tagged = record_stream(spark, data_dir).withColumn("_reason", cleaning.first_failure(cleaning.snapshot_rules()))
    valid = cleaning.nan_to_null(tagged.filter(F.col("_reason").isNull()).drop("_reason"), ["projected_total_points", "total_points"])
    valid = valid.withColumn("player_name", F.regexp_replace("player_name", r"^\s+|\s+$", ""))
    bad = tagged.filter(F.col("_reason").isNotNull()).select("record_id", F.col("_reason").alias("reason"))

    def land(batch: DataFrame, batch_id: int) -> None:
        session = split_by_size(batch)
        new = batch.withColumn("arrival_date", F.to_date("ingested_at"))
        if path_exists(spark, f"{root}/records"):
            landed = session.read.schema("record_id bigint, season int, arrival_date date, batch_id bigint").parquet(f"{root}/records")
            landed = landed.filter(F.col("batch_id") != batch_id).join(new.select("arrival_date").distinct(), "arrival_date", "left_semi")
            new = new.join(landed.select("record_id"), "record_id", "left_anti")
        # Copies of a record arrive on one day, so a day's rows are compared where they are written. Large days take several tasks.
        day = ["season", "arrival_date"]
        sizes = new.groupBy(F.struct(*day).alias("_day")).agg(F.ceil(F.count("*") / SHARE).alias("_tasks"))
        new = new.join(F.broadcast(sizes), F.struct(*day).eqNullSafe(F.col("_day"))).withColumn("_task", F.pmod("record_id", "_tasks")).drop("_day", "_tasks")
        new = new.repartition(*day, "_task").dropDuplicates([*day, "_task", "record_id"]).drop("_task")
        new.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "season", "arrival_date", "batch_id"
        ).parquet(f"{root}/records")

    q1 = valid.writeStream.foreachBatch(land).option("checkpointLocation", f"{root}/_ck_records").trigger(availableNow=True).start()
    q2 = (
        bad.writeStream.format("parquet").option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/_ck_quarantine")
        .trigger(availableNow=True).start()
    )
    _run(q1)
    _run(q2)
    return spark.read.schema(RECORDS).parquet(f"{root}/records").select(*RECORDS.names)


# ---------------------------------------------------------------------------- current state


def in_parts(rows: DataFrame) -> DataFrame:
    """``rows`` with the ``part`` of the stored state that their league and season belong to."""
    return rows.withColumn("part", F.pmod(F.xxhash64("season", "league_id"), F.lit(STATE_PARTS)).cast("int"))


def read_state(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """A table of the stored state with its ``part``."""
    return versions.read_current(spark, root, name, T.StructType([*schema, T.StructField("part", T.IntegerType())]), STATE_PARTITIONS)


def maintain_current_state(spark: SparkSession, data_dir: str) -> str:
    """Keep the current record per (league, season, player) and both live rankings up to date.

    Each micro-batch is merged into the stored state: of a player's stored record and the new ones, the latest by (fetched_at, record_id)
    stays. So a late but newer record replaces the older one, a late older record changes nothing, and neither does a redelivered
    record_id, as it is no newer than itself. The stored table is the only state; it has no time limit and takes no executor memory between batches.
    Leagues and seasons are dealt over a fixed number of parts, and only the parts that a batch touched are written and ranked anew. The state and
    both rankings are switched to a batch together, once all of them are written, so a batch that was stopped
    is replayed without loss. Returns the folder holding ``state``, ``final`` and ``projected``.
    """
    root = work_path(spark, "live-state", data_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = versions.newest_batch(spark, root)
        if newest is not None and newest[0] >= batch_id:
            return  # replayed after its switch
        session = split_by_size(batch)
        new = cleaning.valid_snapshots(batch, False).select(*RECORDS.names)
        touched = in_parts(batch).select(*STATE_PARTITIONS).distinct().persist()
        current = read_state(session, root, "state", RECORDS).join(touched, STATE_PARTITIONS, "left_semi").select(*RECORDS.names)
        merged = in_parts(snapshot_jobs.latest_records(new.unionByName(current)))
        rankings = {name: partial(snapshot_jobs.rank_players, points=points, parts=STATE_PARTITIONS) for name, points in RANKED_BY.items()}
        versions.publish(session, root, batch_id, {"state": merged}, touched, rankings)
        touched.unpersist()

    _run(record_stream(spark, data_dir).writeStream.foreachBatch(upsert).option("checkpointLocation", f"{root}/_ck").trigger(availableNow=True).start())
    return root


def stream_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upserted current-record table maintained from the stream."""
    root = maintain_current_state(spark, data_dir)
    return versions.read_current(spark, root, "state", RECORDS, STATE_PARTITIONS)


RANKING_SCHEMA = "league_id bigint, season int, segment string, rank bigint, provider_player_id bigint, player_name string, fantasy_pts double"
VOLUME_SCHEMA = "league_id bigint, fetch_day date, n_records bigint, n_players bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path`` with ``schema``, or an empty frame before its first write.

    Tables written with dynamic partition overwrite carry no success marker, so the folder's
    existence is the test; the explicit schema keeps a folder without data files readable."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(n) for n in df.schema.names if n in [f.split()[0] for f in schema.split(", ")]])


def _live_ranking(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = maintain_current_state(spark, data_dir)
    return versions.read_current(spark, root, name, T.StructType.fromDDL(RANKING_SCHEMA), STATE_PARTITIONS)


def stream_final_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-league position ranking by points scored so far."""
    return _live_ranking(spark, data_dir, "final")


def stream_projected_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live per-league position ranking by the current projection."""
    return _live_ranking(spark, data_dir, "projected")


# ---------------------------------------------------------------------------- status history

STATUS_KEY = ["season", "provider_player_id"]
STATUS = ["pro_team", "injury_status"]
STATUS_PARTITIONS = ["season", "fetch_day"]
STATUS_RECORDS = "season int, provider_player_id bigint, fetched_at timestamp, record_id bigint, pro_team string, injury_status string, fetch_day date"
DAY_SPELLS = "season int, provider_player_id bigint, fetch_day date, valid_from timestamp, pro_team string, injury_status string, n_records bigint"


def maintain_status_days(spark: SparkSession, data_dir: str, max_files: int | None = None) -> str:
    """Keep each player's team and injury status up to date, day by day.

    ``records`` holds one record per player and fetch, the one with the largest id, and ``days`` the spells within each day. A batch
    rewrites only the days that its records were fetched on, so a late record corrects its own day. Both tables switch to a batch together.
    Returns the folder that holds them.
    """
    root = work_path(spark, "status-history", data_dir)

    def correct(batch: DataFrame, batch_id: int) -> None:
        newest = versions.newest_batch(spark, root)
        if newest is not None and newest[0] >= batch_id:
            return  # replayed after its switch
        session, schema = split_by_size(batch), T.StructType.fromDDL(STATUS_RECORDS)
        new = cleaning.valid_snapshots(batch, False).withColumns({"injury_status": F.upper("injury_status"), "fetch_day": F.to_date("fetched_at")}).select(*schema.names)
        touched = new.select(*STATUS_PARTITIONS).distinct().persist()
        known = versions.read_current(session, root, "records", schema, STATUS_PARTITIONS).join(touched, STATUS_PARTITIONS, "left_semi")
        last = F.max(F.struct("record_id", *STATUS)).alias("_r")
        records = known.unionByName(new).groupBy(*STATUS_KEY, "fetch_day", "fetched_at").agg(last).select(*STATUS_KEY, "fetch_day", "fetched_at", "_r.*").persist()
        single = records.select(*STATUS_KEY, "fetch_day", F.col("fetched_at").alias("valid_from"), *STATUS, F.lit(1).cast("long").alias("n_records"))
        versions.publish(session, root, batch_id, {"records": records, "days": spells.merged_spells(single, [*STATUS_KEY, "fetch_day"], STATUS)}, touched)
        records.unpersist()
        touched.unpersist()

    _run(record_stream(spark, data_dir, max_files).writeStream.foreachBatch(correct).option("checkpointLocation", f"{root}/_ck").trigger(availableNow=True).start())
    return root


def player_status_history(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Since when and until when each player had which team and injury status, season by season.

    Spells of neighbouring days with the same status are one."""
    root = maintain_status_days(spark, data_dir, max_files)
    days = versions.read_current(spark, root, "days", T.StructType.fromDDL(DAY_SPELLS), STATUS_PARTITIONS)
    history = spells.with_ends(spells.merged_spells(spread(days, *STATUS_KEY), STATUS_KEY, STATUS), STATUS_KEY)
    return history.select(*STATUS_KEY, "valid_from", "valid_to", *STATUS, "n_records")


# ---------------------------------------------------------------------------- daily volume


def stream_daily_fetch_volume(spark: SparkSession, data_dir: str, grace_hours: int = 48, flush: bool = True) -> DataFrame:
    """Records and distinct players per league and fetch day, each day emitted once its grace
    period (48 hours after the day ends, in arrival time) has passed.

    A record counts only if it arrived within the grace period. Each micro-batch appends its
    counted records to a staging table (one folder per batch id, so a replayed batch rewrites
    its own folder), advances the arrival watermark, and writes the exact counts of every day
    whose grace has now passed (one folder per day, so emitting a day again rewrites its
    rows). A day that was written already is written again when a batch adds records to it. With ``flush`` the days still open when the available input is exhausted are
    emitted too, as no further records can arrive for a finished input.
    """
    root = work_path(spark, "daily-fetch-volume", data_dir)
    raw = record_stream(spark, data_dir)
    bad = None
    for _, cond in cleaning.snapshot_rules():
        bad = cleaning.fails(cond) if bad is None else (bad | cleaning.fails(cond))
    day = F.to_date("fetched_at")
    closes = F.to_timestamp(F.date_add(day, 1)) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(grace_hours))
    counted = raw.filter(~bad).withColumn("fetch_day", day).filter(F.col("ingested_at") <= closes).select(
        "league_id", "fetch_day", "record_id", "provider_player_id", "ingested_at"
    )

    def emit(days: DataFrame) -> None:
        staged = spark.read.parquet(f"{root}/staging").join(days, "fetch_day", "left_semi")
        player = ["league_id", "fetch_day", "provider_player_id"]  # all copies of a record are of one player
        records = spread(staged.select(*player, "record_id"), *player).distinct()
        players = records.groupBy(*player).agg(F.count("record_id").alias("n"))
        agg = players.groupBy("league_id", "fetch_day").agg(F.sum("n").alias("n_records"), F.count("provider_player_id").alias("n_players"))
        agg.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fetch_day").parquet(f"{root}/out")

    def step(batch: DataFrame, batch_id: int) -> None:
        split_by_size(batch)
        batch.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "fetch_day").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("fetch_day", "batch_id").parquet(f"{root}/staging")
        staged = spark.read.parquet(f"{root}/staging")
        mark = staged.agg(F.max("ingested_at").alias("m"))
        closed = staged.select("fetch_day").distinct().crossJoin(mark).filter(
            F.to_timestamp(F.date_add("fetch_day", 1)) + F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(grace_hours)) < F.col("m")
        ).select("fetch_day")
        emitted = _read_or_empty(spark, f"{root}/out", VOLUME_SCHEMA).select("fetch_day").distinct()
        changed = batch.select("fetch_day").distinct().join(emitted, "fetch_day", "left_semi")
        emit(closed.join(emitted, "fetch_day", "left_anti").union(changed).checkpoint(eager=True))

    q = counted.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/_ck").trigger(availableNow=True).start()
    _run(q)
    if flush and path_exists(spark, f"{root}/staging"):
        pending = spark.read.parquet(f"{root}/staging").select("fetch_day").distinct()
        emitted = _read_or_empty(spark, f"{root}/out", VOLUME_SCHEMA).select("fetch_day").distinct()
        pending = pending.join(emitted, "fetch_day", "left_anti")
        emit(pending.checkpoint(eager=True))
    return _read_or_empty(spark, f"{root}/out", VOLUME_SCHEMA).select("league_id", "fetch_day", "n_records", "n_players")

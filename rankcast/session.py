"""Session helpers: a tuned SparkSession builder and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Version of saved models and backtest results.
FORMAT = 4


def build_session(master: str | None = None, app: str = "rankcast", shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession configured for the ranking jobs.

    AQE stays on so that joins against small, measured sides become broadcasts at run time and
    skewed shuffle partitions are split. Timestamps are read and written in UTC. Streams keep
    their state in RocksDB on the executors' disks, so it may outgrow their memory.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is created and set, so tests
    run anywhere; on a cluster the setting is required because a machine-local folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="rankcast-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, for results that several steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, kind: str, source: str) -> str:
    """A stable folder under the checkpoint root for output ``kind`` derived from ``source``.

    The name carries a digest of the source path so that jobs over different inputs never
    share state, while reruns over the same input find their earlier output.
    """
    named = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(named.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/rankcast/{kind}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's FileSystem so that any shared store the
    cluster uses (HDFS, object stores) is handled, not only local disks."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table landed as many files) rather than one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(hpath)]


def versioned_path(spark: SparkSession, kind: str, data_dir: str, *settings: object, table: str = "player_seasons") -> str:
    """A folder for results learned from ``table`` as it is now, under ``settings``.

    The name carries the size and time of each of the table's files, so changed data never meet
    results learned from their earlier state. ``FORMAT`` changes whenever the code would learn something else.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    state = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
    digest = hashlib.sha1(repr((FORMAT, state, settings)).encode()).hexdigest()[:12]
    return f"{work_path(spark, kind, data_dir)}/{digest}"

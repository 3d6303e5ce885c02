"""Partitioned tables that a stream keeps up to date and that always change as a whole.

A batch writes the partitions it changes as a new version beside the old one, then a small list of which version of each
partition is current. Readers follow the newest complete list, so all tables under one root switch at once. A batch that stops
half-way leaves files that no list names; when it is replayed, it starts from the list before it and writes a version of its
own. A batch whose list is complete is not applied again. Nothing is overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankcast.session import folder_names, path_exists


def newest_batch(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """The last batch that was switched to, with the path of its list; None before the first."""
    for name in sorted(folder_names(spark, f"{root}/current"), key=lambda n: int(n.split("-")[1]), reverse=True):
        if path_exists(spark, f"{root}/current/{name}/_SUCCESS"):
            return int(name.split("-")[1]), f"{root}/current/{name}"
    return None


def read_current(spark: SparkSession, root: str, table: str, schema: T.StructType, parts: list[str]) -> DataFrame:
    """The rows of ``table`` as of the newest complete batch. ``parts`` are the columns it is partitioned by.

    Those that ``schema`` lacks are whole numbers, and are left out."""
    newest = newest_batch(spark, root)
    if newest is None:
        return spark.createDataFrame([], schema)
    listed = spark.read.parquet(newest[1])
    paths = [f"{root}/{table}/version={r.version}" for r in listed.select("version").distinct().collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    added = [T.StructField(p, T.IntegerType()) for p in parts if p not in schema.names]
    rows = spark.read.schema(T.StructType([*schema, *added, T.StructField("version", T.StringType())])).option("basePath", f"{root}/{table}").parquet(*paths)
    return rows.join(listed, [*parts, "version"], "left_semi").select(*schema.names)


def switch(spark: SparkSession, root: str, batch_id: int, version: str, changed: DataFrame) -> None:
    """Make ``version`` current for the ``changed`` partitions, and keep the others as they are."""
    newest = newest_batch(spark, root)
    listed = changed.withColumn("version", F.lit(version))
    if newest is not None:
        listed = listed.union(spark.read.parquet(newest[1]).join(changed, changed.columns, "left_anti").select(*listed.columns))
    listed.coalesce(1).write.parquet(f"{root}/current/batch-{batch_id}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, root: str, batch_id: int, tables: dict[str, DataFrame], changed: DataFrame, derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None) -> None:
    """Replace the ``changed`` partitions of all ``tables`` at once. ``changed`` has one row for each partition; each table's rows lie in them.

    ``derived`` tables are made from the first one as it was just stored, partition by partition, so that it is neither computed again nor kept in memory."""
    version, parts = f"{batch_id}-{uuid.uuid4().hex[:8]}", changed.columns
    for name, rows in tables.items():
        rows.hint("rebalance", *parts).write.partitionBy(*parts).parquet(f"{root}/{name}/version={version}")
    for name, make in (derived or {}).items():
        first, rows = next(iter(tables.items()))
        stored = spark.read.schema(rows.schema).parquet(f"{root}/{first}/version={version}")
        make(stored.repartition(*parts)).write.partitionBy(*parts).parquet(f"{root}/{name}/version={version}")
    switch(spark, root, batch_id, version, changed)

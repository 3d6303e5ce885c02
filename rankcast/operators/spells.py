"""Spells: stretches of time over which nothing about a key changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_spells(spells: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Join neighbouring ``spells`` of a key that hold the same ``values``; null equals null.

    ``spells`` has ``valid_from`` and ``n_records``, summed over what is joined. Merging can be done in steps, within
    each day first and then over all days, so that a key's many records never meet in one task.
    """
    line = Window.partitionBy(*keys).orderBy("valid_from")
    same = F.lag(F.lit(True)).over(line).isNotNull()
    for value in values:
        same &= F.col(value).eqNullSafe(F.lag(value).over(line))
    numbered = spells.withColumn("_new", (~same).cast("long")).withColumn("_spell", F.sum("_new").over(line))
    joined = numbered.groupBy(*keys, "_spell").agg(F.min("valid_from").alias("valid_from"), F.sum("n_records").alias("n_records"), *[F.first(v).alias(v) for v in values])
    return joined.select(*keys, "valid_from", *values, "n_records")


def with_ends(spells: DataFrame, keys: list[str]) -> DataFrame:
    """Each spell's ``valid_to``: the beginning of the key's next one, null for the last."""
    return spells.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(*keys).orderBy("valid_from")))

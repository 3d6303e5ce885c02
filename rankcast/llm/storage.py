"""Tables that an operator reads more than once, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rankcast.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Unlike ``checkpoint()`` the copy keeps its columns apart, so a later step reads only those it
    needs. It survives the loss of an executor.
    """
    path = f"{checkpoint_root(df.sparkSession)}/rankcast/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` after making sure that a shared folder is set."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

"""Turn landed documents into a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with the same columns. ``run``
writes every stage's result as Parquet to the cluster's shared folder before the next one reads it, so a lost executor never
sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm import compression, contamination, mixing, near_duplicates, secrets
from rankcast.llm.storage import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a key that no two rows share and that every reading of them repeats.

    It is the ``doc_id`` where each row has one of its own. Otherwise the rows are numbered in a stored copy."""
    whole = docs.schema["doc_id"].dataType.typeName() in ("byte", "short", "integer", "long")
    if whole and docs.groupBy("doc_id").count().filter("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("__row", F.col("doc_id").cast("long"))
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")


def _by_row(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``rows`` with the row's key as ``doc_id``, so that what is found holds for one row."""
    return rows.select(F.col("__row").alias("doc_id"), *columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the word rules or the compression bands reject."""
    return compression.passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; one without an id only if all are. Different texts stay, even if they share an id."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(_by_row(rows, "text")).select(F.col("doc_id").alias("__row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = groups.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(first.alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents of which a twentieth or more is benchmark text."""
    rows, items = _keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = contamination.contamination(_by_row(rows, "text"), items).filter("contaminated")
    return rows.join(found.select(F.col("doc_id").alias("__row")), "__row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark. No document is removed."""
    rows = _keyed(docs)
    found = secrets.secret_findings(_by_row(rows, "text", F.col("source").alias("path")))
    clean = secrets.redacted(rows.withColumnsRenamed({"doc_id": "__id", "__row": "doc_id"}), found).drop("doc_id").withColumnRenamed("__id", "doc_id")
    return clean.select(*docs.columns).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target asks for, numbered by ``copy``, which replaces a column of that name."""
    rows = _keyed(docs)
    mix = mixing.mixed_copies(_by_row(rows, "source", mixing.n_words().alias("size")))
    taken = mix.filter("copies > 0").select(F.col("doc_id").alias("__row"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return rows.drop("copy").join(taken, "__row").select(*[c for c in docs.columns if c != "copy"], "copy")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

"""Jobs over the landed text tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm import compression, contamination, lattice_lm, mixing, near_duplicates, page_text, quality_model, secrets, url_rules


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


#: Hosts and beginnings of paths that are allowed or blocked.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    return url_rules.judged_urls(_table(spark, data_dir, "pages"), rules)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key-like string in the documents with the forest's verdict; the strings themselves only as digests."""
    found = secrets.secret_findings(_table(spark, data_dir, "documents").withColumnRenamed("source", "path"))
    return found.select("doc_id", F.col("nth").alias("finding"), F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "score", "secret")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to the weights 5, 2 and 1 in turn."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.n_words().alias("size"))
    mix = mixing.mixed_copies(docs)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def _held_out(parts: int):
    """Whether a document is kept out of learning: one in ``parts``, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a subword lattice, beside plain word frequencies."""
    return lattice_lm.text_probabilities(_table(spark, data_dir, "documents").withColumn("held_out", _held_out(10)))


def classified_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document as learned from the labelled ones that are not held out."""
    labels = _table(spark, data_dir, "labels").filter(~_held_out(5)).select("doc_id", F.col("quality").alias("label"))
    out = quality_model.quality_scores(_table(spark, data_dir, "documents"), labels)
    return out.select("doc_id", _held_out(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and compression verdict of every document."""
    out = compression.quality_rules(_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie inside passages of benchmark items, and of which."""
    out = contamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "item_ids"), 256)
    return out.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without what surrounds the article."""
    return page_text.main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))

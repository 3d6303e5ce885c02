"""File sources: headed CSV, ranked CSV files whose line order is the rank, and provider
records landed as JSON."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankcast.sources.tables import FREE_AGENT_SNAPSHOTS


def csv_scan(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV; with a schema the types are declared, otherwise they are inferred."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files under ``path``, one list for each distinct header line."""
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    first = lines.filter("block = 0").groupBy("file").agg(F.min_by("value", "pos").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header").collect()
    return [[unquote(f) for f in g.files] for g in groups]


def ranked_files(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ranking CSV files and number each file's data lines 1..n in file order.

    The leading unnamed column is never used as the rank. Spark keeps rows of one file split in
    order, and a file read in several splits is ordered by each split's start offset, so the
    line number comes from (file, split start, position within the task). Each file is one
    bounded ranking, so the numbering is a window per file. Returns the file's columns plus
    ``file_path`` and ``line_no``.

    Without a schema, files may have different headers: columns are matched by name, and those that
    a file lacks are null.
    """
    headers = [] if schema is not None else _files_by_header(spark, path)
    if len(headers) < 2:
        return _numbered(csv_scan(spark, path, schema))
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), [_numbered(csv_scan(spark, files)) for files in headers])


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under ``folder`` as a row of ``file_path`` and its whole ``content``, for ``ranked_contents``.

    A file kept in a folder named ``file_path=...`` has been archived from that path, which is returned in place of its own.
    Files that share a path are all returned.
    """
    own = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    kept = F.regexp_extract(own, r"/file_path=([^/]*)/[^/]*$", 1)
    whole = spark.read.schema("content string").text(folder, wholetext=True, recursiveFileLookup=True)
    return whole.select(F.when(kept != "", F.url_decode(F.replace(kept, F.lit("+"), F.lit("%2B")))).otherwise(own).alias("file_path"), "content")


def ranked_contents(contents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Data lines of ranking files held as text: ``file_path``, ``line_no`` from 1, and ``columns`` as strings.

    ``contents`` has ``file_path`` and ``content``. ``columns`` maps each result column to its name in the
    files' headers; every file is read by its own header, however many columns it has. Lines end in LF or CRLF,
    the last one with or without it. Empty cells and columns that a file lacks are null.
    """

    def cells(line: Column) -> Column:
        found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r''',("(?:[^"]++|"")*+"|[^,]*+)'''), F.lit(1))
        plain = lambda c: F.when(c.startswith('"'), F.replace(F.regexp_replace(c, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(c)
        return F.transform(found, lambda c: F.nullif(plain(c), F.lit("")))

    lines = F.split(F.regexp_replace("content", r"\r?\n\z", ""), r"\r?\n", -1)
    rows = contents.select("file_path", lines.alias("lines")).select("file_path", F.col("lines")[0].alias("header"), F.posexplode("lines").alias("line_no", "line"))
    rows = rows.filter("line_no > 0").select("file_path", "line_no", F.transform(cells(F.col("header")), lambda h: F.coalesce(h, F.lit(""))).alias("header"), cells(F.col("line")).alias("cells"))
    return rows.select("file_path", "line_no", *[F.try_element_at("cells", F.nullif(F.array_position("header", F.lit(name)), F.lit(0)).cast("int")).alias(c) for c, name in columns.items()])


def _numbered(df: DataFrame) -> DataFrame:
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    w = Window.partitionBy("file_path").orderBy("_block", "_pos")
    return tagged.withColumn("line_no", F.row_number().over(w)).drop("_block", "_pos")


def snapshot_records(spark: SparkSession, path: str) -> DataFrame:
    """Provider free-agent records landed as JSON lines, read with the record schema."""
    return spark.read.schema(FREE_AGENT_SNAPSHOTS).json(path)

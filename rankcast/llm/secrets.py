"""Find credentials in documents: patterns propose findings and a random forest removes the false ones.

Whatever is assigned to a credential's name is a finding, and so are passwords in addresses and long runs of key-like characters. Most runs are harmless: card and
phone numbers, addresses, checksums, joined words. A random forest decides by the length of a finding, how often it changes between kinds of
characters, how much of it is made of words used around it, the path of its document and the neighbouring words.
All steps are built-in functions and MLlib.

The forest learns from findings with a ``label``. Where no reviewed findings exist, it learns from invented examples of many kinds, and from
findings of the documents whose surroundings leave little doubt.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.secret_examples import labelled_texts
from rankcast.llm.storage import stored

_KEY = r"[A-Za-z0-9+/_=.\-]"
_RUN = rf"(?=[A-Za-z+/_=.\-]*[0-9]){_KEY}{{16,}}+"
#: A name that credentials are assigned to, with the sign of assignment.
_NAME = r"""(?i:token|secret(?:[_-]?key)?|passw(?:or)?d|passphrase|credentials?|api[_-]?key|access[_-]?key|private[_-]?key|auth)["'`\]]{0,3}\s*+(?::=|=>|={1,3}|:(?!:))"""
_SCHEME = r"(?:(?i:bearer|basic)[ \t]++)?+"
_QUOTED = "|".join(rf"{q}(?:[^{q}\\\r\n]++|\\.)++(?={q})" for q in "\"'`")
#: A value without quotes ends at white space, at closing marks before it and at the next assignment.
_BARE = r"""(?!["'`]{2})(?:(?![&;,]\s*+["']?[\w.\-]++["']?\s*+[=:]|</|["'`,;.)\]}>]*+(?:\s|$))\S)++"""
#: Looks for a sign of assignment behind the word first, which spares most words the search for a name.
_ASSIGNS = r"""(?==*+[A-Za-z0-9+/_.\-]++["'`\]]{0,3}\s*+[:=])"""
#: An address up to the password that follows its user.
_ADDRESS = r"://[^\s:/@]++:"
#: Whatever is assigned to a credential's name, of any length and characters, passwords in addresses, and runs of 16 or more key-like characters with a digit among them.
PATTERN = rf"(?<!{_KEY})(?:{_ASSIGNS}{_KEY}*?{_NAME}(?:\s*+(?:{_QUOTED})|[ \t]*+{_SCHEME}{_BARE})|{_RUN})|{_ADDRESS}[^\s:@/]++(?=@)"
#: The part of a match that is the name before the value.
LEAD = rf"""^(?:{_KEY}*?{_NAME}(?:\s*+["'`]|[ \t]*+{_SCHEME})|[A-Za-z][A-Za-z_.\-]*+[0-9]{{0,3}}=(?={_RUN})|{_ADDRESS})(?=\S)"""
#: How a text ends before a value that is assigned to a credential's name.
NAMED = rf"""{_NAME}\s*+{_SCHEME}["'`]?$"""
#: Values without quotes that may as well be prose or code: words, calls and variables after a space or colon, and short numbers.
OPEN_END, PLAIN, SHORT_NUMBER = r"[:\s]$", r"^([\p{L}_.,'>\-]+|[A-Za-z_][\w.]*[(\[].*|\$.*)$", r"^[\d.]{1,5}$"
#: Places and shapes that no credential has.
HARMLESS = r"(?i)([@/]|://\S*|sha\d*[:= ]+|md5[:= ]+|commit )$"
NUMBER = r"^[\d.\-+/=]*$"
PLACEHOLDER = r"(?i)^\$[{(]|^(none|null|nil|undefined|true|false)$|example|sample|placeholder|changeme|your[_-]|x{6}|0{8}|1234567"
NUMBERS = ["length", "changes", "digits", "distinct", "coverage", "hex_only", "sample_path", "named", "in_address", "placeholder", "plain"]
WORDS = ["before_1", "before_2", "after_1", "folder"]
#: The forest is fitted on so many labelled findings at most, drawn evenly by a hash.
FIT_ROWS = 50_000
FIT_PARTS = 8


def _pieces(text: Column) -> Column:
    """The text cut at its findings: an array of (around, value), where the text after the last finding has a null value."""

    def piece(around: Column, match: Column) -> Column:
        lead = F.regexp_extract(match, LEAD, 0)
        return F.struct(F.concat(around, F.coalesce(lead, F.lit(""))).alias("around"), F.substr(match, F.length(lead) + 1).alias("value"))

    return F.zip_with(F.split(text, PATTERN, -1), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)), piece)


def _plain() -> Column:
    """Whether a finding may as well be prose or code."""
    before, value = F.col("before"), F.col("value")
    return (before.rlike(OPEN_END) & value.rlike(PLAIN)) | (~before.rlike("[\"'`]$") & value.rlike(SHORT_NUMBER))


def findings(docs: DataFrame) -> DataFrame:
    """Every finding in ``docs`` (``doc_id``, ``text``, ``path``) with its features.

    ``before`` and ``after`` hold the text around a finding, with runs of white space before it as one space. ``nth`` counts findings in the text from 0. Null and empty texts have none. Repeated rows give repeated findings.
    """
    own = docs.filter(F.col("text").rlike(PATTERN)).select("doc_id", "path", _pieces(F.col("text")).alias("pieces"))
    own = own.select("doc_id", "path", "pieces", F.posexplode_outer("pieces").alias("nth", "piece")).filter("piece.value is not null")
    after = F.get("pieces", F.col("nth") + 1)["around"]
    own = own.select("doc_id", "path", "nth", "piece.value", F.right(F.regexp_replace("piece.around", r"\s{2,}", " "), F.lit(80)).alias("before"), F.left(after, F.lit(40)).alias("after"))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    back = F.regexp_extract_all(F.lower("before"), F.lit(r"[\p{L}_]+"), F.lit(0))
    word = lambda words, i: F.coalesce(F.try_element_at(words, F.lit(i)), F.lit(""))
    return own.select(
        "*", F.length("value").cast("double").alias("length"), (F.length(shape) / F.length("value")).alias("changes"),
        (F.regexp_count("value", F.lit("[0-9]")) / F.length("value")).alias("digits"), (F.size(F.array_distinct(F.split("value", ""))) / F.length("value")).alias("distinct"),
        F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$").cast("double").alias("hex_only"), F.coalesce(F.col("path").rlike("(?i)test|example|sample|mock|docs?/"), F.lit(False)).cast("double").alias("sample_path"),
        F.col("before").rlike(NAMED).cast("double").alias("named"), F.col("before").rlike(f"{_ADDRESS}$").cast("double").alias("in_address"), F.col("value").rlike(PLACEHOLDER).cast("double").alias("placeholder"), _plain().cast("double").alias("plain"),
        word(back, -1).alias("before_1"), word(back, -2).alias("before_2"), F.lower(F.regexp_extract("after", r"[\p{L}_]+", 0)).alias("after_1"),
        F.coalesce(F.regexp_extract("path", "^(.*?)[^/]*$", 1), F.lit("")).alias("folder"),
    )


def with_coverage(found: DataFrame) -> DataFrame:
    """Add ``coverage``: the part of a finding made of words (3 letters or more) that stand beside findings anywhere."""
    lists = F.flatten(F.array(F.regexp_extract_all(F.lower("before"), F.lit(r"(?<![\w.])[a-z]{3,}(?![\w.])"), F.lit(0)), F.regexp_extract_all(F.lower("after"), F.lit(r"(?<![\w.])[a-z]{3,}(?![\w.])"), F.lit(0))))
    words = found.select(F.explode(lists).alias("word")).distinct()
    parts = found.select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit("[a-z]{3,}"), F.lit(0))).alias("word")).distinct()
    covered = parts.join(words, "word").groupBy("value").agg(F.sum(F.length("word")).alias("covered"))
    return found.join(covered, "value", "left").withColumn("coverage", F.least(F.lit(1.0), F.coalesce(F.col("covered") / F.length("value"), F.lit(0.0)))).drop("covered")


def presumed_labels(found: DataFrame) -> DataFrame:
    """The findings whose surroundings leave little doubt, with ``label`` 1 (credential) or 0 (harmless)."""
    harmless = F.col("value").rlike(NUMBER) | F.col("value").rlike(PLACEHOLDER) | F.col("before").rlike(HARMLESS) | (F.col("coverage") > 0.6)
    sure = (F.col("named") == 1) & (F.col("placeholder") == 0) & (F.col("plain") == 0)
    return found.withColumn("label", F.when(sure, 1.0).when(harmless, 0.0)).filter("label is not null")


def example_findings(spark: SparkSession, each: int = 100, seed: int = 5) -> DataFrame:
    """Findings in invented texts with their ``label``."""
    # One literal of lines, each with its label before the text, needs no Python on the executors.
    lines = "\x1f".join(f"{label:.0f}{text}" for text, label in labelled_texts(each, seed))
    docs = spark.range(1).select(F.posexplode(F.split(F.lit(lines), "\x1f")).alias("doc_id", "line"))
    docs = docs.select("doc_id", F.substr("line", F.lit(2)).alias("text"), F.lit("").alias("path"), F.left("line", F.lit(1)).cast("double").alias("label"))
    docs = stored(docs, "secret-examples")  # else every later plan would carry all lines several times
    return with_coverage(findings(docs)).join(docs.select("doc_id", "label"), "doc_id")


def fit_forest(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> PipelineModel | None:
    """A random forest for findings with a ``label``, or None unless both labels occur. Both labels weigh the same, however rare one is."""
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not (counts.get(0.0) and counts.get(1.0)):
        return None
    share = min(1.0, fit_rows / sum(counts.values()))
    rows = labelled.filter(F.pmod(F.xxhash64("value", "before"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1) if share < 1 else labelled
    # Trees draw rows by their place, so equal findings get equal places.
    rows = rows.repartition(FIT_PARTS, "value", "before").sortWithinPartitions("value", "before", "label", *NUMBERS, *WORDS)
    hashed = FeatureHasher(inputCols=WORDS, outputCol="words", numFeatures=128)
    every = VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features")
    forest = RandomForestClassifier(labelCol="label", weightCol="weight", numTrees=40, maxDepth=8, seed=11, featureSubsetStrategy="0.7")
    weight = F.when(F.col("label") == 1, 1 / counts[1.0]).otherwise(1 / counts[0.0]) * sum(counts.values())
    return Pipeline(stages=[hashed, every, forest]).fit(rows.select("label", weight.alias("weight"), *NUMBERS, *WORDS))


def secret_findings(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Score every finding in ``docs`` (``doc_id``, ``text``, ``path``).

    ``labelled`` holds reviewed findings with the columns of ``with_coverage(findings(...))`` and ``label``; it defaults to ``example_findings`` and ``presumed_labels``.
    Returns ``doc_id``, ``nth``, ``value``, ``score`` (0 to 1, the forest's) and ``secret``. Reviewed findings need both labels. Null paths count as empty. Other columns are ignored.
    """
    found = stored(with_coverage(stored(findings(docs), "raw-findings")), "secret-findings")
    if labelled is None:
        columns = ["label", "value", "before", *NUMBERS, *WORDS]
        labelled = presumed_labels(found).select(columns).union(example_findings(docs.sparkSession).select(columns))
    model = fit_forest(labelled)
    if model is None:
        raise ValueError("labelled findings need credentials and harmless ones")
    scored = model.transform(found).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "nth", "value", "score", (F.col("score") >= threshold).alias("secret"))


def redacted(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of ``found`` replaced by ``mark``; all columns and rows stay."""
    bad = found.filter("secret").groupBy(F.col("doc_id").alias("__secret_doc")).agg(F.collect_set("nth").alias("__secret_nth"))
    value = lambda p, i: F.when(F.array_contains("__secret_nth", i), F.lit(mark)).otherwise(F.coalesce(p["value"], F.lit("")))
    clean = F.array_join(F.transform(_pieces(F.col("text")), lambda p, i: F.concat(p["around"], value(p, i))), "")
    both = docs.join(bad, F.col("doc_id") == F.col("__secret_doc"), "left")
    return both.withColumn("text", F.when(F.col("__secret_nth").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)

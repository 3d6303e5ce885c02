"""Fingerprints of texts: equality, likeness and the places of edits."""

from pyspark.sql import functions as F

from rankcast.llm.text_trees import edited_paragraphs, fingerprint, likeness, text_tree

OLD = "Title\nFirst words. More words.\n\nSecond part.\nIts end.\n\nLast part."


def compared(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string")
    trees = rows.select(text_tree(F.col("a")).alias("old"), text_tree(F.col("b")).alias("new"))
    a, b = F.col("old"), F.col("new")
    out = trees.select(fingerprint(a).alias("a"), fingerprint(b).alias("b"), likeness(a, b).alias("near"), edited_paragraphs(a, b).alias("edits")).collect()
    return [(r["a"] == r["b"], r["near"], [tuple(e) for e in r["edits"]]) for r in out]


def test_equal_and_edited_texts(spark):
    same, edited, moved, longer = compared(spark, [
        (OLD, OLD), (OLD, OLD.replace("Its end", "Another end")), (OLD, "Last part.\n\n" + OLD.removesuffix("\n\nLast part.")), (OLD, OLD + "\n\nNew.\nLast part."),
    ])
    assert same == (True, 1.0, [])
    assert edited == (False, 5 / 6, [(1, 1)])
    assert moved == (False, 1.0, [])
    assert longer == (False, 6 / 7, [(3, 0)])


def test_texts_that_differ_only_in_white_space_or_cuts(spark):
    texts = ["a\nb", "a\n\nb", "a b", "a\n\n\nb", "a\nb\n", "ab", "", "\n", "\n\n", " "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(fingerprint(text_tree(F.col("text"))).alias("f"))
    assert len({r["f"] for r in rows.collect()}) == len(texts)


def test_odd_texts(spark):
    long = "word " * 100_000
    null, empty, grown, unlike = compared(spark, [(None, ""), ("", "text"), (long, long + "end."), ("one", "two")])
    assert null == (True, 1.0, [])
    assert empty == (False, 0.0, [(0, 0)])
    assert not grown[0] and grown[1] >= 0.5
    assert unlike == (False, 0.0, [(0, 0)])

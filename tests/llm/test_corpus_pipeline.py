"""Stages of the corpus pipeline over documents without an id of their own. All texts are made up for the tests, and the key opens nothing."""

from collections import Counter

import corpus_pipeline

PASSAGE = " ".join(f"question{i}" for i in range(20))
KEY = "3f9a0c77d1e24b5896aa0b1c2d3e4f50"


def _texts(docs):
    return Counter((r.doc_id, r.text) for r in docs.collect())


def test_stages_decide_by_row_where_ids_are_missing_or_shared(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copied, other = " ".join(f"word{i}" for i in range(30)), " ".join(f"other{i}" for i in range(30))
    rows = [(None, copied), (None, copied), (7, copied), (7, other), (None, PASSAGE), (7, f'token = "{KEY}" stays')]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    run = lambda stage: _texts(stage(spark, docs, str(tmp_path)))
    assert run(corpus_pipeline.drop_near_duplicates) == Counter(rows[2:])
    assert run(corpus_pipeline.drop_contaminated) == Counter(r for r in rows if r[1] != PASSAGE)
    assert run(corpus_pipeline.redact_secrets) == Counter([*rows[:5], (7, 'token = "[secret]" stays')])
    assert run(corpus_pipeline.mix_sources) == Counter(rows)  # a single source is taken as it is

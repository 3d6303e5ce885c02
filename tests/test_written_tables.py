"""What jobs write beside the table that they return, and verdicts against plain arithmetic."""

import tempfile

from rankcast.plans import lists

from .reference import rows


def test_comparison_is_also_written_by_verdict_and_segment(spark, sf0001):
    out = tempfile.mkdtemp(prefix="comparison-")
    returned = lists.compare_rankings(spark, sf0001, f"{out}/tables")
    written = spark.read.parquet(f"{out}/tables")
    assert rows(written.select(*returned.columns).toPandas()) == rows(returned.toPandas())
    for r in returned.groupBy("verdict", "segment").count().collect():
        assert spark.read.parquet(f"{out}/tables/verdict={r.verdict}/segment={r.segment}").count() == r["count"]

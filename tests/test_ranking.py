from pyspark.sql import Window
from pyspark.sql import functions as F

from rankcast.operators.evaluate import rank_correlation
from rankcast.operators.ranking import average_rank, ordinal_rank, small_group_average_rank, top_n


def _skewed(spark, n=20000):
    # One group holds a third of the rows, some groups are null, and scores tie often.
    return spark.range(n).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 97 = 1 THEN NULL ELSE CAST(id % 7 AS STRING) END AS g",
        "CASE WHEN id % 11 = 0 THEN NULL ELSE CAST((id * 7919) % 50 AS DOUBLE) END AS v",
    )


def test_ordinal_rank_equals_window(spark):
    df = _skewed(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = ordinal_rank(df, ["g"], order)
    want = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == df.count()
    assert got.join(want, "id").filter(F.col("rank") != F.col("want")).count() == 0


def test_ordinal_rank_ignores_input_partitioning(spark):
    df = _skewed(spark, 5000)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    a = ordinal_rank(df.repartition(7), ["g"], order, partitions=3).select("id", "rank")
    b = ordinal_rank(df.repartition(2, "v"), ["g"], order, partitions=11).select("id", F.col("rank").alias("r2"))
    assert a.join(b, "id").filter(F.col("rank") != F.col("r2")).count() == 0


def test_ranks_are_one_to_n_per_group(spark):
    df = _skewed(spark, 3000)
    got = ordinal_rank(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id").asc()])
    per = got.groupBy("g").agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.countDistinct("rank").alias("d"))
    assert per.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_average_rank_matches_definition(spark):
    df = _skewed(spark, 6000).filter(F.col("v").isNotNull())
    got = average_rank(df, ["g"], F.col("v"), [F.col("id").asc()])
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = df.withColumn(
        "want", F.rank().over(w) + (F.count("*").over(Window.partitionBy("g", "v")) - 1) / 2.0
    )
    assert got.join(want, "id").filter(F.col("avg_rank") != F.col("want")).count() == 0
    sums = got.groupBy("g").agg(F.sum("avg_rank").alias("s"), F.count("*").alias("n"))
    assert sums.filter(F.col("s") != F.col("n") * (F.col("n") + 1) / 2).count() == 0


def test_small_group_average_rank(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("a", 4)], "g string, r int")
    got = sorted(r["x"] for r in small_group_average_rank(df, ["g"], "r", "x").collect())
    assert got == [1.0, 2.5, 2.5, 4.0]


def test_top_n_plans_a_partial_limit(spark):
    df = _skewed(spark, 2000)
    top = top_n(df, ["g"], [F.col("v").desc_nulls_last(), F.col("id")], 5, "k")
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.groupBy("g").count().filter(F.col("count") > 5).count() == 0


def test_ordinal_rank_without_broadcast(spark):
    df = _skewed(spark, 4000)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    a = ordinal_rank(df, ["g"], order).select("id", "rank")
    b = ordinal_rank(df, ["g"], order, broadcast_rows=0).select("id", F.col("rank").alias("r2"))
    assert a.join(b, "id").filter(F.col("rank") != F.col("r2")).count() == 0


def test_weights_keep_their_numerator(spark):
    from rankcast.functions.scoring import weighted_sum

    df = spark.createDataFrame([(100.0,)], "yards double")
    assert df.select(weighted_sum([("yards", 3, 10)])).first()[0] == 30.0


def test_correlation_of_whole_rankings_equals_small_windows(spark):
    pairs = _skewed(spark).withColumn("w", (F.col("id") * 31) % 17 + F.coalesce("v", F.lit(0.0)))
    got = {r.g: (r.n_pairs, r.rho) for r in rank_correlation(pairs, ["g"], "v", "w").collect()}
    known = small_group_average_rank(small_group_average_rank(pairs.filter("v is not null"), ["g"], "v", "a"), ["g"], "w", "b")
    want = {r.g: (r.n, r.rho) for r in known.groupBy("g").agg(F.count("*").alias("n"), F.corr("a", "b").alias("rho")).collect()}
    assert got.keys() == want.keys()
    for g, (n, rho) in want.items():
        assert got[g][0] == n and abs(got[g][1] - rho) < 1e-9

"""Sinks and list scans: files keep their rank order and paths give run, season, segment, kind."""

import csv
import glob
import io
import os
import tempfile

from pyspark.sql import functions as F

from rankcast.plans.lists import alias_chain_resolution, ranked_file_scan, scan_lines
from rankcast.sources import tables
from rankcast.sources.files import ranked_contents
from rankcast.sources.tables import NAME_ALIASES, RANKED_LISTS


def test_scan_derives_path_fields(spark):
    rows = [
        ("/x/season=2024/run=01/qb_predictions.csv", 1, 9, "A", 10.0),
        ("/x/season=2024/run=01/provider_wr_final.csv", 2, 0, "B", 3.0),
        ("/x/season=2024/run=01/provider_te_predictions.csv", 1, 5, "C", 1.0),
        ("/x/season=2024/run=01/notes.csv", 1, 1, "D", 1.0),
    ]
    full = [r + (None,) * 9 for r in rows]
    df = spark.createDataFrame(full, RANKED_LISTS)
    got = {(r.segment, r.kind, r.rank, r.run, r.season) for r in scan_lines(df).collect()}
    assert got == {("QB", "model", 1, "/x/season=2024/run=01/", 2024), ("WR", "final", 2, "/x/season=2024/run=01/", 2024),
                   ("TE", "projected", 1, "/x/season=2024/run=01/", 2024)}


def test_alias_chains_and_cycles(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Made-up alias rows: a chain a->b->c, a re-added alias whose latest row wins, and a cycle.
    rows = [("a", "b", "WR", t), ("b", "c", "WR", t), ("x", "old", "WR", t), ("x", "y", "WR", t + dt.timedelta(days=1)),
            ("p", "q", "WR", t), ("q", "p", "WR", t), ("a", "z", "QB", t)]
    d = str(tmp_path)
    spark.createDataFrame(rows, NAME_ALIASES).write.mode("overwrite").parquet(os.path.join(d, "name_aliases.parquet"))
    got = {(r.segment, r.alias): (r.resolved, r.hops, r.cyclic) for r in alias_chain_resolution(spark, d).collect()}
    assert got[("WR", "a")] == ("c", 2, False)
    assert got[("WR", "b")] == ("c", 1, False)
    assert got[("WR", "x")] == ("y", 1, False)
    assert got[("WR", "p")] == (None, None, True)
    assert got[("QB", "a")] == ("z", 1, False)


def test_ranked_files_number_lines_across_splits(spark, tmp_path):
    # Made-up ranking files; the leading index is deliberately not the line order.
    d = tmp_path / "season=2024" / "run=0000001"
    d.mkdir(parents=True)
    names = [f"Player {i:04d}" for i in range(400)]
    for fname in ("wr_predictions.csv", "provider_wr_final.csv"):
        with open(d / fname, "w") as fh:
            fh.write(",player_name,fantasy_pts\n")
            for i, n in enumerate(names):
                fh.write(f"{(i * 37) % 400},{n},{400 - i}.5\n")
    from rankcast.sources.files import ranked_files

    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        from rankcast.sources.files import csv_scan

        pattern = str(tmp_path / "season=2024" / "run=0000001" / "*.csv")
        assert csv_scan(spark, pattern).rdd.getNumPartitions() > 2
        df = ranked_files(spark, pattern)
        got = df.select("file_path", "line_no", "player_name").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 800
    for r in got:
        assert r.player_name == names[r.line_no - 1]
    scanned = {(r.segment, r.kind) for r in scan_lines(df.withColumn("lead_index", F.col("_c0").cast("long")).select(
        "file_path", "line_no", "lead_index", "player_name", F.col("fantasy_pts").cast("double"),
        *[F.lit(None).cast("double").alias(c) for c in ("passing_yards", "rushing_yards", "rush_touchdown", "pass_touchdown",
          "interception", "receiving_yards", "receptions", "receiving_touchdown", "fumble")])).collect()}
    assert scanned == {("WR", "model"), ("WR", "final")}


def test_ranked_files_match_columns_of_different_headers_by_name(spark, tmp_path):
    # Made-up ranking files of two positions.
    from rankcast.sources.files import ranked_files

    (tmp_path / "qb list.csv").write_text(",player_name,passing_yards\n5,Ann,4000\n2,Bo,3000\n")
    (tmp_path / "wr.csv").write_text(",player_name,receiving_yards\n1,Cy,900\n")
    got = {(r.player_name, r.line_no, r.passing_yards, r.receiving_yards) for r in ranked_files(spark, str(tmp_path)).collect()}
    assert got == {("Ann", 1, 4000, None), ("Bo", 2, 3000, None), ("Cy", 1, None, 900)}


def test_ranking_texts_are_read_by_their_own_headers(spark):
    # Made-up files: other column orders, CRLF, quoted names, empty cells and no final line end.
    texts = [
        ("a.csv", ',player_name,fantasy_pts,fumble\r\n7,"Lee, ""Bo"" ",5e-05,\r\n3,Al,,1\r\n'),
        ("b.csv", "fumble,fantasy_pts,player_name,\n2,-1.5, Cy,0"),
        ("c.csv", ",player_name\n"),
        ("d.csv", None),
    ]
    df = spark.createDataFrame(texts, "file_path string, content string")
    got = ranked_contents(df, {"lead": "", "player_name": "player_name", "fantasy_pts": "fantasy_pts", "fumble": "fumble"})
    assert sorted(map(tuple, got.collect())) == [
        ("a.csv", 1, "7", 'Lee, "Bo" ', "5e-05", None),
        ("a.csv", 2, "3", "Al", None, "1"),
        ("b.csv", 1, "0", " Cy", "-1.5", "2"),
    ]


def test_landed_ranking_texts_match_a_csv_reader(spark, sf0001):
    table = tables.ranking_files(spark, sf0001).toPandas()
    want = sorted(
        (path, n, row["player_name"] or None, float(row["fantasy_pts"]) if row["fantasy_pts"] else None)
        for path, text in zip(table.file_path, table.content)
        for n, row in enumerate(csv.DictReader(io.StringIO(text, newline="")), 1)
    )
    got = ranked_file_scan(spark, sf0001).select("file_path", "line_no", "player_name", "fantasy_pts").collect()
    assert sorted(map(tuple, got)) == want


def test_files_with_hundreds_of_columns_keep_every_named_one(spark):
    names = [f"stat{i}" for i in range(200)]
    text = ",".join(["", *names, "fantasy_pts"]) + "\n" + ",".join(map(str, range(201))) + ',"9.5"\n'
    df = spark.createDataFrame([("wide.csv", text)], "file_path string, content string")
    got = ranked_contents(df, {"lead": "", "points": "fantasy_pts", **{n: n for n in names}}).collect()
    assert [tuple(r) for r in got] == [("wide.csv", 1, "0", "9.5", *map(str, range(1, 201)))]


def test_folder_review_shows_every_line_of_every_list(spark, tmp_path):
    from rankcast.plans.lists import review_folder

    run = tmp_path / "files" / "season=2024" / "run=1"
    run.mkdir(parents=True)
    (run / "qb_predictions.csv").write_text(',player_name,fantasy_pts,fumble\n0,Al B,9,1\n1,"Cole, D",8,0\n2,,7,0\n')
    (run / "provider_qb_predictions.csv").write_bytes(b',player_name,fantasy_pts\r\n7,"Cole, D",6\r\n5,Abe B,5e0')
    (run / "notes.csv").write_text("a,b\n1,2\n")
    aliases = spark.sql("SELECT 'QB' segment, 'Al B' alias, 'Abe B' canonical, timestamp '2024-01-01' added_at")
    got = review_folder(spark, str(tmp_path / "files"), aliases, str(tmp_path / "review"))
    rows = {(r.player_name, r.model_rank, r.projected_rank, r.final_rank, r.rank_gap, r.verdict, r.season) for r in got.collect()}
    assert rows == {("Abe B", 1, 2, None, 1, "undervalued", 2024), ("Cole, D", 2, 1, None, -1, "overvalued", 2024), (None, 3, None, None, None, None, 2024)}
    assert (tmp_path / "review" / "verdict=undervalued" / "segment=QB").is_dir()

"""Compare a job's DataFrame with its reference SQL evaluated by DuckDB over the same tables."""

import math

import duckdb
import pandas as pd

TABLES = ("player_seasons", "free_agent_snapshots", "player_xref", "ranked_lists", "name_aliases", "leagues")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "NULL"
    if isinstance(v, float):
        return f"{(0.0 if abs(v) < 1e-12 else v):.9g}"
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        t = t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
        return str(t.date()) if t == t.normalize() else str(t)
    return str(v)


def rows(df: pd.DataFrame):
    return sorted(tuple(_cell(v) for v in rec) for rec in df.itertuples(index=False))


def assert_same(spark_df, con, sql):
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    g, w = rows(got), rows(want)
    assert len(g) == len(w)
    assert g == w, (sorted(set(g) - set(w))[:3], sorted(set(w) - set(g))[:3])

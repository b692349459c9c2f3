"""Compare a Spark job's rows with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

LANDED_TABLES = ["minute_bars", "news_articles", "sentiment_lexicon", "peer_pairs", "positions", "score_log"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, statement, columns):
    rel = con.sql(statement)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def compare(spark_df, statement, data_dir, key, tol=1e-6):
    """Assert equal row sets, matched on ``key``, doubles within ``tol``."""
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(duck(data_dir), statement, columns)
    ki = [columns.index(k) for k in key]

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(r[i] for i in ki)
            assert k not in out, f"duplicate key {k}"
            out[k] = r
        return out

    g, w = keyed(got), keyed(want)
    missing = set(w) - set(g)
    extra = set(g) - set(w)
    assert not missing and not extra, f"missing {sorted(missing, key=str)[:5]} extra {sorted(extra, key=str)[:5]}"
    bad = []
    for k, wr in w.items():
        gr = g[k]
        for c, a, b in zip(columns, gr, wr):
            if not _close(a, b, tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:5]}"
    return len(got)

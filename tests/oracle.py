"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

import math
import os

import duckdb

TABLES = [
    "reviews", "books", "genres", "user_map", "book_map", "lexicon", "points", "wide_rows",
    "images", "captions", "vocab", "transitions",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, tol_digits=9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, tol_digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        import datetime
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict) or type(v).__name__ == "OrderedDict":
        return tuple(sorted(v.items()))
    return v


def _close(a, b, rel=1e-6, abs_=1e-7):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= max(abs_, rel * max(abs(a), abs(b)))
    return a == b


def spark_rows(df, cols):
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql, cols):
    cur = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q")
    return [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def assert_same(df, con, sql, key, cols=None, rel=1e-6, abs_=1e-7):
    cols = cols or df.columns
    got = spark_rows(df, cols)
    exp = duck_rows(con, sql, cols)
    kidx = [cols.index(k) for k in key]

    def sk(r):
        return tuple((x is None, str(x)) for x in (r[i] for i in kidx))

    got.sort(key=sk)
    exp.sort(key=sk)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for c, x, y in zip(cols, g, e):
            assert _close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r} in row key {[g[i] for i in kidx]}"
    return len(got)

"""Row-multiset comparison of a Spark DataFrame with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

COHORT_TABLES = ["vcf_lines", "vcf_files", "consequences", "dbnsfp", "clinvar", "hgmd", "gene_panels"]


def duckdb_for(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in COHORT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        # Lists, and Spark Rows (tuples of a struct's values in field order).
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        # A struct: its values in field order, as a Spark Row compares.
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        d = dict(zip(names, row))
        out[tuple(_norm(d[c]) for c in columns)] += 1
    return out


def compare(df, con, sql):
    """Returns (ok, message)."""
    cols = df.columns
    rel = con.sql(sql)
    missing = [c for c in cols if c not in rel.columns]
    if missing or len(rel.columns) != len(cols):
        return False, f"columns differ: spark={cols} sql={rel.columns}"
    a = spark_rows(df, cols)
    b = duck_rows(con, sql, cols)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = a - b
    only_b = b - a
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only spark e.g. {list(only_a.items())[:2]}; only sql e.g. {list(only_b.items())[:2]}"
    )

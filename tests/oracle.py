"""Compare a Spark job with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = (
    "catalog_products", "memory_specs", "gpu_specs", "star_counts",
    "product_reviews", "review_sentiments", "cluster_assignments",
    "listing_entries", "detail_records", "gpu_records", "fetched_pages",
    "product_questions",
)


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple)
                 else (False, "t", str(x)) for x in row)


def compare(df, tables_dir: str, sql: str, places: int = 6, ordered: bool = False):
    """Assert the DataFrame and the SQL give the same multiset of rows."""
    spark_cols = df.columns
    got = [tuple(_norm(v, places) for v in r) for r in df.collect()]
    cols, rows = duck_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    want = [tuple(_norm(v, places) for v in r) for r in rows]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\nduckdb: {w}"

"""Comparison helpers for tests."""

from __future__ import annotations

import duckdb

TABLES = ["treatment_rows", "evaluation_rows", "top5_rows", "feed_pages"]


def normalize(value):
    """Comparable form of a value from Spark or DuckDB."""
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> list:
    return sorted((normalize(tuple(r)) for r in rows), key=repr)


def duckdb_rows(sf_dir: str, sql: str) -> list:
    """Run SQL in DuckDB over the tables of ``sf_dir`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


def duckdb_frame_rows(frames: dict, sql: str) -> list:
    """Run SQL in DuckDB over pandas frames registered under their names."""
    con = duckdb.connect()
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con.execute(sql).fetchall()

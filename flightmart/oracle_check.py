"""Comparison of a Spark result with a DuckDB reference result, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def duckdb_connection(source_dir: str, tables: list[str]):
    """A DuckDB connection with one view per source table of ``source_dir``."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, (int, float)) else (False, "n", v) for v in row)


def compare_rows(spark_df: DataFrame, expected: list[tuple], columns: list[str], places: int = 6, ordered: bool = False) -> list[str]:
    """Differences between ``spark_df`` and ``expected`` (DuckDB rows), as readable lines; empty when equal."""
    got_cols = spark_df.columns
    problems = []
    if got_cols != columns:
        problems.append(f"columns differ: {got_cols} != {columns}")
        return problems
    got = [tuple(_norm(v, places) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v, places) for v in r) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != {len(exp)}")
    for a, b in zip(got, exp):
        if a != b:
            problems.append(f"{a} != {b}")
            if len(problems) > 5:
                break
    return problems

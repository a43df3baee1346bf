"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

TABLES = ("providers", "provider_specialties", "specialties", "employees", "departments", "slots",
          "activity_log", "encounters", "ambient_sessions", "metric_summaries", "metric_weeks",
          "metric_definitions")


def duck(source_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def rows_of(records, digits: int):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


def assert_same(spark_df, source_dir: str, sql: str, digits: int = 9, ordered: bool = False):
    """Same columns, same multiset of rows (floats rounded to ``digits``)."""
    con = duck(source_dir)
    result = con.execute(sql)
    duck_cols = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    spark_rows = [tuple(r) for r in spark_df.collect()]
    if ordered:
        assert [_norm(r[-1], digits) for r in spark_rows] == [_norm(r[-1], digits) for r in duck_rows]
    got, want = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [w for w in want if w not in got_set][:5]
        extra = [g for g in got if g not in want_set][:5]
        raise AssertionError({"rows": (len(got), len(want)), "missing": missing, "extra": extra})

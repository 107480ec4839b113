"""Compare a Spark result with a reference SQL result as multisets of rows."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from datetime import date, datetime, timezone

import duckdb

JSON_COLUMNS = {"record", "raw_json", "attributes_descriptiontext", "attributes_qualities"}
FLOAT_DIGITS = 9


def register_tables(con: duckdb.DuckDBPyConnection, base: str) -> None:
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{base}/{f}')")


def run_sql(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    register_tables(con, base)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, column: str):
    if value is None:
        return None
    if column in JSON_COLUMNS and isinstance(value, str):
        try:
            return ("json", json.dumps(json.loads(value), sort_keys=True))
        except ValueError:
            return ("text", value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{FLOAT_DIGITS}g}")
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def normalise(columns: list[str], rows) -> Counter:
    return Counter(tuple(_norm(v, c) for v, c in zip(row, columns)) for row in rows)


def diff(spark_df, base: str, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = run_sql(base, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    a, b = normalise(s_cols, s_rows), normalise(d_cols, d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark={sum(a.values())} sql={sum(b.values())}\n"
        f"  only in spark: {only_s}\n  only in sql: {only_d}"
    )

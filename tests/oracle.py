"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck_rows(sql: str, tables_dir: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    # Floats sort on nine decimals: distinct stored decimals stay apart, while
    # summation-order noise in a double's last bits does not reorder rows.
    return repr(tuple(round(v, 9) if isinstance(v, float) and math.isfinite(v) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(spark_rows, duck_rows_) -> None:
    a, b = normalized(spark_rows), normalized(duck_rows_)
    if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
        only_a = [r for r in a if not any(_close(r, s) for s in b)][:5]
        only_b = [r for r in b if not any(_close(r, s) for s in a)][:5]
        raise AssertionError(
            f"row mismatch: spark {len(a)} rows, duckdb {len(b)} rows\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}"
        )

"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from hearthwatch.sources import SOURCES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(x, y, rel: float) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=rel, abs_tol=rel):
                return False
        elif u != v:
            return False
    return True


def _exact_key(row):
    return _key(tuple(None if isinstance(v, float) else v for v in row)) + _key(row)


def diff(spark_rows, ref_rows, digits: int = 9, ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when equal as multisets (or as sequences if ``ordered``), else a description.

    Doubles are compared with relative tolerance ``rel``; rows are paired by
    their non-double columns first.
    """
    a, b = normalise(spark_rows, 15), normalise(ref_rows, 15)
    if len(a) == len(b):
        pa = a if ordered else sorted(a, key=_exact_key)
        pb = b if ordered else sorted(b, key=_exact_key)
        if all(_close(x, y, rel) for x, y in zip(pa, pb)):
            return None
    a, b = normalise(spark_rows, digits), normalise(ref_rows, digits)
    if ordered:
        if a == b:
            return None
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i}: spark {x} != reference {y}"
        return f"lengths differ: spark {len(a)}, reference {len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = sorted(ca - cb, key=_key)[:5]
    only_b = sorted(cb - ca, key=_key)[:5]
    return (
        f"spark {len(a)} rows, reference {len(b)} rows; "
        f"only in spark: {only_a}; only in reference: {only_b}"
    )

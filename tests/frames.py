"""Compare query results with results of reference SQL, value by value."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item() if getattr(v, "shape", None) == () else v
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ == "NaTType":
        return None
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "to_pydatetime"):
        return _norm(v.to_pydatetime())
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, Decimal)):
        return round(float(v), 6)
    return str(v)


def rows_of(records, columns):
    """Multiset of normalised rows from an iterable of dict-like records."""
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def spark_rows(df):
    return rows_of((r.asDict() for r in df.collect()), df.columns)


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return rows_of((dict(zip(names, t)) for t in rel.fetchall()), columns), names


def difference(a: Counter, b: Counter, limit: int = 10):
    """Rows only in a, rows only in b (with multiplicity), first ``limit`` of each."""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b

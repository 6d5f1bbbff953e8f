"""Comparison helpers for the tests."""

from __future__ import annotations

import contextlib
import datetime
import io
import math

import pandas as pd


def norm(v, places: int = 6):
    """A comparable form of a cell: floats rounded, instants as naive UTC text."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).decode()
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))


def plan_text_of(df) -> str:
    """The physical plan of a DataFrame as text."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()

"""Comparing a Spark result with rows from DuckDB or from a brute-force check."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def normalise(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_key)


def values_equal(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_match(actual_rows, expected_rows, ordered: bool = False, rel: float = 1e-9):
    actual = normalise(actual_rows, ordered)
    expected = normalise(expected_rows, ordered)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} vs {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert values_equal(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"


def assert_matches_sql(df, con, sql: str, ordered: bool = False, rel: float = 1e-9):
    """The Spark DataFrame ``df`` has the same rows as DuckDB's answer to ``sql``."""
    assert_rows_match([tuple(r) for r in df.collect()], con.execute(sql).fetchall(), ordered, rel)

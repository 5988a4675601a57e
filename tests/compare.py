"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime
import math


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict(recursive=True).items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_tol) for k in a)
    return a == b


def _sort_key(row):
    def part(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, round(v, 6))
        if isinstance(v, (int, bool)):
            return (1, v)
        return (2, str(v))
    return tuple(part(v) for v in row)


def rows_of_spark(df, columns):
    return [[_norm(r[c]) for c in columns] for r in df.collect()]


def rows_of_duck(con, sql, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    cur = con.execute(f"SELECT {quoted} FROM ({sql})")
    return [[_norm(v) for v in row] for row in cur.fetchall()]


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, abs_tol=1e-9, key=None):
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    keyf = key or _sort_key
    a = sorted(spark_rows, key=keyf)
    b = sorted(duck_rows, key=keyf)
    for x, y in zip(a, b):
        assert _close(x, y, rel, abs_tol), (x, y)


def assert_same_lists(spark_rows, duck_rows, rel=1e-9):
    """Rows of (user_id, list of {book_id, score}) where near-equal scores may swap places."""
    a = {r[0]: r[1] for r in spark_rows}
    b = {r[0]: r[1] for r in duck_rows}
    assert a.keys() == b.keys()
    for user, la in a.items():
        lb = b[user]
        assert len(la) == len(lb), user
        sa = [x["score"] for x in la]
        sb = [x["score"] for x in lb]
        assert all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-12) for x, y in zip(sa, sb)), user
        if not la:
            continue
        last = sa[-1]
        ia = {x["book_id"] for x in la if not math.isclose(x["score"], last, rel_tol=rel, abs_tol=1e-12)}
        ib = {x["book_id"] for x in lb if not math.isclose(x["score"], last, rel_tol=rel, abs_tol=1e-12)}
        assert ia == ib, user

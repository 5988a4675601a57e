"""Deterministic uniform draws from row keys.

``uniform(seed, salt, *keys)`` maps a key to a number in [0, 1) using the first
32 bits of ``md5("seed:salt:key1:key2...")``. Sampling and splitting use it in
place of ``sample``/``randomSplit``: the draw depends only on the seed, the
salt and the key, never on partitioning, row order or re-evaluation, and it is
a plain column expression, so it costs no shuffle and no join.

Each stage uses its own salt; with a shared one the stages would be correlated
(the whole sample would land in one cohort).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[c.cast("string") for c in cols])
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def uniform_sql(seed: int, salt: str, *keys: str) -> str:
    """The same draw in DuckDB SQL, for checking the Spark expression."""
    parts = ", ".join([f"'{seed}'", f"'{salt}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(concat('0x', substr(md5(concat_ws(':', {parts})), 1, 8)) AS BIGINT) / 4294967296.0)"


def cohort(seed: int, salt: str, key: Column | str, weights=(0.6, 0.2, 0.2),
           names=("train", "val", "test")) -> Column:
    """Assign a key to one of ``names`` with probabilities ``weights`` (normalised)."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same, non-zero length")
    if any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError("weights must be non-negative with a positive sum")
    total = float(sum(weights))
    draw = uniform(seed, salt, key)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(draw < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr

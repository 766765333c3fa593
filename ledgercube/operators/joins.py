"""Equi-joins on one or more keys, with null equal to null.

Keys compare with ``<=>`` (``eqNullSafe``), which Spark plans as an ordinary
hash-partitioned equi-join on ``coalesce(key, '')`` and ``isnull(key)``; a
plain ``=`` would never match two null keys.

Skew.  A hot key (one counterparty may hold a large share of all invoices)
sends all its rows to one shuffle partition.  Adaptive execution splits a
skewed partition only on a side whose unmatched rows need no null padding from
the other side: either side of an inner join, the left of a left outer join.
Right and full outer joins therefore run here as an inner or left join plus the
unmatched rows of the other side, found with an anti join against that side's
distinct keys.  Every big join keeps the shape adaptive execution can split,
and no side is broadcast unless Spark's own size statistics allow it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "right", "full")

_MATCH = "__matched"


def _key_pairs(keys: str | Sequence[str], right_keys: str | Sequence[str] | None) -> list[tuple[str, str]]:
    left = [keys] if isinstance(keys, str) else list(keys)
    right = left if right_keys is None else ([right_keys] if isinstance(right_keys, str) else list(right_keys))
    if not left or len(left) != len(right):
        raise ValueError(f"join keys must be non-empty and paired: {left!r} and {right!r}")
    return list(zip(left, right))


def _aliased_condition(pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lk, rk in pairs:
        c = F.col(f"__l.`{lk}`").eqNullSafe(F.col(f"__r.`{rk}`"))
        cond = c if cond is None else cond & c
    return cond


def _l(c: str) -> Column:
    return F.col(f"__l.`{c}`")


def _r(c: str) -> Column:
    return F.col(f"__r.`{c}`")


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    right_keys: str | Sequence[str] | None = None,
    skew_safe: bool = True,
) -> DataFrame:
    """Join on keys equal as values, null matching null.

    The output has the left columns, then the right columns that are neither
    join keys nor already on the left.  Each key appears once, taken from
    whichever side holds the row (so an unmatched right row keeps its key).
    Repeated keys multiply matches, as in SQL.  Both sides are aliased, so
    tables derived from the same source join without ambiguity.

    ``skew_safe=False`` runs right and full joins as Spark's own outer join,
    one shuffle per side; use it where each key has few rows, as on
    aggregated tables.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"unknown join type {how!r}; expected one of {JOIN_TYPES}")
    pairs = _key_pairs(keys, right_keys)
    left_keys = [lk for lk, _ in pairs]
    right_key_of = dict(pairs)
    right_key_names = set(right_key_of.values())
    extra = [c for c in right.columns if c not in right_key_names and c not in left.columns]
    la, ra = left.alias("__l"), right.alias("__r")

    if how in ("inner", "left") or not skew_safe:
        joined = la.join(ra, _aliased_condition(pairs), how)
        cols = []
        for c in left.columns:
            if c in right_key_of and how in ("right", "full"):
                rk = _r(right_key_of[c])
                cols.append((F.coalesce(_l(c), rk) if how == "full" else rk).alias(c))
            else:
                cols.append(_l(c).alias(c))
        return joined.select(*cols, *[_r(c).alias(c) for c in extra])

    # right and full outer: matched part plus the right rows no left row matches.
    matched_how = "inner" if how == "right" else "left"
    matched = join_null_safe(left, right, keys, matched_how, right_keys)
    left_key_values = left.select(*left_keys).distinct().alias("__l")
    unmatched = ra.join(left_key_values, _aliased_condition(pairs), "left_anti")
    padded = unmatched.select(
        *[
            (F.col(right_key_of[c]) if c in right_key_of else F.lit(None).cast(left.schema[c].dataType)).alias(c)
            for c in left.columns
        ],
        *[F.col(c) for c in extra],
    )
    return matched.unionByName(padded)


def left_join_prefer_right(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    right_keys: str | Sequence[str] | None = None,
) -> DataFrame:
    """Left join where a column present on both sides takes the right value.

    Matched rows take the right side's value of every clashing non-key column;
    unmatched rows keep their own.  The right key columns are not output.  A
    marker column on the right tells a match from a right value that is null.
    """
    pairs = _key_pairs(keys, right_keys)
    right_key_names = {rk for _, rk in pairs}
    left_key_names = {lk for lk, _ in pairs}
    marked = right.withColumn(_MATCH, F.lit(True)).alias("__r")
    joined = left.alias("__l").join(marked, _aliased_condition(pairs), "left")
    clash = [c for c in right.columns if c in left.columns and c not in right_key_names and c not in left_key_names]
    out = []
    for c in left.columns:
        if c in clash:
            out.append(F.when(_r(_MATCH), _r(c)).otherwise(_l(c)).alias(c))
        else:
            out.append(_l(c).alias(c))
    extra = [_r(c).alias(c) for c in right.columns if c not in right_key_names and c not in left.columns]
    return joined.select(*out, *extra)

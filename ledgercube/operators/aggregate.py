"""Measures, grouping sets over every non-empty subset of the dimensions,
rolled-up labels, zero-filling and by-name unions.

All measures are re-aggregable (a max of maxima, a sum of sums), so Spark runs
each aggregate as a partial aggregate before the shuffle and a final one
after it: a hot group costs one row per map task, not one row per invoice.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The label shown in a dimension column that is rolled up in a subtotal row.
TOTAL_LABEL = "Total"

# The two summed statuses of the invoice report and the columns they fill.
STATUS_MEASURES = {"sum_arap": "ARAP", "sum_accr": "ACCR"}

MEASURE_COLUMNS = ["max_rating", *STATUS_MEASURES]


def status_sum(status: str, value: str = "value", status_col: str = "status") -> Column:
    """Sum of ``value`` over rows whose status equals ``status`` exactly.

    Case and spaces matter and a null status never matches; the sum is null
    when no row matches or every matching value is null.
    """
    return F.sum(F.when(F.col(status_col) == F.lit(status), F.col(value)))


def invoice_measures(
    df: DataFrame,
    by: Sequence[str],
    rating: str = "rating",
    value: str = "value",
    statuses: Mapping[str, str] = STATUS_MEASURES,
) -> DataFrame:
    """Per group: greatest rating over all rows, and one sum per status."""
    aggs = [F.max(rating).alias("max_rating")]
    aggs += [status_sum(s, value).alias(name) for name, s in statuses.items()]
    return df.groupBy(*by).agg(*aggs)


def grouped_max(df: DataFrame, by: Sequence[str], col: str = "rating", name: str = "max_rating") -> DataFrame:
    """Greatest non-null ``col`` per group (null groups kept, any status)."""
    return df.groupBy(*by).agg(F.max(col).alias(name))


def grouped_sum_by_status(
    df: DataFrame, by: Sequence[str], status: str, value: str = "value", name: str | None = None
) -> DataFrame:
    """Sum of ``value`` per group over the rows of one exact status.

    Groups without a row of that status are absent, as with a filter before
    the grouping.
    """
    name = name or f"sum_{status.lower()}"
    return df.where(F.col("status") == F.lit(status)).groupBy(*by).agg(F.sum(value).alias(name))


def non_empty_subsets(dims: Sequence[str]) -> list[list[str]]:
    """All non-empty subsets of ``dims``: by size, then in combination order.

    Three dimensions give seven groupings; the empty grouping (a grand total)
    is never included.
    """
    return [list(c) for k in range(1, len(dims) + 1) for c in itertools.combinations(dims, k)]


def grouping_sets_all_subsets(
    df: DataFrame,
    dims: Sequence[str],
    aggs: Sequence[Column],
    always: Sequence[str] = (),
    grouping_id: str = "grouping_id",
) -> DataFrame:
    """One aggregate over every non-empty subset of ``dims``, in one pass.

    ``always`` columns (such as a batch) are part of every grouping.  The
    grouping id has one bit per dimension, the first dimension highest, set
    when the dimension is rolled up; it is never all ones.  Rolled-up
    dimensions are null, so only the grouping id tells them from real nulls.
    """
    sets = [[*always, *s] for s in non_empty_subsets(dims)]
    grouped = df.groupingSets(sets, *always, *dims)
    # ``always`` columns occupy the high bits and are never rolled up, so they
    # add nothing to the id.
    return grouped.agg(F.grouping_id().alias(grouping_id), *aggs)


def rolled_up(dims: Sequence[str], dim: str, grouping_id: str = "grouping_id") -> Column:
    """True where ``dim`` is rolled up, read from its grouping-id bit."""
    bit = len(dims) - 1 - list(dims).index(dim)
    return F.shiftright(F.col(grouping_id), bit).bitwiseAND(F.lit(1)) == 1


def label_rollups(
    df: DataFrame,
    dims: Sequence[str],
    grouping_id: str = "grouping_id",
    label: str = TOTAL_LABEL,
    null_label: str | None = None,
    null_label_dims: Sequence[str] = (),
) -> DataFrame:
    """Show rolled-up dimensions as ``label`` and the others as text.

    A real value keeps its text (numbers in decimal) and a real null stays
    null, or shows ``null_label`` for the dimensions in ``null_label_dims``.
    A real value equal to ``label`` keeps a clear grouping-id bit.
    """
    out = []
    for c in df.columns:
        if c in dims:
            text = F.col(c).cast("string")
            if null_label is not None and c in null_label_dims:
                text = F.coalesce(text, F.lit(null_label))
            out.append(F.when(rolled_up(dims, c, grouping_id), F.lit(label)).otherwise(text).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fill_measures(df: DataFrame, cols: Sequence[str] = MEASURE_COLUMNS, value: int = 0) -> DataFrame:
    """Replace null measures with ``value``; other columns are untouched."""
    return df.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in cols else F.col(c) for c in df.columns])


def align_measures(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Match per-group measure tables on their group key, null equal to null.

    Groups present in any table are kept; a measure is null where its table
    lacks the group.  Each table must hold one row per key, so no key is
    hot and Spark's own full outer join is used.
    """
    from ledgercube.operators.joins import join_null_safe

    return reduce(lambda a, b: join_null_safe(a, b, list(keys), "full", skew_safe=False), tables)


def union_all_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    """Stack tables matching columns by name; a missing column is null.

    Every row is kept; nothing is removed or merged.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)

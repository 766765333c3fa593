"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_label(
    labelled: DataFrame, label: str, key: str, size: int, seed: str, keep: Callable[[DataFrame], DataFrame]
) -> list:
    """About ``size`` rows of each label, or all if there are fewer, brought to
    the driver.  Rows are chosen by a hash of ``key``, so the choice is even
    and repeatable; ``keep`` narrows the columns of the chosen rows."""
    counts = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    if not counts:
        return []
    share = F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(1_000_000)) / 1_000_000
    chosen: Column = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (share < size / n))
    return keep(labelled.where(chosen)).collect()

"""Splitting records into fields and rendering rows as delimited lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(c: Column | str, sep: str = ",") -> Column:
    """Split text at every ``sep``: no quoting, no trimming, empty fields kept.

    ``n`` separators give ``n + 1`` fields and an empty text gives ``['']``, so
    joining the fields with ``sep`` gives back the text.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, re.escape(sep), -1)


def render_line(columns: Sequence[Column | str], sep: str = ", ") -> Column:
    """Join values as text with ``sep``, unquoted; null becomes ''.

    Nulls are replaced before joining, because ``concat_ws`` skips them and
    would shift later fields left.
    """
    parts = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit("")))
    return F.concat_ws(sep, *parts)

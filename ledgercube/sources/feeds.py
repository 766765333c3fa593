"""Delivered record feeds: one row per physical record of a delivered file.

Record 1 of every file is its header.  The other records are split at every
comma (no quoting, no trimming) and kept only with the expected number of
fields; a record whose quoted field holds a comma therefore has too many
fields and is dropped, as are blank records.  Numeric fields are typed by
position, leniently (unparsable text is null) or strictly (any unparsable
field is reported, and a strict load fails).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercube.functions.fields import split_fields
from ledgercube.functions.integers import integer_or_null
from ledgercube.sources.tables import INVOICE_SCHEMA, TIER_SCHEMA

INVOICE_WIDTH = len(INVOICE_SCHEMA.fields)
TIER_WIDTH = len(TIER_SCHEMA.fields)

# Numeric invoice fields checked by a strict load, in the order they are reported.
INVOICE_NUMERIC_FIELDS = ["invoice_id", "rating", "value"]


class StrictLoadError(ValueError):
    """Well-formed records hold numeric fields that are not integers."""


def with_fields(feed: DataFrame, line: str = "line", name: str = "fields") -> DataFrame:
    """Add the record's comma-separated fields as an array column."""
    return feed.withColumn(name, split_fields(F.col(line)))


def data_records(feed: DataFrame) -> DataFrame:
    """The records after each file's header (line_no above 1)."""
    return feed.where(F.col("line_no") > 1)


def well_formed(feed: DataFrame, width: int, line: str = "line") -> DataFrame:
    """Data records whose line has exactly ``width`` comma-separated fields."""
    return data_records(feed).where(F.size(split_fields(F.col(line))) == width)


def _typed(df: DataFrame, schema, keep: Sequence[str], line: str = "line") -> DataFrame:
    fields = split_fields(F.col(line))
    cols = [F.col(c) for c in keep]
    for i, f in enumerate(schema.fields):
        raw = fields.getItem(i)
        cols.append((integer_or_null(raw) if f.dataType.typeName() == "long" else raw).alias(f.name))
    return df.select(*cols)


def typed_invoice_records(feed: DataFrame, keep: Sequence[str] = ("file_name", "line_no", "received_at")) -> DataFrame:
    """Well-formed invoice records named and typed by position.

    Text fields are kept exactly ('' stays ''); a numeric field is the
    integer it spells after trimming spaces, else null.
    """
    return _typed(well_formed(feed, INVOICE_WIDTH), INVOICE_SCHEMA, [c for c in keep if c in feed.columns])


def typed_tier_records(feed: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Well-formed tier records: counter_party exactly, tier as an integer or null."""
    return _typed(well_formed(feed, TIER_WIDTH), TIER_SCHEMA, [c for c in keep if c in feed.columns])


def strict_violations(feed: DataFrame, line: str = "line") -> DataFrame:
    """Well-formed invoice records with a non-integer numeric field.

    ``bad_field`` names the first failing field in the order invoice_id,
    rating, value.  An empty result means a strict load succeeds.
    """
    fields = split_fields(F.col(line))
    position = {f.name: i for i, f in enumerate(INVOICE_SCHEMA.fields)}
    bad = None
    for name in reversed(INVOICE_NUMERIC_FIELDS):
        fails = integer_or_null(fields.getItem(position[name])).isNull()
        bad = F.when(fails, F.lit(name)) if bad is None else F.when(fails, F.lit(name)).otherwise(bad)
    checked = well_formed(feed, INVOICE_WIDTH).select("*", bad.alias("bad_field"))
    return checked.where(F.col("bad_field").isNotNull())


def strict_invoice_records(feed: DataFrame, keep: Sequence[str] = ("file_name", "line_no", "received_at")) -> DataFrame:
    """Typed invoice records, failing when any numeric field is not an integer.

    The check runs one job that stops at the first violation found.
    """
    first = strict_violations(feed).select("file_name", "line_no", "line", "bad_field").take(5)
    if first:
        shown = "; ".join(f"{r.file_name}:{r.line_no} {r.bad_field} in {r.line[:80]!r}" for r in first)
        raise StrictLoadError(f"records with non-integer numeric fields, e.g. {shown}")
    return typed_invoice_records(feed, keep)


def records_by_file(feed: DataFrame, width: int = INVOICE_WIDTH, line: str = "line") -> DataFrame:
    """Per delivered file: data records, those kept for their width, those
    dropped, and the dropped records that are blank.  Every occurrence of a
    record counts; a file with only its header has all counts 0."""
    is_data = F.col("line_no") > 1
    kept = is_data & (F.size(split_fields(F.col(line))) == width)
    blank = is_data & (F.col(line) == "")
    counts = feed.groupBy("file_name").agg(
        F.count(F.when(is_data, 1)).alias("records"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(blank, 1)).alias("blank"),
    )
    return counts.select("file_name", "records", "kept", (F.col("records") - F.col("kept")).alias("dropped"), "blank")

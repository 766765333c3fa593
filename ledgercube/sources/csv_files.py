"""Delimited files on storage: an invoice file and a tier file per run, as
they are delivered.

* ``read_csv_inferred``: header names, quotes honoured, column types inferred
  by Spark's CSV reader; CR, LF and CRLF record ends are all accepted.
* ``read_records``: the records of text files cut at a terminator (or at
  line breaks), each file's header record removed.  Files are read as lines,
  in splits, so a file of any size is spread over many tasks.
* ``roles_by_header_width`` / ``load_report_inputs``: which file is the
  invoice file (6-field header) and which the tier file (2 fields), in any
  argument order; a missing or repeated role is an error naming the files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercube.functions.fields import split_fields
from ledgercube.sources.drops import ROLE_BY_WIDTH, BatchRoleError
from ledgercube.sources.feeds import INVOICE_WIDTH, TIER_WIDTH
from ledgercube.sources.tables import INVOICE_SCHEMA, TIER_SCHEMA


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV files with a header, quotes honoured, types inferred from the data."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("escape", '"')
        .csv(_paths(paths))
    )


def read_records(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """The records of text files: path and record, headers removed.

    Without ``line_sep`` records end at CR, LF or CRLF; with it, only at
    ``line_sep``.  A file's header is the first record of the split that
    starts the file; it is found with a per-file aggregate, not by reading
    the file whole.
    """
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    lines = reader.load(_paths(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("record"),
    )
    headers = (
        lines.where(F.col("__block") == 0).groupBy("path").agg(F.min("__row").alias("__row"))
    )
    return lines.join(headers, ["path", "__row"], "left_anti").select("path", "record")


def header_widths(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Each file's header width: path, width (fields split at every comma)."""
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    lines = reader.load(_paths(paths)).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
        F.col("value").alias("record"),
    )
    first = lines.where(F.col("__block") == 0).groupBy("path").agg(F.min_by("record", "__row").alias("header"))
    return first.select("path", F.size(split_fields(F.col("header"))).cast("bigint").alias("width"))


def roles_by_header_width(
    spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None
) -> dict[str, str]:
    """The invoice file and the tier file among ``paths``, by header width.

    Other widths are ignored.  Raises ``BatchRoleError`` naming every file and
    its width when a role is missing or given more than once.
    """
    widths = {r.path: r.width for r in header_widths(spark, paths, line_sep).collect()}
    found: dict[str, list[str]] = {role: [] for role in ROLE_BY_WIDTH.values()}
    for path, width in sorted(widths.items()):
        role = ROLE_BY_WIDTH.get(width)
        if role:
            found[role].append(path)
    if any(len(v) != 1 for v in found.values()):
        listing = "; ".join(f"{p} (width {w})" for p, w in sorted(widths.items()))
        raise BatchRoleError(f"need exactly one invoice file and one tier file; got {listing}")
    return {role: v[0] for role, v in found.items()}


def load_report_inputs(
    spark: SparkSession, paths: str | Sequence[str], strict: bool = False, line_sep: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Typed invoices and tiers from two files in any order.

    By default the files are read as CSV (quotes honoured; short records
    padded, long ones cut; unparsable numbers null).  With ``strict=True``
    records are split at every comma, kept only at the right width, and a
    non-integer number raises.
    """
    from ledgercube.functions.integers import integer_or_null

    roles = roles_by_header_width(spark, paths, line_sep)
    out = []
    for role, schema, width in (("invoices", INVOICE_SCHEMA, INVOICE_WIDTH), ("tiers", TIER_SCHEMA, TIER_WIDTH)):
        if strict:
            recs = read_records(spark, roles[role], line_sep)
            fields = split_fields(F.col("record"))
            recs = recs.where(F.size(fields) == width)
            cols = []
            for i, f in enumerate(schema.fields):
                raw = fields.getItem(i)
                cols.append((integer_or_null(raw) if f.dataType.typeName() == "long" else raw).alias(f.name))
            typed = recs.select(*cols, F.col("record"))
            numeric = [f.name for f in schema.fields if f.dataType.typeName() == "long"]
            bad = typed.where(F.exists(F.array(*[F.col(c).isNull() for c in numeric]), lambda x: x))
            first = bad.select("record").take(3)
            if first:
                raise ValueError(f"{roles[role]}: non-integer numbers in records such as {[r.record for r in first]}")
            out.append(typed.drop("record"))
        else:
            text = ", ".join(f"`{f.name}` string" for f in schema.fields)
            reader = spark.read.schema(text).option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
            if line_sep is not None:
                reader = reader.option("lineSep", line_sep)
            raw = reader.csv(roles[role])
            out.append(
                raw.select(
                    *[
                        (integer_or_null(F.col(f.name)) if f.dataType.typeName() == "long" else F.col(f.name)).alias(f.name)
                        for f in schema.fields
                    ]
                )
            )
    return out[0], out[1]

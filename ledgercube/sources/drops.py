"""Dropped files: whole delimited files that arrive in batch folders.

A drop is a table of ``path, content`` (``read_drop_folder`` builds it from a
real folder).  A batch is the folder of a path.  Every file is cut into
records; the width of its header (record 1, split at every comma) gives its
role: 6 fields is the invoice file, 2 the tier file, anything else is ignored.
A batch needs exactly one file of each role.

In such a table each file is one row, exploded into records inside the task that
holds it.  ``read_drop_records`` reads files from storage in splits instead, so
many tasks share one large file.  Both give ``DropRecords``, which the reports
are made from.  Per-batch facts are grouped aggregates joined back, never a
gathering of a batch into one place.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgercube.functions.fields import split_fields
from ledgercube.sources.feeds import INVOICE_WIDTH, TIER_WIDTH

# File roles by header width.
ROLE_BY_WIDTH = {INVOICE_WIDTH: "invoices", TIER_WIDTH: "tiers"}

# A record break: CRLF (one break), a bare CR or a bare LF.
LINE_BREAK = "\r\n|\r|\n"


class BatchRoleError(ValueError):
    """A batch lacks a file role or holds one more than once."""


def read_drop_folder(spark: SparkSession, folder: str | list[str], relative_to: str | None = None) -> DataFrame:
    """Every file below ``folder`` (or several folders) as one row: path,
    content, modified_at.

    Files are read whole, terminators included, with the modification time
    the file system reports.  With ``relative_to``, paths are given relative
    to that folder.
    """
    folders = [folder] if isinstance(folder, str) else list(folder)
    path = F.col("_metadata.file_path")
    if relative_to is not None:
        path = relative_path(path, relative_to)
    return (
        spark.read.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .load(folders)
        .select(
            path.alias("path"),
            F.col("value").alias("content"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )


def relative_path(path: Column, base: str) -> Column:
    """``path`` without the ``base`` folder (and a ``file:`` scheme) in front."""
    base = base.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return F.regexp_replace(path, "^(file:)?" + re.escape(base) + "/", "")


def batch_of(path: Column | str) -> Column:
    """The folder of a path: the text before its last '/', '' when none."""
    col = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(col, r"^(.*)/", 1)


def _cut(content: Column, pattern: str, end_pattern: str) -> Column:
    parts = F.split(content, pattern, -1)
    # A break at the very end does not start another record.
    return F.when(content.rlike(end_pattern), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def split_records(content: Column | str) -> Column:
    """The records of a file's content, cut at CR, LF or CRLF."""
    col = F.col(content) if isinstance(content, str) else content
    return _cut(col, LINE_BREAK, r"[\r\n]\z")


def split_records_at(content: Column | str, line_sep: str) -> Column:
    """The records of a file's content, cut at ``line_sep`` and nothing else."""
    if not line_sep:
        raise ValueError("a record terminator must not be empty")
    col = F.col(content) if isinstance(content, str) else content
    sep = re.escape(line_sep)
    return _cut(col, sep, f"(?s){sep}\\z")


def file_records(files: DataFrame, line_sep: str | None = None, keep=("path",)) -> DataFrame:
    """One row per record: ``keep`` columns, record_no (the header is 1), record."""
    records = split_records("content") if line_sep is None else split_records_at("content", line_sep)
    return files.select(*keep, F.posexplode(records).alias("__pos", "record")).select(
        *keep, (F.col("__pos") + 1).cast("bigint").alias("record_no"), "record"
    )


def header_width(content: Column | str, line_sep: str | None = None) -> Column:
    """Number of comma-separated fields of the first record (cut at CR or LF,
    or at ``line_sep`` when given)."""
    col = F.col(content) if isinstance(content, str) else content
    if line_sep is None:
        first = F.regexp_extract(col, r"^[^\r\n]*", 0)
    else:
        first = F.split(col, re.escape(line_sep), 2).getItem(0)
    return F.size(split_fields(first)).cast("bigint")


def role_of(width: Column) -> Column:
    """The role of a file by its header width; null when ignored."""
    role = F.lit(None).cast("string")
    for w, name in ROLE_BY_WIDTH.items():
        role = F.when(width == w, F.lit(name)).otherwise(role)
    return role


def file_roles(files: DataFrame, line_sep: str | None = None) -> DataFrame:
    """Each file with its batch, header width and role (null when ignored)."""
    width = header_width("content", line_sep)
    return files.select("*", batch_of("path").alias("batch"), width.alias("width"), role_of(width).alias("role"))


@dataclass(frozen=True)
class DropRecords:
    """Dropped files, cut into records.

    ``files``: path, batch, width and role of every file; ``records``: batch,
    path, role, record_no (the header is 1) and record of the files with a role.
    """

    files: DataFrame
    records: DataFrame

    def union(self, other: DropRecords) -> DropRecords:
        return DropRecords(self.files.unionByName(other.files), self.records.unionByName(other.records))

    def written(self, folder: str) -> DropRecords:
        """The same records, cut only once and read from ``folder``."""
        spark = self.files.sparkSession
        self.files.write.parquet(f"{folder}/files")
        self.records.write.parquet(f"{folder}/records")
        return DropRecords(spark.read.parquet(f"{folder}/files"), spark.read.parquet(f"{folder}/records"))


def cut_files(files: DataFrame, line_sep: str | None = None) -> DropRecords:
    """The records of a table of whole files (path, content)."""
    roles = file_roles(files, line_sep)
    records = file_records(roles.where(F.col("role").isNotNull()), line_sep=line_sep, keep=("batch", "path", "role"))
    return DropRecords(roles.select("path", "batch", "width", "role"), records)


def read_drop_records(
    spark: SparkSession, paths: str | Sequence[str], work_dir: str, line_sep: str | None = None, batch: str | None = None
) -> DropRecords:
    """The records of files on storage, each file read in splits by many tasks.

    ``paths`` are files or folders.  The lines are written once to ``work_dir`` (a
    fresh folder on shared storage) with their split and place; a small table of
    splits then gives every line its record number, and every file its header.
    ``batch`` makes all files one batch; by default a file's folder is its batch.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    path = F.col("_metadata.file_path").alias("path")
    reader = spark.read.format("text").option("recursiveFileLookup", True)
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    reader.load(paths).select(
        path, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("record"),
    ).write.parquet(f"{work_dir}/lines")
    lines = spark.read.parquet(f"{work_dir}/lines")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("path", "block").agg(
        F.min("place").alias("first"), F.count("*").alias("n"), F.min_by("record", "place").alias("header"))
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # An empty file has no line, but it is still one of its batch.
    width = F.size(split_fields(F.coalesce("header", F.lit("")))).cast("bigint")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths).select(path)
        .join(splits.where("before = 0").select("path", "header"), "path", "left")
        .select("path", (F.lit(batch) if batch is not None else batch_of("path")).alias("batch"), width.alias("width"),
                role_of(width).alias("role"))
    )
    files.write.parquet(f"{work_dir}/files")
    files = spark.read.parquet(f"{work_dir}/files")
    number = (F.col("before") + F.col("place") - F.col("first") + 1).cast("bigint")
    records = lines.join(splits.select("path", "block", "first", "before"), ["path", "block"]).join(
        files.where(F.col("role").isNotNull()).select("path", "batch", "role"), "path"
    ).select("batch", "path", "role", number.alias("record_no"), "record")
    return DropRecords(files, records)


def batch_roles(roles: DataFrame) -> DataFrame:
    """Per batch: the number of files of each role, ``ok`` when each is exactly
    one, and ``reason`` naming what is missing or repeated."""
    counts = roles.groupBy("batch").agg(
        *[F.count(F.when(F.col("role") == r, 1)).alias(f"n_{r}") for r in ROLE_BY_WIDTH.values()]
    )
    problems = []
    for r in ROLE_BY_WIDTH.values():
        n = F.col(f"n_{r}")
        problems.append(F.when(n == 0, F.lit(f"no {r} file")))
        problems.append(F.when(n > 1, F.concat(n.cast("string"), F.lit(f" {r} files"))))
    reason = F.concat_ws("; ", *problems)
    ok = F.lit(True)
    for r in ROLE_BY_WIDTH.values():
        ok = ok & (F.col(f"n_{r}") == 1)
    return counts.select("*", ok.alias("ok"), F.when(~ok, reason).alias("reason"))


def roles_with_status(files: DataFrame) -> DataFrame:
    """Each file's role plus ``batch_ok`` from its batch's role counts."""
    roles = file_roles(files)
    status = batch_roles(roles).select("batch", F.col("ok").alias("batch_ok"))
    return roles.join(status, "batch")


def require_complete_roles(roles: DataFrame) -> None:
    """Raise ``BatchRoleError`` naming the files and widths of a batch whose
    roles are missing or repeated, and how many such batches there are;
    ``batch_roles`` lists them all."""
    bad = batch_roles(roles).where(~F.col("ok"))
    count, first = bad.agg(F.count("*"), F.min(F.struct("batch", "reason"))).first()
    if not count:
        return
    files = roles.where(F.col("batch").eqNullSafe(F.lit(first.batch))).select("path", "width").orderBy("path").collect()
    listing = "; ".join(f"{f.path} (width {f.width})" for f in files)
    raise BatchRoleError(f"file roles missing or repeated in {count} batches; {first.batch}: {first.reason}. Files: {listing}")


def invoice_csv_schema() -> str:
    """All-text schema for quote-aware parsing of invoice records."""
    from ledgercube.sources.tables import INVOICE_COLUMNS

    return ", ".join(f"{c} string" for c in INVOICE_COLUMNS)


def invoice_csv_schema_names() -> list[str]:
    from ledgercube.sources.tables import INVOICE_COLUMNS

    return list(INVOICE_COLUMNS)


def tier_csv_schema() -> str:
    from ledgercube.sources.tables import TIER_COLUMNS

    return ", ".join(f"{c} string" for c in TIER_COLUMNS)


def parse_csv_record(record: Column | str, schema: str) -> Column:
    """Quote-aware parse of one record into a struct of text fields.

    A quoted field keeps its commas and loses its quotes; a short record is
    padded with nulls and extra fields are dropped; an empty field is null;
    other text, spaces included, stays as written.
    """
    col = F.col(record) if isinstance(record, str) else record
    return F.from_csv(col, schema, {"mode": "PERMISSIVE", "escape": '"'})

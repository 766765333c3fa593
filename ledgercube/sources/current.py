"""A table of current invoices, kept up to date delivery by delivery.

The table holds each invoice number in its newest usable version, and beside it
the records that could not be used, each with its reason.  Which version is newest
depends on the records alone, so deliveries may come in any order and more than once.

Every load writes a complete new version of the table and then makes it current,
so readers never see half a load.  Loads into one table must not overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercube.functions.fields import split_fields
from ledgercube.functions.integers import integer_or_null
from ledgercube.sources import feeds, versions
from ledgercube.sources.tables import INVOICE_COLUMNS

ORIGIN = ["received_at", "file_name", "line_no"]


def with_reason(feed: DataFrame) -> DataFrame:
    """Data records with the reason why they can't be used, or null."""
    fields = split_fields("line")
    width = F.size(fields)
    reason = F.when(width != feeds.INVOICE_WIDTH, F.concat(width.cast("string"), F.lit(f" fields instead of {feeds.INVOICE_WIDTH}")))
    for name in feeds.INVOICE_NUMERIC_FIELDS:
        number = integer_or_null(F.get(fields, F.lit(INVOICE_COLUMNS.index(name))))
        reason = reason.when(number.isNull(), F.lit(f"{name} is not an integer"))
    return feeds.data_records(feed).withColumn("reason", reason)


def newest_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice_id: the last received, then of the greatest file name
    and line number."""
    others = [c for c in INVOICE_COLUMNS if c != "invoice_id"]
    newest = invoices.groupBy("invoice_id").agg(F.max(F.struct(*ORIGIN, *others)).alias("x"))
    return newest.select("invoice_id", *[F.col(f"x.{c}").alias(c) for c in (*others, "file_name", "line_no", "received_at")])


def load_delivery(feed: DataFrame, table: str) -> None:
    """Add delivered records (file_name, line_no, received_at, line) to the table
    in the folder ``table``, which the first load creates."""
    spark = feed.sparkSession
    checked = with_reason(feed.select("file_name", "line_no", "received_at", "line"))
    usable = feeds.typed_invoice_records(checked.where("reason is null"))
    unusable = checked.where("reason is not null")
    if versions.has_version(spark, table):
        usable = usable.unionByName(current_invoices(spark, table))
        unusable = unusable.unionByName(quarantined_records(spark, table))
    version = versions.new_version(table)
    newest_invoices(usable).write.parquet(f"{version}/invoices")
    unusable.dropDuplicates(["file_name", "line_no", "received_at"]).write.parquet(f"{version}/quarantine")
    versions.publish(spark, table, version)


def current_invoices(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{versions.current_version(spark, table)}/invoices")


def quarantined_records(spark: SparkSession, table: str) -> DataFrame:
    """Records that could not be used, with their reason."""
    return spark.read.parquet(f"{versions.current_version(spark, table)}/quarantine")

"""Typed tables: the invoice facts, the tier dimension and the delivered feeds.

Every reader takes the folder that holds the tables; nothing here knows where
that folder is.  Parquet scans keep column pruning and filter pushdown, so a
job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column names and types of the invoice facts, in file order.
INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("legal_entity", T.StringType()),
        T.StructField("counter_party", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("value", T.LongType()),
    ]
)

# Column names and types of the counterparty tier dimension, in file order.
TIER_SCHEMA = T.StructType(
    [
        T.StructField("counter_party", T.StringType()),
        T.StructField("tier", T.LongType()),
    ]
)

INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]
TIER_COLUMNS = [f.name for f in TIER_SCHEMA.fields]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def read_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tiers")


def read_invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice records as delivered: file_name, line_no, line, received_at."""
    return read_table(spark, data_dir, "invoice_feed")


def read_tier_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier records as delivered: file_name, line_no, line."""
    return read_table(spark, data_dir, "tier_feed")


def read_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole dropped files as rows: path, content, modified_at."""
    return read_table(spark, data_dir, "drop_files")

"""Join the files of each dropped batch on the column names that they share.

Nothing but the headers tells what a file holds.  Files of a batch with the same
set of names are one table.  The table with the most columns is the main one, and
every other table that shares names with it is left joined on all of them.

Rows are kept as name and value pairs, so one plan serves all batches whatever
their columns.  It has one join for each further table that any batch has; the
number of batches plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercube.functions.fields import split_fields
from ledgercube.sources.drops import batch_of, file_records

PAIRS = "array<struct<name: string, value: string>>"


def batch_tables(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables of each batch (batch, names) and their rows (batch, names,
    pairs).  ``names`` is sorted.  Files that repeat a name are left out, and so
    are records with another number of fields than their header."""
    headers = files.select(
        "path", batch_of("path").alias("batch"), split_fields(F.regexp_extract("content", r"^[^\r\n]*", 0)).alias("header")
    ).where(F.size("header") == F.size(F.array_distinct("header"))).withColumn("names", F.array_sort("header"))
    fields = file_records(files).where("record_no > 1").select("path", split_fields(F.col("record")).alias("values"))
    rows = fields.join(headers, "path").where(F.size("header") == F.size("values"))
    pairs = F.array_sort(F.arrays_zip(F.col("header").alias("name"), F.col("values").alias("value"))).cast(PAIRS)
    return headers.select("batch", "names").distinct(), rows.select("batch", "names", pairs.alias("pairs"))


def _with_names(pairs: str, names: str, there: bool) -> Column:
    return F.filter(pairs, lambda x: F.array_contains(names, x["name"]) == F.lit(there))


def auto_join(files: DataFrame) -> DataFrame:
    """One row per joined record: batch and ``fields``, its name and value pairs
    sorted by name and value, null first.

    Shared names stand once.  The other columns of a joined table always stand,
    with null where nothing matched.  Matches are exact text and multiply rows.
    """
    tables, rows = batch_tables(files)
    main = tables.groupBy("batch").agg(F.min(F.struct(-F.size("names"), "names"))["names"].alias("main"))
    others = tables.join(main, "batch").where("names <> main").withColumn("shared", F.array_intersect("main", "names")).where("size(shared) > 0")
    others = others.withColumn("number", F.row_number().over(Window.partitionBy("batch").orderBy("names"))).drop("main")
    joined = rows.join(main.withColumnRenamed("main", "names"), ["batch", "names"]).select("batch", "pairs", F.array().cast(PAIRS).alias("more"))
    for number in range(1, (others.agg(F.max("number")).first()[0] or 0) + 1):
        table = others.where(F.col("number") == number).drop("number")
        right = rows.join(table, ["batch", "names"]).select(
            "batch", _with_names("pairs", "shared", True).alias("key"), _with_names("pairs", "shared", False).alias("found"))
        joined = joined.join(table, "batch", "left").withColumn("key", _with_names("pairs", "shared", True))
        empty = F.transform(F.array_except("names", "shared"), lambda n: F.struct(n.alias("name"), F.lit(None).cast("string").alias("value")))
        joined = joined.join(right, ["batch", "key"], "left").select(
            "batch", "pairs", F.concat("more", F.coalesce("found", empty, F.array().cast(PAIRS))).alias("more"))
    return joined.select("batch", F.sort_array(F.concat("pairs", "more")).alias("fields"))

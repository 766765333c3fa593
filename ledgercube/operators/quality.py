"""Data-quality checks: repeated keys, keys found on one side only, and the
balance of a subtotal report.

Each check aggregates before it joins, with partial aggregation before every
shuffle, so one very frequent key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercube.operators.aggregate import STATUS_MEASURES


def duplicate_keys(df: DataFrame, key: str, compare: Sequence[str] | None = None) -> DataFrame:
    """Keys on more than one row: ``copies`` rows and ``versions`` distinct
    rows among them (over ``compare``, by default every column; null equal to
    null, text compared exactly), and ``conflicting`` when versions exceed 1.

    Two grouped aggregates: distinct rows first, then keys, so a key with
    very many copies is reduced map-side in both steps.
    """
    compare = [c for c in (df.columns if compare is None else compare) if c != key]
    distinct_rows = df.groupBy(key, *compare).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") > 1).withColumn("conflicting", F.col("versions") > 1)


def one_sided_keys(left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str) -> DataFrame:
    """Keys present on one side only, null being a key of its own.

    One row per such key: ``side`` names the table holding it and
    ``row_count`` its number of rows there.

    Each side is counted by the null-safe join key itself (the text with
    null as '' plus a null flag), so the join reuses the hash partitioning
    of the two aggregates and adds no shuffle of its own.
    """

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.coalesce(F.col(key), F.lit("")).alias("__k"), F.isnull(key).alias("__z")).agg(
            F.count(F.lit(1)).alias(name)
        )

    lk, rk = counts(left, "__ln").alias("__a"), counts(right, "__rn").alias("__b")
    cond = (F.col("__a.__k") == F.col("__b.__k")) & (F.col("__a.__z") == F.col("__b.__z"))
    joined = lk.join(rk, cond, "full")
    text = F.coalesce(F.col("__a.__k"), F.col("__b.__k"))
    is_null = F.coalesce(F.col("__a.__z"), F.col("__b.__z"))
    return joined.where(F.col("__ln").isNull() | F.col("__rn").isNull()).select(
        F.when(is_null, F.lit(None).cast("string")).otherwise(text).alias(key),
        F.when(F.col("__rn").isNull(), F.lit(left_name)).otherwise(F.lit(right_name)).alias("side"),
        F.coalesce(F.col("__ln"), F.col("__rn")).alias("row_count"),
    )


class ReportBalanceError(AssertionError):
    """A grouping set of a subtotal report does not carry the data's totals."""


def check_report_totals(report: DataFrame, invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per grouping id: report rows, total of each status sum, and ``ok``
    when the totals equal those of the joined data.

    The joined totals come straight from the invoices, each times the tier rows
    of its counterparty, and share no code with the report.  Only one row per grouping set reaches
    the driver; a set that does not balance raises ``ReportBalanceError``.
    """
    copies = tiers.groupBy(F.col("counter_party").alias("__key")).agg(F.count(F.lit(1)).alias("__copies"))
    joined = invoices.join(copies, F.col("counter_party").eqNullSafe(F.col("__key")), "left")
    # One job: the joined totals count as grouping id -1.
    totals = joined.agg(
        F.lit(-1).cast("bigint").alias("grouping_id"),
        F.lit(0).cast("bigint").alias("report_rows"),
        *[
            F.coalesce(F.sum(F.when(F.col("status") == status, F.col("value") * F.coalesce("__copies", F.lit(1)))), F.lit(0))
            .alias(f"{m}_total")
            for m, status in STATUS_MEASURES.items()
        ],
    )
    per_set = report.groupBy("grouping_id").agg(
        F.count(F.lit(1)).alias("report_rows"),
        *[F.sum(m).alias(f"{m}_total") for m in STATUS_MEASURES],
    )
    rows = per_set.unionByName(totals).collect()
    expected = next(r for r in rows if r["grouping_id"] == -1)
    result = []
    for r in sorted((r for r in rows if r["grouping_id"] != -1), key=lambda r: r["grouping_id"]):
        ok = all(r[f"{m}_total"] == expected[f"{m}_total"] for m in STATUS_MEASURES)
        result.append((r["grouping_id"], r["report_rows"], r["sum_arap_total"], r["sum_accr_total"], ok))
    bad = [r[0] for r in result if not r[4]]
    if bad:
        raise ReportBalanceError(f"grouping sets {bad} do not carry the joined totals {expected.asDict()}")
    return report.sparkSession.createDataFrame(
        result, "grouping_id bigint, report_rows bigint, sum_arap_total bigint, sum_accr_total bigint, ok boolean"
    )


def spelling_variants(df: DataFrame, columns: Sequence[str], value: str = "value") -> DataFrame:
    """Texts of a column that differ only in case or in spaces at their ends.

    One row per column and spelling that has another variant: the variant with the
    most rows (``main_spelling``; the smallest of several), the spelling's own rows
    and the sum of their ``value``.  Null texts have no spelling.  Rows are counted
    in one pass for all columns, so only distinct spellings are joined.
    """
    counted = df.groupingSets([[c] for c in columns], *columns).agg(
        F.grouping_id().alias("id"), F.count("*").alias("row_count"), F.coalesce(F.sum(value), F.lit(0)).alias("value_sum"))
    # The one column that is not rolled up has a clear bit.
    full, n = (1 << len(columns)) - 1, len(columns)
    name, spelling = F.lit(None).cast("string"), F.lit(None).cast("string")
    for i, c in enumerate(columns):
        own = F.col("id") == full - (1 << (n - 1 - i))
        name, spelling = F.when(own, F.lit(c)).otherwise(name), F.when(own, F.col(c)).otherwise(spelling)
    spellings = counted.select(
        name.alias("column_name"), spelling.alias("spelling"), "row_count", "value_sum"
    ).where("spelling is not null").withColumn("folded", F.lower(F.trim("spelling")))
    main = spellings.groupBy("column_name", "folded").agg(
        F.count("*").alias("variants"), F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"].alias("main_spelling")
    ).where("variants > 1")
    return spellings.join(main, ["column_name", "folded"]).select(
        "column_name", "spelling", "main_spelling", "row_count", "value_sum")

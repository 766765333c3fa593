"""What changes between two versions of the subtotal report.

Report rows are matched by their grouping id and labels, null equal to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgercube.operators.aggregate import align_measures
from ledgercube.plans import report as rpt

ROW = ["grouping_id", "legal_entity", "counterparty", "tier"]
MEASURES = ["max_rating", "sum_arap", "sum_accr"]


def newest_deliveries(feed: DataFrame) -> DataFrame:
    """Each record (file_name, line_no) once, as it was delivered last."""
    return feed.groupBy("file_name", "line_no").agg(F.max(F.struct("received_at", "line")).alias("x")).select(
        "file_name", "line_no", "x.received_at", "x.line")


def report_differences(report: DataFrame, other: DataFrame, prefix: str) -> DataFrame:
    """Rows that are in one report only or differ in a measure.  The other
    report's measures carry ``prefix``; a report without the row has nulls."""
    other = other.select(*ROW, *[F.col(m).alias(prefix + m) for m in MEASURES])
    both = align_measures([report.select(*ROW, *MEASURES), other], ROW)
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(prefix + m))
    return both.where(~same).select(*ROW, *MEASURES, *[prefix + m for m in MEASURES])


def month_of(time: str) -> Column:
    """The month of a timestamp in UTC, such as 2026-03, in any session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")


def monthly_changes(invoices: DataFrame, tiers: DataFrame) -> DataFrame:
    """Rows of the left-join report that are new or changed at each month-end.

    ``invoices`` carry the ``month`` in which they came.  Every invoice is summed
    once, in its own month; a running maximum and running sums over the few months
    of a report row give the report at each month-end, which is never built whole.
    """
    by_month = rpt.ReportSpec(how="left", always=("month",))
    joined = rpt.join_measures(
        rpt.fact_measures(invoices, by_month), tiers,
        rpt.ReportSpec(how="left", dimensions=("month", *by_month.dimensions)),
    )
    parts = rpt.label_report(rpt.grouping_sets_of_joined(joined, by_month), by_month).withColumnRenamed("counter_party", "counterparty")
    months = Window.partitionBy(*ROW).orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = parts.select("month", *ROW, *[
        F.coalesce((F.max if m == "max_rating" else F.sum)(m).over(so_far), F.lit(0)).alias(m) for m in MEASURES])
    # A row's measures are never null, so a null means that it was not there before.
    changes = totals.select("*", *[F.lag(m).over(months).alias(f"old_{m}") for m in MEASURES])
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"old_{m}"))
    return changes.where(~same)

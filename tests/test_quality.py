"""The balance check rejects a report that lost or doubled a value."""

import pytest
from pyspark.sql import functions as F

from ledgercube.operators.quality import ReportBalanceError, check_report_totals
from ledgercube.plans.report import subtotal_report


def test_a_wrong_report_fails(spark):
    # Made-up invoices and tiers.
    invoices = spark.createDataFrame(
        [(1, "L1", "K1", 3, "ARAP", 10), (2, "L2", "K2", 1, "ACCR", 7)],
        "invoice_id long, legal_entity string, counter_party string, rating long, status string, value long")
    tiers = spark.createDataFrame([("K1", 1), ("K1", 2)], "counter_party string, tier long")
    report = subtotal_report(invoices, tiers, with_grouping_id=True)
    assert all(r.ok for r in check_report_totals(report, invoices, tiers).collect())
    one = (F.col("grouping_id") == 3) & (F.col("legal_entity") == "L1")
    for wrong in (report.where(~one), report.union(report.where(one)), report.withColumn("sum_accr", F.lit(0))):
        with pytest.raises(ReportBalanceError):
            check_report_totals(wrong, invoices, tiers)

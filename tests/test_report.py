"""The subtotal report on the sample, on edge cases, and its laws."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgercube.operators.aggregate import non_empty_subsets
from ledgercube.plans import report as rpt
from tests.samples import invoices_df, parse_rows, report_rows, tiers_df


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("how", ["full", "left"])
def test_sample_report_matches_golden_rows(spark, how):
    report = rpt.subtotal_report(invoices_df(spark), tiers_df(spark), rpt.ReportSpec(how=how))
    assert Counter(rows(report)) == Counter(report_rows())


def test_sample_sorted_report_is_in_report_order(spark):
    report = rpt.sorted_report(invoices_df(spark), tiers_df(spark))
    got = [tuple(r)[:-1] for r in report.orderBy("position").collect()]
    assert got == report_rows()
    assert [r.position for r in report.orderBy("position").collect()] == list(range(1, len(got) + 1))


def test_sums_balance_in_every_grouping_set(spark):
    report = rpt.subtotal_report(invoices_df(spark), tiers_df(spark), with_grouping_id=True)
    totals = report.groupBy("grouping_id").agg(F.sum("sum_arap"), F.sum("sum_accr")).collect()
    assert len(totals) == 7 and {(r[1], r[2]) for r in totals} == {(446, 452)}
    assert 7 not in {r.grouping_id for r in totals}


EDGE_INVOICES = """invoice_id,legal_entity,counter_party,rating,status,value
1,L1,C1,2,ARAP,10
2,L1,C9,5,ACCR,7
3,L1,C1,6,VOID,99"""

EDGE_TIERS = """counter_party,tier
C1,1
C2,10"""

EDGE_REPORT = """L1,C1,1,6,10,0
L1,C1,Total,6,10,0
L1,C9,,5,0,7
L1,C9,Total,5,0,7
L1,Total,,5,0,7
L1,Total,1,6,10,0
L1,Total,Total,6,10,7
Total,C1,1,6,10,0
Total,C1,Total,6,10,0
Total,C2,10,0,0,0
Total,C2,Total,0,0,0
Total,C9,,5,0,7
Total,C9,Total,5,0,7
Total,Total,,5,0,7
Total,Total,1,6,10,0
Total,Total,10,0,0,0
,C2,10,0,0,0
,C2,Total,0,0,0
,Total,10,0,0,0
,Total,Total,0,0,0"""


def test_unmatched_keys_and_third_status_in_report_order(spark):
    report = rpt.sorted_report(invoices_df(spark, EDGE_INVOICES), tiers_df(spark, EDGE_TIERS))
    got = [tuple(r)[:-1] for r in report.orderBy("position").collect()]
    assert got == parse_rows(EDGE_REPORT, ["str", "str", "str", "int", "int", "int"])


def test_left_report_keeps_only_invoiced_rows(spark):
    report = rpt.subtotal_report(
        invoices_df(spark, EDGE_INVOICES), tiers_df(spark, EDGE_TIERS), rpt.ReportSpec(how="left")
    )
    expected = [r for r in parse_rows(EDGE_REPORT, ["str"] * 3 + ["int"] * 3) if r[3:] != (0, 0, 0)]
    assert Counter(rows(report)) == Counter(expected)


def test_null_key_label_shows_zero_but_keeps_entity_null(spark):
    spec = rpt.ReportSpec(null_label="0")
    report = rpt.subtotal_report(invoices_df(spark, EDGE_INVOICES), tiers_df(spark, EDGE_TIERS), spec)
    got = set(rows(report))
    assert ("L1", "C9", "0", 5, 0, 7) in got
    assert (None, "C2", "10", 0, 0, 0) in got


def test_null_keys_match_and_duplicate_tiers_multiply(spark):
    inv = spark.createDataFrame(
        [(1, "L1", None, 3, "ARAP", 5), (2, "L1", "C1", 1, "ARAP", 10)], "invoice_id long, legal_entity string,"
        " counter_party string, rating long, status string, value long"
    )
    tie = spark.createDataFrame([(None, 7), ("C1", 1), ("C1", 1)], "counter_party string, tier long")
    report = {(r[0], r[1], r[2]): r[3:] for r in rows(rpt.subtotal_report(inv, tie))}
    assert report[("L1", None, "7")] == (3, 5, 0)
    assert report[("L1", "C1", "1")] == (1, 20, 0)
    assert report[("L1", "C1", "Total")] == (1, 20, 0)


def test_real_total_entity_is_told_apart_by_grouping_id(spark):
    inv = spark.createDataFrame(
        [(1, "Total", "C1", 3, "ARAP", 5)], "invoice_id long, legal_entity string, counter_party string,"
        " rating long, status string, value long"
    )
    tie = spark.createDataFrame([("C1", 1)], "counter_party string, tier long")
    report = rows(rpt.subtotal_report(inv, tie, with_grouping_id=True))
    keyed = Counter((r[0], r[1], r[2], r[6]) for r in report)
    assert keyed[("Total", "C1", "1", 0)] == 1 and keyed[("Total", "C1", "1", 4)] == 1
    assert len(report) == 7


def test_tiers_sort_as_numbers_and_entities_as_text(spark):
    inv = spark.createDataFrame(
        [(1, "Zeta", "C1", 1, "ARAP", 1), (2, "L1", "C2", 1, "ARAP", 1)], "invoice_id long, legal_entity string,"
        " counter_party string, rating long, status string, value long"
    )
    tie = spark.createDataFrame([("C1", 10), ("C2", 2)], "counter_party string, tier long")
    report = rpt.sorted_report(inv, tie).orderBy("position").collect()
    tiers_of_total_total = [r.tier for r in report if r.legal_entity == "Total" and r.counterparty == "Total"]
    assert tiers_of_total_total == ["2", "10"]
    entities = [r.legal_entity for r in report]
    assert entities.index("Total") < entities.index("Zeta")


def test_empty_inputs_give_empty_report(spark):
    assert rpt.subtotal_report(invoices_df(spark).limit(0), tiers_df(spark).limit(0)).count() == 0


def test_no_invoices_full_outer_gives_zero_measures(spark):
    report = rows(rpt.subtotal_report(invoices_df(spark).limit(0), tiers_df(spark)))
    assert len(report) == 25 and all(r[3:] == (0, 0, 0) for r in report)


def test_dimension_choice_gives_all_non_empty_groupings(spark):
    spec = rpt.ReportSpec(dimensions=("legal_entity", "tier"))
    report = rpt.subtotal_report(invoices_df(spark), tiers_df(spark), spec, with_grouping_id=True)
    assert {r.grouping_id for r in report.collect()} == {0, 1, 2}
    assert non_empty_subsets(["a", "b", "c"]) == [["a"], ["b"], ["c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c"]]


def test_grouping_sets_equal_separate_groupings(spark):
    inv, tie = invoices_df(spark), tiers_df(spark)
    raw = rpt.report_grouping_sets(inv, tie)
    joined = inv.join(tie, "counter_party", "full")
    for gid, dims in [(3, ["legal_entity"]), (5, ["counter_party"]), (1, ["legal_entity", "counter_party"])]:
        plain = joined.groupBy(*dims).agg(F.max("rating").alias("m"))
        subset = raw.where(F.col("grouping_id") == gid).select(*dims, F.col("max_rating").alias("m"))
        assert Counter(rows(plain)) == Counter(rows(subset))


def test_partitioning_does_not_change_the_report(spark):
    inv, tie = invoices_df(spark), tiers_df(spark)
    a = rows(rpt.subtotal_report(inv.repartition(1), tie.repartition(1)))
    b = rows(rpt.subtotal_report(inv.repartition(7), tie.repartition(3)))
    assert Counter(a) == Counter(b)


def test_report_plan_has_one_join_one_expand_and_no_python(spark):
    report = rpt.subtotal_report(invoices_df(spark), tiers_df(spark))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Expand") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert sum(plan.count(j) for j in ("SortMergeJoin", "BroadcastHashJoin", "ShuffledHashJoin")) == 1


def test_duplicate_tier_row_fans_out_and_doubles_sums(spark):
    from ledgercube.operators.joins import join_null_safe
    from tests.samples import SAMPLE_TIERS

    tiers = tiers_df(spark, SAMPLE_TIERS + "\nK7,1")
    # 15 invoices, and those 5 with K7 once more.
    assert join_null_safe(invoices_df(spark), tiers, "counter_party", "full").count() == 20
    report = {tuple(r)[:3]: tuple(r)[3:] for r in rpt.subtotal_report(invoices_df(spark), tiers).collect()}
    assert report[("North", "K7", "1")] == (5, 400, 620)
    assert report[("Total", "K7", "Total")] == (5, 488, 644)


def test_hyphens_and_negative_tiers_keep_their_labels(spark):
    inv = spark.createDataFrame(
        [(1, "L-1", "C-1", 2, "ARAP", 7)], "invoice_id long, legal_entity string, counter_party string,"
        " rating long, status string, value long"
    )
    tie = spark.createDataFrame([("C-1", -1)], "counter_party string, tier long")
    report = set(rows(rpt.subtotal_report(inv, tie)))
    assert ("L-1", "C-1", "-1", 2, 7, 0) in report and ("Total", "Total", "-1", 2, 7, 0) in report


def test_zero_labels_do_not_merge_a_real_zero_with_a_null(spark):
    inv = spark.createDataFrame(
        [(1, "L1", "0", 1, "ARAP", 5), (2, "L1", None, 2, "ARAP", 7)], "invoice_id long, legal_entity string,"
        " counter_party string, rating long, status string, value long"
    )
    tie = spark.createDataFrame([("0", 3)], "counter_party string, tier long")
    report = rows(rpt.subtotal_report(inv, tie, rpt.ReportSpec(null_label="0")))
    assert Counter((r[0], r[1], r[2]) for r in report)[("L1", "0", "Total")] == 2


@pytest.mark.parametrize("dims", [("counter_party",), ("tier",), ("legal_entity",)])
def test_single_dimension_reports_equal_plain_groupings(spark, dims):
    inv, tie = invoices_df(spark), tiers_df(spark)
    report = rpt.subtotal_report(inv, tie, rpt.ReportSpec(dimensions=dims))
    joined = inv.join(tie, "counter_party", "full")
    plain = joined.groupBy(*dims).agg(
        F.coalesce(F.max("rating"), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("status") == "ARAP", F.col("value"))), F.lit(0)),
        F.coalesce(F.sum(F.when(F.col("status") == "ACCR", F.col("value"))), F.lit(0)),
    )
    expected = Counter((None if r[0] is None else str(r[0]), *r[1:]) for r in rows(plain))
    assert Counter(rows(report)) == expected

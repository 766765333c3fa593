"""Plan shapes that keep the jobs scalable."""

import pytest

from ledgercube.jobs import feeds, tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_level_full_join_is_left_join_plus_anti_join(spark, sf_dir):
    plan = plan_of(tables.full_outer_join(spark, sf_dir))
    assert "FullOuter" not in plan
    assert "LeftOuter" in plan and "LeftAnti" in plan


def test_right_join_is_inner_join_plus_anti_join(spark, sf_dir):
    plan = plan_of(tables.right_join(spark, sf_dir))
    assert "RightOuter" not in plan and "LeftAnti" in plan


def test_one_sided_keys_shuffle_once_per_side(spark, sf_dir):
    assert plan_of(tables.unmatched_counterparties(spark, sf_dir)).count("Exchange") == 2


def test_duplicate_ids_aggregate_partially_before_each_shuffle(spark, sf_dir):
    plan = plan_of(tables.duplicate_invoice_ids(spark, sf_dir))
    assert plan.count("Exchange") == 2 and plan.count("HashAggregate") == 4
    assert plan.count("partial_count") == 2 and plan.count("partial_sum") == 1


def test_scans_read_only_the_columns_they_need(spark, sf_dir):
    plan = plan_of(tables.grouped_max(spark, sf_dir))
    assert "ReadSchema: struct<legal_entity:string,counter_party:string,rating:bigint>" in plan


def test_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_of(tables.filter_status(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,ARAP)]" in plan


@pytest.mark.parametrize(
    "job",
    [tables.subtotal_report, tables.sort_invoices, feeds.report_from_feed, feeds.typed_projection,
     ],
)
def test_no_python_in_the_row_path(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [feeds.report_from_feed])
def test_joined_rows_are_parted_by_size_before_they_are_grouped(spark, sf_dir, job):
    plan = plan_of(job(spark, sf_dir))
    assert "REBALANCE_PARTITIONS_BY_COL" in plan[plan.index("Expand"):plan.index("Join")]

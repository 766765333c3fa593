"""The streaming report: arriving files, restarts and compaction."""

import os
from collections import Counter

from ledgercube.plans import report as rpt
from ledgercube.streaming import feed_report
from tests.samples import SAMPLE_INVOICES, report_rows, tiers_df

FEED_DDL = "file_name string, line_no bigint, line string, received_at timestamp"


def _deliver(spark, landing, lines, first_line_no):
    import datetime as dt

    rows = [("f.csv", first_line_no + i, line, dt.datetime(2026, 1, 1)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FEED_DDL).coalesce(1).write.mode("append").parquet(landing)


def test_stream_with_restarts_and_compaction_equals_the_batch_report(spark, tmp_dir):
    landing, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("landing", "out", "checkpoint"))
    lines = SAMPLE_INVOICES.splitlines()
    tiers = tiers_df(spark)
    _deliver(spark, landing, lines[:1], 1)  # the header record is skipped
    chunks = [lines[1:7], lines[7:13], lines[13:]]
    line_no = 2
    for chunk in chunks:
        _deliver(spark, landing, chunk, line_no)
        line_no += len(chunk)
        q = feed_report.start_feed_report(
            spark, landing, tiers, out, checkpoint, max_files_per_trigger=1, snapshot=False, compact_every=2
        )
        q.awaitTermination()
    assert feed_report._newest_base(spark, out) is not None
    got = feed_report.current_report(spark, out, tiers).collect()
    assert Counter(map(tuple, got)) == Counter(report_rows())
    # A replayed delivery of the same rows counts again, as every row does.
    _deliver(spark, landing, lines[1:2], 2)
    q = feed_report.start_feed_report(spark, landing, tiers, out, checkpoint, snapshot=False, compact_every=2)
    q.awaitTermination()
    report = {tuple(r)[:3]: tuple(r)[3:] for r in feed_report.current_report(spark, out, tiers).collect()}
    assert report[("North", "K7", "1")] == (5, 200, 620)
    assert rpt.REPORT_COLUMNS == feed_report.current_report(spark, out, tiers).columns


def test_snapshots_follow_the_stream(spark, tmp_dir):
    landing, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("landing", "out", "checkpoint"))
    lines = SAMPLE_INVOICES.splitlines()
    tiers = tiers_df(spark)
    _deliver(spark, landing, lines, 1)
    feed_report.start_feed_report(spark, landing, tiers, out, checkpoint, snapshot=True).awaitTermination()
    snap = feed_report.latest_snapshot(spark, out).collect()
    assert Counter(map(tuple, snap)) == Counter(report_rows())


def test_no_task_holds_or_sorts_the_groups_of_earlier_deliveries(spark, tmp_dir):
    landing, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("landing", "out", "checkpoint"))
    _deliver(spark, landing, SAMPLE_INVOICES.splitlines(), 1)
    query = feed_report.start_feed_report(spark, landing, tiers_df(spark), out, checkpoint, snapshot=False)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"] == []
    plan = feed_report.latest_measures(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan


def test_a_replayed_compaction_keeps_its_base(spark, tmp_dir):
    landing, out, checkpoint = (os.path.join(tmp_dir, n) for n in ("landing", "out", "checkpoint"))
    _deliver(spark, landing, SAMPLE_INVOICES.splitlines(), 1)
    feed_report.start_feed_report(spark, landing, tiers_df(spark), out, checkpoint, snapshot=False).awaitTermination()
    for _ in range(2):
        feed_report.compact(spark, out, 0)
    assert Counter(map(tuple, feed_report.current_report(spark, out, tiers_df(spark)).collect())) == Counter(report_rows())

"""The table of current invoices after several deliveries.  All records are made
up for the tests."""

import datetime as dt
import itertools
import os

from ledgercube.sources import current
from ledgercube.sources.tables import read_invoice_feed

SCHEMA = "file_name string, line_no long, received_at timestamp, line string"


def record(file, line_no, day, line):
    return file, line_no, dt.datetime(2026, 3, day), line


FIRST = [
    record("a.csv", 1, 1, "invoice_id,legal_entity,counter_party,rating,status,value"),
    record("a.csv", 2, 1, "1,North,K1,3,ARAP,10"),
    record("a.csv", 3, 1, " 2 ,, K2,4,ACCR,20"),
    record("a.csv", 4, 1, "3,North,K1,3,ARAP"),
]
SECOND = [
    record("b.csv", 2, 2, "1,North,K1,5,ARAP,11"),
    record("b.csv", 3, 2, "2,South,K2,x,ACCR,21"),
    record("b.csv", 4, 2, ""),
]
# As late as the second delivery, but of a smaller file name.
THIRD = [record("a2.csv", 9, 2, "1,East,K1,9,ARAP,99"), record("a2.csv", 10, 2, "4,East,K4,1,PAID,+4")]


def test_order_and_repeats_of_deliveries_change_nothing(spark, tmp_dir):
    for n, order in enumerate([*itertools.permutations([FIRST, SECOND, THIRD]), [FIRST, SECOND, FIRST, THIRD, SECOND]]):
        table = os.path.join(tmp_dir, str(n))
        for rows in order:
            current.load_delivery(spark.createDataFrame(rows, SCHEMA), table)
        found = current.current_invoices(spark, table).orderBy("invoice_id").drop("received_at").collect()
        assert [tuple(r) for r in found] == [
            (1, "North", "K1", 5, "ARAP", 11, "b.csv", 2),
            (2, "", " K2", 4, "ACCR", 20, "a.csv", 3),
            (4, "East", "K4", 1, "PAID", 4, "a2.csv", 10),
        ]
        kept_out = current.quarantined_records(spark, table).orderBy("file_name", "line_no").collect()
        assert [(r.file_name, r.line_no, r.reason) for r in kept_out] == [
            ("a.csv", 4, "5 fields instead of 6"),
            ("b.csv", 3, "rating is not an integer"),
            ("b.csv", 4, "1 fields instead of 6"),
        ]


def test_one_load_equals_many(spark, data_root, tmp_dir):
    feed = read_invoice_feed(spark, os.path.join(data_root, "odd"))
    current.load_delivery(feed, f"{tmp_dir}/whole")
    files = [r.file_name for r in feed.select("file_name").distinct().orderBy("file_name").collect()]
    half = len(files) // 2
    current.load_delivery(feed.where(feed.file_name.isin(files[half:])), f"{tmp_dir}/parts")
    current.load_delivery(feed.where(feed.file_name.isin(files[:half])), f"{tmp_dir}/parts")
    for read in (current.current_invoices, current.quarantined_records):
        whole, parts = read(spark, f"{tmp_dir}/whole"), read(spark, f"{tmp_dir}/parts")
        assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty() and not whole.isEmpty()

"""Field splitting, strict integers, feed typing and the two sinks."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgercube.functions import integer_or_null, render_line, split_fields
from ledgercube.sources import feeds


def test_split_keeps_empty_fields_and_round_trips(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), ('1,"L,1",x',)], "line string")
    got = [r.f for r in df.select(split_fields("line").alias("f")).collect()]
    assert got == [["a", "", "b", ""], [""], ["1", '"L', '1"', "x"]]
    assert df.select(F.array_join(split_fields("line"), ",").alias("j")).collect() == [
        (r.line,) for r in df.collect()
    ]


@pytest.mark.parametrize(
    "text,value",
    [(" 7 ", 7), ("-12", -12), ("+5", 5), ("x", None), ("3.5", None), ("1e3", None), ("NaN", None), ("", None),
     ("--1", None), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("12\n", None),
     ("\t4", None)],
)
def test_strict_integers(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(integer_or_null("t").alias("v")).first().v
    assert got == value


def test_render_line_keeps_field_count_with_nulls(spark):
    df = spark.createDataFrame([(None, "b", -3)], "a string, b string, n bigint")
    assert df.select(render_line(["a", "b", "n"]).alias("l")).first().l == ", b, -3"


def _feed(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"


def test_typed_records_and_strict_load(spark):
    # Made-up delivered records, some deliberately malformed.
    feed = _feed(spark, [HEADER, "1,L1,C1,4,ARAP,10", "2,L1,C1,x,ARAP,10", "", "3,L1,C1,1,ARAP", ' 4 ,L1 ,c1,2, ARAP,1e3'])
    typed = {r.invoice_id: tuple(r)[3:] for r in feeds.typed_invoice_records(feed).collect()}
    assert typed == {1: ("L1", "C1", 4, "ARAP", 10), 2: ("L1", "C1", None, "ARAP", 10), 4: ("L1 ", "c1", 2, " ARAP", None)}
    bad = [(r.line_no, r.bad_field) for r in feeds.strict_violations(feed).collect()]
    assert sorted(bad) == [(3, "rating"), (6, "value")]
    with pytest.raises(feeds.StrictLoadError):
        feeds.strict_invoice_records(feed)
    counts = feeds.records_by_file(feed).first()
    assert (counts.records, counts.kept, counts.dropped, counts.blank) == (5, 3, 2, 1)

"""Dropped files: record cutting, roles, strict and quote-aware parsing, the
per-batch reports, and the command line."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgercube.sources import drops
from ledgercube.plans.report import REPORT_HEADER_NAMES
from tests.samples import SAMPLE_INVOICES, SAMPLE_TIERS, report_rows

FILES_SCHEMA = "path string, content string"


def sample_drop(spark, sep="\r", final="\r\n", batch="drop/b1", swap=False):
    inv = sep.join(SAMPLE_INVOICES.splitlines()) + final
    tie = sep.join(SAMPLE_TIERS.splitlines()) + final
    files = [(f"{batch}/dataset1.csv", inv), (f"{batch}/dataset2.csv", tie)]
    return spark.createDataFrame(files[::-1] if swap else files, FILES_SCHEMA)


@pytest.mark.parametrize("sep,final", [("\r", "\r\n"), ("\n", "\n"), ("\r\n", "\r\n"), ("\n", "")])
def test_record_breaks_give_the_same_records(spark, sep, final):
    recs = drops.file_records(sample_drop(spark, sep, final)).where(F.col("record_no") > 1)
    assert recs.count() == 15 + 4
    assert recs.where(F.col("record").rlike("[\r\n]")).count() == 0


def test_given_terminator_cuts_only_there(spark):
    files = spark.createDataFrame([("b/x.csv", "h;a\nb;;c;")], FILES_SCHEMA)
    got = [tuple(r) for r in drops.file_records(files, line_sep=";").orderBy("record_no").collect()]
    assert got == [("b/x.csv", 1, "h"), ("b/x.csv", 2, "a\nb"), ("b/x.csv", 3, ""), ("b/x.csv", 4, "c")]
    multi = spark.createDataFrame([("b/x.csv", "h<EOL>1<EOL>2")], FILES_SCHEMA)
    assert drops.file_records(multi, line_sep="<EOL>").count() == 3


def test_configured_master_is_kept(spark):
    from ledgercube.session import configured_session

    assert configured_session().sparkContext.master == spark.sparkContext.master

"""Delimited files on storage: inferred CSV, terminators, roles by width."""

import os

import pytest
from collections import Counter

from ledgercube.plans import report as rpt
from ledgercube.sources import csv_files
from ledgercube.sources.drops import BatchRoleError
from tests.samples import SAMPLE_INVOICES, SAMPLE_TIERS, report_rows


def _write(folder, name, text, sep, final):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(sep.join(text.splitlines()) + final)
    return path


@pytest.mark.parametrize("sep,final", [("\r", "\r\n"), ("\n", "\n"), ("\r\n", "")])
def test_sample_files_in_any_order_give_the_golden_report(spark, tmp_dir, sep, final):
    inv = _write(tmp_dir, "dataset1.csv", SAMPLE_INVOICES, sep, final)
    tie = _write(tmp_dir, "dataset2.csv", SAMPLE_TIERS, sep, final)
    for strict in (False, True):
        invoices, tiers = csv_files.load_report_inputs(spark, [tie, inv], strict=strict)
        report = rpt.subtotal_report(invoices, tiers)
        assert Counter(map(tuple, report.collect())) == Counter(report_rows())


def test_inferred_csv_types_and_quotes(spark, tmp_dir):
    path = _write(tmp_dir, "i.csv", 'invoice_id,legal_entity,v\n1,"L,1",2.5\n2,NA,3', "\n", "\n")
    df = csv_files.read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"invoice_id": "int", "legal_entity": "string", "v": "double"}
    assert [r.legal_entity for r in df.orderBy("invoice_id").collect()] == ["L,1", "NA"]


def test_custom_terminator_and_header_removal(spark, tmp_dir):
    path = _write(tmp_dir, "x.csv", "h1,h2\na,1\nb,2", ";", ";")
    got = sorted(r.record for r in csv_files.read_records(spark, path, line_sep=";").collect())
    assert got == ["a,1", "b,2"]


def test_missing_or_repeated_roles_raise_with_files_and_widths(spark, tmp_dir):
    inv = _write(tmp_dir, "a.csv", SAMPLE_INVOICES, "\n", "\n")
    inv2 = _write(tmp_dir, "b.csv", SAMPLE_INVOICES, "\n", "\n")
    with pytest.raises(BatchRoleError, match="a.csv \\(width 6\\)"):
        csv_files.roles_by_header_width(spark, [inv, inv2])

"""Command-line runs over files on storage: split files, files of different
folders, repeated runs, and plain Spark settings.

The file contents are made up for these tests.
"""

import os
import subprocess
import sys
import tempfile

import pytest

INVOICE_HEADER = "invoice_id,legal_entity,counter_party,rating,status,value"
TIERS = "counter_party,tier\nK1,2\nK2,3\n"


def _write(*names, content):
    path = os.path.join(*names)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(content)
    return path


def _invoices(n, sep="\n"):
    return sep.join([INVOICE_HEADER, *(f"{i},L{i % 5},K{i % 3},{i % 9},ARAP,{i}" for i in range(n))]) + sep


def test_runs_on_spark_without_any_settings(tmp_dir):
    inv, tie = _write(tmp_dir, "1.csv", content=_invoices(3)), _write(tmp_dir, "2.csv", content=TIERS)
    plain = {k: v for k, v in os.environ.items() if not k.startswith(("SPARK_", "PYSPARK_"))}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    settings = {**plain, "SPARK_CONF_DIR": tempfile.mkdtemp(), "PYTHONPATH": root}
    # A fresh process, since a running session keeps its settings.
    code = """
import sys
from pyspark.sql import SparkSession
from ledgercube import cli
SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
sys.exit(cli.main(sys.argv[1:]))
"""
    run = subprocess.run(
        [sys.executable, "-c", code, inv, tie, "-o", os.path.join(tmp_dir, "out")], env=settings, cwd=tmp_dir, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "plain: " in run.stdout and "sorted: " in run.stdout

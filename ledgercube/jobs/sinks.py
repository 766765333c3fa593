"""Jobs that write the report through a sink and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercube.functions.fields import render_line
from ledgercube.jobs import tables
from ledgercube.plans import report as rpt
from ledgercube.session import new_work_dir
from ledgercube.sources.tables import read_invoices, read_tiers
from ledgercube.sources.writers import (
    read_csv_exact,
    read_text_lines,
    with_file_line_numbers,
    write_csv,
    write_text_lines,
)

# Header line of the single-file text report.
TEXT_REPORT_HEADER = ", ".join(rpt.REPORT_HEADER_NAMES)

REPORT_SCHEMA = (
    "legal_entity string, counterparty string, tier string, max_rating bigint, sum_arap bigint, sum_accr bigint"
)

CSV_SINK_ROUNDTRIP_SQL = f"""
    SELECT legal_entity, counterparty, tier, max_rating, sum_arap, sum_accr, position AS line_no
    FROM ({tables.SORT_REPORT_SQL})
"""


def write_sorted_report_csv(report_with_position: DataFrame, path: str) -> None:
    """Write a numbered report as CSV part files in position order, each with
    the long header.

    The rows are range-partitioned on position, so part file ``i`` holds
    the ``i``-th run of positions, sorted within the file.
    """
    ordered = report_with_position.repartitionByRange("position").sortWithinPartitions("position")
    write_csv(ordered.drop("position"), path, header_names=rpt.REPORT_HEADER_NAMES)


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """A report written by ``write_sorted_report_csv``, with its data-line numbers."""
    return with_file_line_numbers(read_csv_exact(spark, path, REPORT_SCHEMA), "line_no")


def csv_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted full outer report written as CSV with the long header, then
    read back with line numbers equal to the report positions."""
    out = new_work_dir(spark, "report-csv")
    report = rpt.sorted_report(read_invoices(spark, data_dir), read_tiers(spark, data_dir))
    write_sorted_report_csv(report, out)
    return read_report_csv(spark, out)


FORMAT_LINES_SQL = f"""
    SELECT concat_ws(', ', COALESCE(legal_entity, ''), COALESCE(counterparty, ''), COALESCE(tier, ''),
                     CAST(max_rating AS VARCHAR), CAST(sum_arap AS VARCHAR), CAST(sum_accr AS VARCHAR)) AS line
    FROM ({tables.SUBTOTAL_REPORT_LEFT_SQL})
"""


def report_lines(report: DataFrame) -> DataFrame:
    """Each report row as one ', '-joined line, unquoted, null as ''."""
    return report.select(render_line(rpt.REPORT_COLUMNS).alias("line"))


def format_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of the left-join report as one comma-space delimited line."""
    return report_lines(tables.subtotal_report_left(spark, data_dir))


TEXT_SINK_ROUNDTRIP_SQL = f"SELECT unnest(string_split(line, chr(10))) AS line FROM ({FORMAT_LINES_SQL})"


def text_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-join report written as exactly one text file under the fixed
    comma-space header, then its lines read back."""
    out = new_work_dir(spark, "report-text")
    write_text_lines(format_lines(spark, data_dir), out, TEXT_REPORT_HEADER)
    return read_text_lines(spark, out)

"""Jobs over the delivered record feeds ``invoice_feed`` and ``tier_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercube.plans import report as rpt
from ledgercube.plans import report_changes as changes
from ledgercube.session import new_work_dir
from ledgercube.sources import feeds
from ledgercube.sources.tables import read_invoice_feed, read_tier_feed


def _int_sql(field: str) -> str:
    """DuckDB: the integer a text field spells after trimming spaces, else NULL."""
    return f"CASE WHEN regexp_full_match(trim({field}), '[+-]?[0-9]+') THEN TRY_CAST(trim({field}) AS BIGINT) END"


def _f(i: int) -> str:
    return f"string_split(line, ',')[{i}]"


SPLIT_FIELDS_SQL = "SELECT file_name, line_no, received_at, string_split(line, ',') AS fields FROM invoice_feed"


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered invoice record with its comma-separated fields."""
    feed = read_invoice_feed(spark, data_dir)
    return feeds.with_fields(feed).select("file_name", "line_no", "received_at", "fields")


_WELL_FORMED_INVOICES_SQL = "FROM invoice_feed WHERE line_no > 1 AND len(string_split(line, ',')) = 6"

DROP_MALFORMED_ROWS_SQL = f"SELECT file_name, line_no, received_at, line {_WELL_FORMED_INVOICES_SQL}"


def drop_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered invoice records with exactly six fields; others and headers dropped."""
    feed = read_invoice_feed(spark, data_dir)
    return feeds.well_formed(feed, feeds.INVOICE_WIDTH).select("file_name", "line_no", "received_at", "line")


_TYPED_INVOICES_SQL = f"""
    SELECT file_name, line_no, received_at, {_int_sql(_f(1))} AS invoice_id, {_f(2)} AS legal_entity,
           {_f(3)} AS counter_party, {_int_sql(_f(4))} AS rating, {_f(5)} AS status, {_int_sql(_f(6))} AS value
    {_WELL_FORMED_INVOICES_SQL}
"""

TYPED_PROJECTION_SQL = _TYPED_INVOICES_SQL


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed invoice records named and typed by position; unparsable
    numbers are null."""
    return feeds.typed_invoice_records(read_invoice_feed(spark, data_dir))


STRICT_TYPE_CHECK_SQL = f"""
    SELECT file_name, line_no, received_at, line,
           CASE WHEN {_int_sql(_f(1))} IS NULL THEN 'invoice_id'
                WHEN {_int_sql(_f(4))} IS NULL THEN 'rating'
                ELSE 'value' END AS bad_field
    {_WELL_FORMED_INVOICES_SQL}
      AND ({_int_sql(_f(1))} IS NULL OR {_int_sql(_f(4))} IS NULL OR {_int_sql(_f(6))} IS NULL)
"""


def strict_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed invoice records on which a strict typed load fails, with
    the first failing numeric field."""
    return feeds.strict_violations(read_invoice_feed(spark, data_dir)).select(
        "file_name", "line_no", "received_at", "line", "bad_field"
    )


MALFORMED_RECORDS_BY_FILE_SQL = """
    SELECT file_name,
           COUNT(*) FILTER (WHERE line_no > 1) AS records,
           COUNT(*) FILTER (WHERE line_no > 1 AND len(string_split(line, ',')) = 6) AS kept,
           COUNT(*) FILTER (WHERE line_no > 1 AND len(string_split(line, ',')) <> 6) AS dropped,
           COUNT(*) FILTER (WHERE line_no > 1 AND line = '') AS blank
    FROM invoice_feed GROUP BY file_name
"""


def malformed_records_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered invoice file: records kept and silently dropped by width."""
    return feeds.records_by_file(read_invoice_feed(spark, data_dir))


_TYPED_TIERS_SQL = f"""
    SELECT file_name, line_no, {_f(1)} AS counter_party, {_int_sql(_f(2))} AS tier
    FROM tier_feed WHERE line_no > 1 AND len(string_split(line, ',')) = 2
"""

TIER_RECORDS_TYPED_SQL = _TYPED_TIERS_SQL


def tier_records_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered tier records: headers skipped, two-field records typed."""
    return feeds.typed_tier_records(read_tier_feed(spark, data_dir))


REPORT_FROM_FEED_SQL = f"""
    WITH invoices AS ({_TYPED_INVOICES_SQL}),
         tiers AS ({_TYPED_TIERS_SQL}),
         j AS (SELECT i.legal_entity, i.counter_party, i.rating, i.status, i.value, t.tier
               FROM invoices i LEFT JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party)
    SELECT CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
           CASE WHEN GROUPING(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counterparty,
           CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
           COALESCE(MAX(rating), 0) AS max_rating,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ARAP'), 0) AS BIGINT) AS sum_arap,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ACCR'), 0) AS BIGINT) AS sum_accr
    FROM j
    GROUP BY GROUPING SETS ((legal_entity), (counter_party), (tier), (legal_entity, counter_party),
                            (legal_entity, tier), (counter_party, tier), (legal_entity, counter_party, tier))
"""


def feed_report_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Typed invoices and tiers parsed leniently from the two feeds."""
    invoices = feeds.typed_invoice_records(read_invoice_feed(spark, data_dir), keep=())
    tiers = feeds.typed_tier_records(read_tier_feed(spark, data_dir), keep=())
    return invoices, tiers


def report_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left-join subtotal report over records parsed from the feeds;
    every delivered row counts, re-deliveries and replays included."""
    invoices, tiers = feed_report_inputs(spark, data_dir)
    return rpt.subtotal_report(invoices, tiers, rpt.ReportSpec(how="left"))


def store_delivery_measures(feed: DataFrame, folder: str) -> None:
    """Add the partial measures of delivered invoice records to ``folder``: per
    file, entity and counterparty the greatest rating and the status sums.  A file
    may come in several parts, and parts in any order."""
    records = feeds.typed_invoice_records(feed, keep=("file_name",))
    spec = rpt.ReportSpec(how="left", always=("file_name",))
    rpt.fact_measures(records, spec).write.mode("append").parquet(folder)


def report_of_stored_measures(spark: SparkSession, folder: str, tiers: DataFrame) -> DataFrame:
    """The left-join report of all deliveries stored in ``folder``, from their
    measures alone."""
    merged = rpt.merge_measures(spark.read.parquet(folder), ["legal_entity", "counter_party"])
    return rpt.report_from_measures(merged, tiers, rpt.ReportSpec(how="left"))


REPORT_FROM_MEASURES_SQL = REPORT_FROM_FEED_SQL


def report_from_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report over all delivered files, from the partial measures stored for
    each; equal to the report over their records."""
    folder = new_work_dir(spark, "delivery-measures")
    store_delivery_measures(read_invoice_feed(spark, data_dir), folder)
    return report_of_stored_measures(spark, folder, feed_report_inputs(spark, data_dir)[1])


def _grouped_sql(invoices: str, month: str = "") -> str:
    """DuckDB: the report over typed invoice rows, with its grouping id and
    optionally by month."""
    sets = ["legal_entity", "counter_party", "tier", "legal_entity, counter_party", "legal_entity, tier", "counter_party, tier",
            "legal_entity, counter_party, tier"]
    return f"""
    SELECT {month} CAST(GROUPING(legal_entity, counter_party, tier) AS BIGINT) AS grouping_id,
           CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
           CASE WHEN GROUPING(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counterparty,
           CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
           COALESCE(MAX(rating), 0) AS max_rating,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ARAP'), 0) AS BIGINT) AS sum_arap,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ACCR'), 0) AS BIGINT) AS sum_accr
    FROM (SELECT i.*, t.tier FROM ({invoices}) i LEFT JOIN ({_TYPED_TIERS_SQL}) t USING (counter_party))
    GROUP BY GROUPING SETS ({', '.join(f'({month} {s})' for s in sets)})"""


REDELIVERY_EFFECT_SQL = f"""
    WITH every AS ({_grouped_sql(_TYPED_INVOICES_SQL)}),
    once AS ({_grouped_sql(f"""
        SELECT * FROM ({_TYPED_INVOICES_SQL} AND (file_name, line_no, received_at) IN (
            SELECT (file_name, line_no, MAX(received_at)) FROM invoice_feed GROUP BY file_name, line_no))
        QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name, line_no) = 1""")})
    SELECT COALESCE(e.grouping_id, o.grouping_id) AS grouping_id, COALESCE(e.legal_entity, o.legal_entity) AS legal_entity,
           COALESCE(e.counterparty, o.counterparty) AS counterparty, COALESCE(e.tier, o.tier) AS tier,
           e.max_rating, e.sum_arap, e.sum_accr,
           o.max_rating AS once_max_rating, o.sum_arap AS once_sum_arap, o.sum_accr AS once_sum_accr
    FROM every e FULL JOIN once o ON e.grouping_id = o.grouping_id AND e.legal_entity IS NOT DISTINCT FROM o.legal_entity
        AND e.counterparty IS NOT DISTINCT FROM o.counterparty AND e.tier IS NOT DISTINCT FROM o.tier
    WHERE (e.max_rating, e.sum_arap, e.sum_accr) IS DISTINCT FROM (o.max_rating, o.sum_arap, o.sum_accr)
"""


def redelivery_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows distorted by records that were delivered more than once, and
    what they would be if each counted once, as delivered last."""
    spec = rpt.ReportSpec(how="left")
    feed, (invoices, tiers) = read_invoice_feed(spark, data_dir), feed_report_inputs(spark, data_dir)
    once = feeds.typed_invoice_records(changes.newest_deliveries(feed), keep=())
    return changes.report_differences(
        rpt.subtotal_report(invoices, tiers, spec, with_grouping_id=True),
        rpt.subtotal_report(once, tiers, spec, with_grouping_id=True), "once_")


MONTHLY_REPORT_CHANGES_SQL = f"""
    WITH typed AS (SELECT *, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS received FROM ({_TYPED_INVOICES_SQL})),
    months AS (SELECT month, LAG(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT received AS month FROM typed)),
    r AS ({_grouped_sql("SELECT m.month, typed.* FROM months m JOIN typed ON typed.received <= m.month", "month,")})
    SELECT r.*, o.max_rating AS old_max_rating, o.sum_arap AS old_sum_arap, o.sum_accr AS old_sum_accr
    FROM r JOIN months m USING (month) LEFT JOIN r o ON o.month = m.before AND r.grouping_id = o.grouping_id
        AND r.legal_entity IS NOT DISTINCT FROM o.legal_entity
        AND r.counterparty IS NOT DISTINCT FROM o.counterparty AND r.tier IS NOT DISTINCT FROM o.tier
    WHERE (r.max_rating, r.sum_arap, r.sum_accr) IS DISTINCT FROM (o.max_rating, o.sum_arap, o.sum_accr)
"""


def monthly_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month-end, the report rows that are new or changed since the one before."""
    records = feeds.typed_invoice_records(read_invoice_feed(spark, data_dir), keep=("received_at",))
    tiers = feed_report_inputs(spark, data_dir)[1]
    return changes.monthly_changes(records.withColumn("month", changes.month_of("received_at")), tiers)

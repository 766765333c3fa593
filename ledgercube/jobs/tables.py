"""Jobs over the typed ``invoices`` and ``tiers`` tables: the subtotal report
in its variants, its building blocks, joins, and data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercube.operators import aggregate as agg
from ledgercube.operators import quality
from ledgercube.operators.joins import join_null_safe, left_join_prefer_right
from ledgercube.operators.ordering import with_position
from ledgercube.plans import report as rpt
from ledgercube.sources.tables import INVOICE_COLUMNS, read_invoices, read_tiers

INVOICE_DIMS = ["legal_entity", "counter_party"]

# -- shared SQL fragments (DuckDB) ---------------------------------------------------------

_FULL_JOIN_SQL = """
    SELECT i.invoice_id, i.legal_entity, COALESCE(i.counter_party, t.counter_party) AS counter_party,
           i.rating, i.status, i.value, t.tier
    FROM invoices i FULL JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

_LEFT_JOIN_SQL = """
    SELECT i.invoice_id, i.legal_entity, i.counter_party, i.rating, i.status, i.value, t.tier
    FROM invoices i LEFT JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

_SEVEN_SETS = """GROUPING SETS ((legal_entity), (counter_party), (tier), (legal_entity, counter_party),
                   (legal_entity, tier), (counter_party, tier), (legal_entity, counter_party, tier))"""


def _report_sql(join_sql: str, extra: str = "") -> str:
    return f"""
    WITH j AS ({join_sql})
    SELECT CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
           CASE WHEN GROUPING(counter_party) = 1 THEN 'Total' ELSE counter_party END AS counterparty,
           CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
           COALESCE(MAX(rating), 0) AS max_rating,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ARAP'), 0) AS BIGINT) AS sum_arap,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ACCR'), 0) AS BIGINT) AS sum_accr{extra}
    FROM j
    GROUP BY {_SEVEN_SETS}
    """


# -- the report and its variants -----------------------------------------------------------

SUBTOTAL_REPORT_SQL = _report_sql(_FULL_JOIN_SQL)


def subtotal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice subtotals by entity, counterparty and tier, full outer joined
    with tiers, for every non-empty grouping of the three."""
    return rpt.subtotal_report(read_invoices(spark, data_dir), read_tiers(spark, data_dir))


SUBTOTAL_REPORT_LEFT_SQL = _report_sql(_LEFT_JOIN_SQL)


def subtotal_report_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subtotal report over a left join: only invoiced counterparties."""
    spec = rpt.ReportSpec(how="left")
    return rpt.subtotal_report(read_invoices(spark, data_dir), read_tiers(spark, data_dir), spec)


REPORT_WITH_GROUPING_ID_SQL = _report_sql(
    _FULL_JOIN_SQL, ",\n           CAST(GROUPING(legal_entity, counter_party, tier) AS BIGINT) AS grouping_id"
)


def report_with_grouping_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full outer report plus its grouping id (4 entity, 2 counterparty,
    1 tier rolled up), which tells subtotals from real values named Total."""
    return rpt.subtotal_report(read_invoices(spark, data_dir), read_tiers(spark, data_dir), with_grouping_id=True)


REPORT_NULL_KEY_ZERO_SQL = f"""
    WITH j AS ({_FULL_JOIN_SQL})
    SELECT CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
           CASE WHEN GROUPING(counter_party) = 1 THEN 'Total' ELSE COALESCE(counter_party, '0') END AS counterparty,
           CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE COALESCE(CAST(tier AS VARCHAR), '0') END AS tier,
           COALESCE(MAX(rating), 0) AS max_rating,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ARAP'), 0) AS BIGINT) AS sum_arap,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ACCR'), 0) AS BIGINT) AS sum_accr
    FROM j
    GROUP BY {_SEVEN_SETS}
"""


def report_null_key_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full outer report with spreadsheet-style labels: a null counterparty
    or tier inside the grouping shows '0'; a null entity stays null."""
    spec = rpt.ReportSpec(null_label="0")
    return rpt.subtotal_report(read_invoices(spark, data_dir), read_tiers(spark, data_dir), spec)


REPORT_BY_DIMENSIONS_SQL = f"""
    WITH j AS ({_FULL_JOIN_SQL})
    SELECT CASE WHEN GROUPING(legal_entity) = 1 THEN 'Total' ELSE legal_entity END AS legal_entity,
           CASE WHEN GROUPING(tier) = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
           CAST(GROUPING(legal_entity, tier) AS BIGINT) AS grouping_id,
           COALESCE(MAX(rating), 0) AS max_rating,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ARAP'), 0) AS BIGINT) AS sum_arap,
           CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ACCR'), 0) AS BIGINT) AS sum_accr
    FROM j
    GROUP BY GROUPING SETS ((legal_entity), (tier), (legal_entity, tier))
"""


def report_by_dimensions(spark: SparkSession, data_dir: str, dimensions=("legal_entity", "tier")) -> DataFrame:
    """The report over a caller-chosen dimension list (here entity and tier),
    joined on counterparty as usual, with its grouping id."""
    spec = rpt.ReportSpec(dimensions=tuple(dimensions))
    report = rpt.subtotal_report(read_invoices(spark, data_dir), read_tiers(spark, data_dir), spec, with_grouping_id=True)
    return report.select(*[spec.output_name(d) for d in spec.dimensions], "grouping_id", *spec.measures)


SORT_REPORT_SQL = f"""
    WITH r AS ({REPORT_WITH_GROUPING_ID_SQL})
    SELECT legal_entity, counterparty, tier, max_rating, sum_arap, sum_accr,
           ROW_NUMBER() OVER (ORDER BY legal_entity ASC NULLS LAST, counterparty ASC NULLS FIRST,
                              CASE WHEN tier = 'Total' AND grouping_id & 1 = 1 THEN 1 ELSE 0 END,
                              TRY_CAST(tier AS BIGINT) ASC NULLS FIRST, grouping_id) AS position
    FROM r
"""


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full outer report in report order, numbered by position."""
    return rpt.sorted_report(read_invoices(spark, data_dir), read_tiers(spark, data_dir))


# -- the report's building blocks ----------------------------------------------------------

GROUPING_SETS_ALL_SUBSETS_SQL = f"""
    WITH j AS ({_FULL_JOIN_SQL})
    SELECT legal_entity, counter_party, tier,
           CAST(GROUPING(legal_entity, counter_party, tier) AS BIGINT) AS grouping_id,
           MAX(rating) AS max_rating,
           CAST(SUM(value) FILTER (WHERE status = 'ARAP') AS BIGINT) AS sum_arap,
           CAST(SUM(value) FILTER (WHERE status = 'ACCR') AS BIGINT) AS sum_accr
    FROM j
    GROUP BY {_SEVEN_SETS}
"""


def grouping_sets_all_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined invoices aggregated over all seven non-empty groupings in one
    pass, before labels and zero-filling."""
    return rpt.report_grouping_sets(read_invoices(spark, data_dir), read_tiers(spark, data_dir))


LABEL_TOTALS_SQL = f"""
    WITH g AS ({GROUPING_SETS_ALL_SUBSETS_SQL})
    SELECT CASE WHEN grouping_id & 4 = 4 THEN 'Total' ELSE legal_entity END AS legal_entity,
           CASE WHEN grouping_id & 2 = 2 THEN 'Total' ELSE counter_party END AS counter_party,
           CASE WHEN grouping_id & 1 = 1 THEN 'Total' ELSE CAST(tier AS VARCHAR) END AS tier,
           grouping_id, max_rating, sum_arap, sum_accr
    FROM g
"""


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouping-sets result with rolled-up dimensions shown as Total."""
    raw = rpt.report_grouping_sets(read_invoices(spark, data_dir), read_tiers(spark, data_dir))
    return rpt.label_report(raw)


REPORT_PROJECTION_SQL = SUBTOTAL_REPORT_SQL


def report_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six report columns, named and ordered, from the labelled result."""
    labelled = label_totals(spark, data_dir)
    return rpt.finish_report(labelled)


_ENTITY_PARTY_MEASURES_SQL = """
    WITH g AS (SELECT DISTINCT legal_entity, counter_party FROM invoices),
         m AS (SELECT legal_entity, counter_party, MAX(rating) AS max_rating FROM invoices GROUP BY ALL),
         a AS (SELECT legal_entity, counter_party, CAST(SUM(value) AS BIGINT) AS sum_arap
               FROM invoices WHERE status = 'ARAP' GROUP BY ALL),
         c AS (SELECT legal_entity, counter_party, CAST(SUM(value) AS BIGINT) AS sum_accr
               FROM invoices WHERE status = 'ACCR' GROUP BY ALL)
    SELECT g.legal_entity, g.counter_party, m.max_rating, a.sum_arap, c.sum_accr
    FROM g
    LEFT JOIN m ON g.legal_entity IS NOT DISTINCT FROM m.legal_entity AND g.counter_party IS NOT DISTINCT FROM m.counter_party
    LEFT JOIN a ON g.legal_entity IS NOT DISTINCT FROM a.legal_entity AND g.counter_party IS NOT DISTINCT FROM a.counter_party
    LEFT JOIN c ON g.legal_entity IS NOT DISTINCT FROM c.legal_entity AND g.counter_party IS NOT DISTINCT FROM c.counter_party
"""

ALIGN_MEASURES_SQL = _ENTITY_PARTY_MEASURES_SQL


def _measure_tables(invoices: DataFrame) -> list[DataFrame]:
    return [
        agg.grouped_max(invoices, INVOICE_DIMS),
        agg.grouped_sum_by_status(invoices, INVOICE_DIMS, "ARAP", name="sum_arap"),
        agg.grouped_sum_by_status(invoices, INVOICE_DIMS, "ACCR", name="sum_accr"),
    ]


def align_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """A max table and two status-sum tables, computed separately, matched
    into one row per (entity, counterparty) with null equal to null."""
    return agg.align_measures(_measure_tables(read_invoices(spark, data_dir)), INVOICE_DIMS)


FILL_NULLS_SQL = f"""
    WITH m AS ({_ENTITY_PARTY_MEASURES_SQL})
    SELECT legal_entity, counter_party, COALESCE(max_rating, 0) AS max_rating,
           COALESCE(sum_arap, 0) AS sum_arap, COALESCE(sum_accr, 0) AS sum_accr
    FROM m
"""


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned measures with missing ones set to 0; keys keep their nulls."""
    return agg.fill_measures(align_measures(spark, data_dir))


GROUPED_MAX_SQL = "SELECT legal_entity, counter_party, MAX(rating) AS max_rating FROM invoices GROUP BY ALL"


def grouped_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest rating per entity and counterparty, whatever the status."""
    return agg.grouped_max(read_invoices(spark, data_dir), INVOICE_DIMS)


GROUPED_SUM_BY_STATUS_SQL = """
    SELECT legal_entity, counter_party, CAST(SUM(value) AS BIGINT) AS sum_arap
    FROM invoices WHERE status = 'ARAP' GROUP BY ALL
"""


def grouped_sum_by_status(spark: SparkSession, data_dir: str, status: str = "ARAP") -> DataFrame:
    """Sum of value per entity and counterparty over one exact status."""
    return agg.grouped_sum_by_status(read_invoices(spark, data_dir), INVOICE_DIMS, status, name="sum_arap")


FILTER_STATUS_SQL = "SELECT * FROM invoices WHERE status = 'ARAP'"


def filter_status(spark: SparkSession, data_dir: str, status: str = "ARAP") -> DataFrame:
    """The invoices of one status, compared exactly."""
    return read_invoices(spark, data_dir).where(F.col("status") == F.lit(status))


RENAME_COLUMNS_SQL = """
    SELECT invoice_id, legal_entity, counter_party AS counterparty, rating, status, value FROM invoices
"""


def rename_columns(spark: SparkSession, data_dir: str, mapping=None) -> DataFrame:
    """The invoices with report column names; unmapped names stay, mapping
    entries for absent columns are ignored."""
    mapping = {"counter_party": "counterparty"} if mapping is None else mapping
    invoices = read_invoices(spark, data_dir)
    return invoices.withColumnsRenamed({k: v for k, v in mapping.items() if k in invoices.columns})


UNION_ALL_BY_NAME_SQL = """
    SELECT legal_entity, NULL::VARCHAR AS counter_party, MAX(rating) AS max_rating, NULL::BIGINT AS sum_arap
    FROM invoices GROUP BY legal_entity
    UNION ALL
    SELECT NULL::VARCHAR, counter_party, NULL::BIGINT, CAST(SUM(value) AS BIGINT)
    FROM invoices WHERE status = 'ARAP' GROUP BY counter_party
"""


def union_all_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-entity maxima stacked with per-counterparty ARAP sums, by name."""
    invoices = read_invoices(spark, data_dir)
    a = agg.grouped_max(invoices, ["legal_entity"])
    b = agg.grouped_sum_by_status(invoices, ["counter_party"], "ARAP", name="sum_arap")
    return agg.union_all_by_name([a, b]).select("legal_entity", "counter_party", "max_rating", "sum_arap")


# -- joins ---------------------------------------------------------------------------------

LEFT_JOIN_SQL = _LEFT_JOIN_SQL

INNER_JOIN_SQL = """
    SELECT i.*, t.tier FROM invoices i JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

RIGHT_JOIN_SQL = """
    SELECT i.invoice_id, i.legal_entity, t.counter_party, i.rating, i.status, i.value, t.tier
    FROM invoices i RIGHT JOIN tiers t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
"""

FULL_OUTER_JOIN_SQL = _FULL_JOIN_SQL


def _join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return join_null_safe(read_invoices(spark, data_dir), read_tiers(spark, data_dir), "counter_party", how)


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice with its counterparty's tier (null when it has none)."""
    return _join(spark, data_dir, "left")


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice and tier pairs whose counterparty matches."""
    return _join(spark, data_dir, "inner")


def right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tier row with its matching invoices (invoice columns null if none)."""
    return _join(spark, data_dir, "right")


def full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices and tiers, keeping unmatched rows of both, one key column."""
    return _join(spark, data_dir, "full")


LEFT_JOIN_MULTI_KEY_SQL = """
    WITH r AS (SELECT legal_entity AS entity, counter_party AS party, MIN(rating) AS rating, TRUE AS matched
               FROM invoices GROUP BY ALL)
    SELECT i.invoice_id, i.legal_entity, i.counter_party,
           CASE WHEN r.matched THEN r.rating ELSE i.rating END AS rating, i.status, i.value
    FROM invoices i LEFT JOIN r
      ON i.legal_entity IS NOT DISTINCT FROM r.entity AND i.counter_party IS NOT DISTINCT FROM r.party
"""


def left_join_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices left-joined on two differently named keys to a per-(entity,
    counterparty) table; the clashing ``rating`` takes the right value."""
    invoices = read_invoices(spark, data_dir)
    right = invoices.groupBy(F.col("legal_entity").alias("entity"), F.col("counter_party").alias("party")).agg(
        F.min("rating").alias("rating")
    )
    joined = left_join_prefer_right(invoices, right, ["legal_entity", "counter_party"], ["entity", "party"])
    return joined.select("invoice_id", "legal_entity", "counter_party", "rating", "status", "value")


SORT_INVOICES_SQL = f"""
    WITH j AS ({_FULL_JOIN_SQL})
    SELECT *, ROW_NUMBER() OVER (
        ORDER BY invoice_id ASC NULLS LAST, legal_entity ASC NULLS FIRST, counter_party ASC NULLS FIRST,
                 rating ASC NULLS FIRST, status ASC NULLS FIRST, value ASC NULLS FIRST, tier ASC NULLS FIRST
    ) AS position
    FROM j
"""


def sort_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full outer joined rows numbered by invoice number, missing last.

    Ties on the invoice number are broken by the other columns, so positions
    are reproducible.
    """
    joined = full_outer_join(spark, data_dir)
    order = [F.col("invoice_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in [*INVOICE_COLUMNS[1:], "tier"]
    ]
    return with_position(joined, order)


# -- data-quality checks -------------------------------------------------------------------

DUPLICATE_INVOICE_IDS_SQL = """
    WITH v AS (SELECT invoice_id, legal_entity, counter_party, rating, status, value, COUNT(*) AS n
               FROM invoices GROUP BY ALL)
    SELECT invoice_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS versions, COUNT(*) > 1 AS conflicting
    FROM v GROUP BY invoice_id HAVING SUM(n) > 1
"""


def duplicate_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice numbers on more than one row: copies, distinct versions, and
    whether the versions conflict."""
    return quality.duplicate_keys(read_invoices(spark, data_dir), "invoice_id")


DUPLICATE_TIER_KEYS_SQL = """
    WITH v AS (SELECT counter_party, tier, COUNT(*) AS n FROM tiers GROUP BY ALL)
    SELECT counter_party, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS distinct_tiers
    FROM v GROUP BY counter_party HAVING SUM(n) > 1
"""


def duplicate_tier_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties listed more than once in tiers, with their tier count."""
    dup = quality.duplicate_keys(read_tiers(spark, data_dir), "counter_party", ["tier"])
    return dup.select("counter_party", "copies", F.col("versions").alias("distinct_tiers"))


UNMATCHED_COUNTERPARTIES_SQL = """
    WITH i AS (SELECT counter_party, COUNT(*) AS n FROM invoices GROUP BY ALL),
         t AS (SELECT counter_party, COUNT(*) AS n FROM tiers GROUP BY ALL)
    SELECT COALESCE(i.counter_party, t.counter_party) AS counter_party,
           CASE WHEN t.n IS NULL THEN 'invoices' ELSE 'tiers' END AS side,
           COALESCE(i.n, t.n) AS row_count
    FROM i FULL JOIN t ON i.counter_party IS NOT DISTINCT FROM t.counter_party
    WHERE i.n IS NULL OR t.n IS NULL
"""


def unmatched_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparties found only among invoices or only among tiers."""
    return quality.one_sided_keys(
        read_invoices(spark, data_dir), read_tiers(spark, data_dir), "counter_party", "invoices", "tiers"
    )


REPORT_TOTALS_CHECK_SQL = f"""
    WITH r AS ({REPORT_WITH_GROUPING_ID_SQL}),
         j AS ({_FULL_JOIN_SQL}),
         t AS (SELECT CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ARAP'), 0) AS BIGINT) AS arap,
                      CAST(COALESCE(SUM(value) FILTER (WHERE status = 'ACCR'), 0) AS BIGINT) AS accr FROM j)
    SELECT grouping_id, COUNT(*) AS report_rows, CAST(SUM(sum_arap) AS BIGINT) AS sum_arap_total,
           CAST(SUM(sum_accr) AS BIGINT) AS sum_accr_total,
           (SUM(sum_arap) = (SELECT arap FROM t) AND SUM(sum_accr) = (SELECT accr FROM t)) AS ok
    FROM r GROUP BY grouping_id
"""


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grouping set of the full outer report: its rows, its ARAP and ACCR
    totals, and whether they equal the totals of the joined data.  Raises when
    a set does not balance."""
    invoices, tiers = read_invoices(spark, data_dir), read_tiers(spark, data_dir)
    report = rpt.subtotal_report(invoices, tiers, with_grouping_id=True)
    return quality.check_report_totals(report, invoices, tiers)


SPELLING_VARIANTS_SQL = """
    WITH v AS (
        SELECT 'legal_entity' AS column_name, legal_entity AS spelling, value FROM invoices
        UNION ALL SELECT 'counter_party', counter_party, value FROM invoices
        UNION ALL SELECT 'status', status, value FROM invoices),
    s AS (
        SELECT column_name, spelling, lower(trim(spelling, ' ')) AS folded, COUNT(*) AS row_count,
               CAST(COALESCE(SUM(value), 0) AS BIGINT) AS value_sum
        FROM v WHERE spelling IS NOT NULL GROUP BY column_name, spelling)
    SELECT column_name, spelling,
           first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS main_spelling,
           row_count, value_sum
    FROM s QUALIFY COUNT(*) OVER (PARTITION BY column_name, folded) > 1
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of entities, counterparties and statuses that split groups of
    the report or keep invoices out of its sums, with the value affected."""
    return quality.spelling_variants(read_invoices(spark, data_dir), [*INVOICE_DIMS, "status"])

"""The subtotal report: invoices joined with counterparty tiers and aggregated
over every non-empty combination of the report dimensions.

Plan.  Both inputs are reduced before the join: invoices to one row per
(entity, counterparty) with their max and status sums, tiers to one row per
(counterparty, tier) with the number of copies.  Max and sums re-aggregate
exactly (a duplicated tier row doubles the sums it meets, which the copy
count reproduces), so the result equals the report over the row-level join.
The reduction shrinks the join and the seven-fold ``Expand`` of the grouping
sets, and it removes key skew before any shuffle join: a counterparty holding
a large share of the invoices is one row per entity after the partial
aggregate.  The plan is two partial/final aggregates, one shuffled join (or a
broadcast join when Spark's statistics show a small side) and one
grouping-sets aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgercube.operators.aggregate import (
    STATUS_MEASURES,
    TOTAL_LABEL,
    fill_measures,
    grouping_sets_all_subsets,
    label_rollups,
    rolled_up,
)
from ledgercube.operators.ordering import position_within, with_position

_COPIES = "__copies"

# Long headers of the report files, as the spreadsheet-style CSV and the text
# output print them.
REPORT_HEADER_NAMES = [
    "legal_entity",
    "counterparty",
    "tier",
    "max(rating by counterparty)",
    "sum(value where status=ARAP)",
    "sum(value where status=ACCR)",
]

REPORT_COLUMNS = ["legal_entity", "counterparty", "tier", "max_rating", "sum_arap", "sum_accr"]


@dataclass(frozen=True)
class ReportSpec:
    """What a subtotal report groups, joins and sums.

    ``dimensions`` are grouped in every non-empty combination; the first is the
    highest grouping-id bit.  ``key`` joins facts to the dimension table;
    ``how`` is 'full' (keep tiers without invoices) or 'left'.  ``always`` are
    columns grouped in every set and joined on, such as a batch.
    ``null_label`` replaces a real null in ``null_label_dims`` (the
    spreadsheet-style '0').  ``null_order`` says where a null label sorts.
    """

    dimensions: tuple[str, ...] = ("legal_entity", "counter_party", "tier")
    key: str = "counter_party"
    how: str = "full"
    always: tuple[str, ...] = ()
    statuses: Mapping[str, str] = field(default_factory=lambda: dict(STATUS_MEASURES))
    rating: str = "rating"
    value: str = "value"
    label: str = TOTAL_LABEL
    null_label: str | None = None
    null_label_dims: tuple[str, ...] = ("counter_party", "tier")
    null_order: Mapping[str, str] = field(
        default_factory=lambda: {"legal_entity": "last", "counter_party": "first", "tier": "first"}
    )
    renames: Mapping[str, str] = field(default_factory=lambda: {"counter_party": "counterparty"})

    def __post_init__(self):
        if self.how not in ("full", "left"):
            raise ValueError(f"report join must be 'full' or 'left', not {self.how!r}")
        if not self.dimensions:
            raise ValueError("a report needs at least one dimension")

    @property
    def measures(self) -> list[str]:
        return ["max_rating", *self.statuses]

    def output_name(self, c: str) -> str:
        return self.renames.get(c, c)


def fact_measures(invoices: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Invoices reduced to one row per (always, key, fact dimensions): the
    greatest rating and one sum per status.  These are exactly the partial
    aggregates the report re-aggregates, so they can also be kept by a stream
    and merged later."""
    fact_dims = [d for d in spec.dimensions if d in invoices.columns and d != spec.key]
    aggs = [F.max(spec.rating).alias("max_rating")]
    aggs += [
        F.sum(F.when(F.col("status") == F.lit(s), F.col(spec.value))).alias(name) for name, s in spec.statuses.items()
    ]
    return invoices.groupBy(*spec.always, spec.key, *fact_dims).agg(*aggs)


def merge_measures(measures: DataFrame, by: Sequence[str], spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Partial measures of separate records (as from ``fact_measures``) as one row
    per group ``by``."""
    return measures.groupBy(*by).agg(F.max("max_rating").alias("max_rating"), *[F.sum(m).alias(m) for m in spec.statuses])


def reduced_join(invoices: DataFrame, tiers: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Invoices and tiers reduced to the report grain and joined on the key.

    One row per (always, fact dimensions, key, tier dimensions) of the
    row-level join, with the group's max rating, its status sums and the
    number of tier copies that multiply the sums (null when no tier matched).
    """
    return join_measures(fact_measures(invoices, spec), tiers, spec)


def join_measures(
    measures: DataFrame, tiers: DataFrame, spec: ReportSpec = ReportSpec(), tier_copies: str | None = None
) -> DataFrame:
    """Join per-group fact measures (as from ``fact_measures``) to tiers
    reduced to one row per (always, key, tier dimensions) with a copy count.

    ``tier_copies`` names a column of ``tiers`` that already counts copies
    (tiers reduced upstream); otherwise every tier row counts once.
    """
    fact_dims = [d for d in spec.dimensions if d in measures.columns and d != spec.key]
    dim_dims = [d for d in spec.dimensions if d not in measures.columns and d != spec.key]
    missing = [d for d in dim_dims if d not in tiers.columns]
    if missing:
        raise ValueError(f"dimensions {missing} are in neither table")
    join_keys = [*spec.always, spec.key]

    facts = measures.alias("__f")
    copies = F.count(F.lit(1)) if tier_copies is None else F.sum(tier_copies)
    dims = tiers.groupBy(*join_keys, *dim_dims).agg(copies.alias(_COPIES)).alias("__d")

    def f(c: str) -> Column:
        return F.col(f"__f.`{c}`")

    def d(c: str) -> Column:
        return F.col(f"__d.`{c}`")

    cond = None
    for k in join_keys:
        c = f(k).eqNullSafe(d(k))
        cond = c if cond is None else cond & c
    joined = facts.join(dims, cond, spec.how)
    if spec.how == "full":
        keys = [F.coalesce(f(k), d(k)).alias(k) for k in join_keys]
    else:
        keys = [f(k).alias(k) for k in join_keys]
    return joined.select(
        *keys,
        *[f(c).alias(c) for c in fact_dims],
        *[d(c).alias(c) for c in dim_dims],
        *[f(m).alias(m) for m in spec.measures],
        d(_COPIES).alias(_COPIES),
    )


def report_grouping_sets(invoices: DataFrame, tiers: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """The raw grouping-sets aggregate, before labels and zero-filling.

    Columns: always, dimensions (null where rolled up), grouping_id and the
    measures (null where the group has no such value).
    """
    return grouping_sets_of_measures(fact_measures(invoices, spec), tiers, spec)


def grouping_sets_of_measures(
    measures: DataFrame, tiers: DataFrame, spec: ReportSpec = ReportSpec(), tier_copies: str | None = None
) -> DataFrame:
    """``report_grouping_sets`` starting from per-group fact measures."""
    return grouping_sets_of_joined(join_measures(measures, tiers, spec, tier_copies), spec)


def grouping_sets_of_joined(joined: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """``report_grouping_sets`` starting from measures joined to tiers."""
    # The join holds sorted rows and the aggregate seven groups for each of them.  Parted by their size in between,
    # the rows are never in the memory of one task with both, and a task's groups don't grow with the input.
    joined = joined.hint("rebalance", *[c for c in (*spec.always, spec.key) if c in joined.columns])
    copies = F.coalesce(F.col(_COPIES), F.lit(1))
    aggs = [F.max("max_rating").alias("max_rating")]
    aggs += [F.sum(F.col(name) * copies).alias(name) for name in spec.statuses]
    return grouping_sets_all_subsets(joined, spec.dimensions, aggs, always=spec.always)


def label_report(raw: DataFrame, spec: ReportSpec = ReportSpec()) -> DataFrame:
    """Rolled-up dimensions as the total label, real values as text."""
    return label_rollups(
        raw,
        spec.dimensions,
        label=spec.label,
        null_label=spec.null_label,
        null_label_dims=spec.null_label_dims,
    )


def finish_report(labelled: DataFrame, spec: ReportSpec = ReportSpec(), with_grouping_id: bool = False) -> DataFrame:
    """Zero-fill the measures and project the report columns with their names."""
    filled = fill_measures(labelled, spec.measures)
    cols = [
        *[F.col(c) for c in spec.always],
        *[F.col(d).alias(spec.output_name(d)) for d in spec.dimensions],
        *[F.col(m) for m in spec.measures],
    ]
    if with_grouping_id:
        cols.append(F.col("grouping_id"))
    return filled.select(*cols)


def subtotal_report(
    invoices: DataFrame,
    tiers: DataFrame,
    spec: ReportSpec = ReportSpec(),
    with_grouping_id: bool = False,
) -> DataFrame:
    """The labelled, zero-filled subtotal report, in no particular order."""
    return finish_report(label_report(report_grouping_sets(invoices, tiers, spec), spec), spec, with_grouping_id)


def report_from_measures(
    measures: DataFrame, tiers: DataFrame, spec: ReportSpec = ReportSpec(), tier_copies: str | None = None
) -> DataFrame:
    """The labelled, zero-filled report from per-group fact measures."""
    return finish_report(label_report(grouping_sets_of_measures(measures, tiers, spec, tier_copies), spec), spec)


def _order_columns(raw_types: Mapping[str, T.DataType], spec: ReportSpec) -> list[Column]:
    """Report order over labelled rows that still carry their grouping id.

    Text dimensions sort by their label, the total label being an ordinary
    string; numeric dimensions sort real values as numbers (nulls where
    ``null_order`` says), then the rolled-up rows.  The grouping id breaks the
    remaining ties, so the order is total.
    """
    order: list[Column] = []
    for d in spec.dimensions:
        name = spec.output_name(d)
        nulls_first = spec.null_order.get(d, "first") == "first"
        if isinstance(raw_types[d], (T.StringType, T.VarcharType, T.CharType)):
            c = F.col(name)
            order.append(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())
        else:
            is_total = rolled_up(spec.dimensions, d).cast("int")
            number = F.when(~rolled_up(spec.dimensions, d), F.col(name)).try_cast(raw_types[d])
            order.append(is_total.asc())
            order.append(number.asc_nulls_first() if nulls_first else number.asc_nulls_last())
    order.append(F.col("grouping_id").asc())
    return order


def sorted_report(
    invoices: DataFrame,
    tiers: DataFrame,
    spec: ReportSpec = ReportSpec(),
    position: str = "position",
) -> DataFrame:
    """The report in report order, numbered from 1 (within each ``always`` group).

    The order is the one of ``_order_columns``; see there.
    """
    return sorted_report_from_raw(report_grouping_sets(invoices, tiers, spec), spec, position)


def sorted_report_from_raw(raw: DataFrame, spec: ReportSpec = ReportSpec(), position: str = "position") -> DataFrame:
    """Label, fill and number a raw grouping-sets result in report order."""
    raw_types = {f.name: f.dataType for f in raw.schema.fields}
    report = finish_report(label_report(raw, spec), spec, with_grouping_id=True)
    order = _order_columns(raw_types, spec)
    if spec.always:
        numbered = position_within(report, list(spec.always), order, position)
    else:
        numbered = with_position(report, order, position)
    return numbered.drop("grouping_id")

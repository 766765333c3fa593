"""The report equals a row-by-row Python version on generated tables."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgercube.plans import report as rpt
from tests.brute import report_rows

# Generated values, made up for the test: few distinct keys so that joins,
# repeats and nulls meet often, plus texts that look like labels.
texts = st.sampled_from(["L1", "L2", "Total", "", " L1", "l1", "Zeta", "Ōkawa"]) | st.none()
parties = st.sampled_from(["C1", "C2", "C3", "", "C1 "]) | st.none()
statuses = st.sampled_from(["ARAP", "ACCR", "VOID", "arap", " ARAP", ""]) | st.none()
numbers = st.integers(min_value=-5, max_value=12) | st.none()
invoices = st.lists(st.tuples(texts, parties, numbers, statuses, numbers), max_size=14)
tiers = st.lists(st.tuples(parties, numbers), max_size=6)

INVOICE_DDL = "invoice_id bigint, legal_entity string, counter_party string, rating bigint, status string, value bigint"


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(inv=invoices, tie=tiers, how=st.sampled_from(["full", "left"]))
def test_report_equals_row_by_row_version(spark, inv, tie, how):
    inv_df = spark.createDataFrame([(i, *r) for i, r in enumerate(inv)], INVOICE_DDL)
    tie_df = spark.createDataFrame(tie, "counter_party string, tier bigint")
    got = rpt.subtotal_report(inv_df, tie_df, rpt.ReportSpec(how=how)).collect()
    assert Counter(map(tuple, got)) == Counter(report_rows(inv, tie, how))
    if how == "full":
        ordered = rpt.sorted_report(inv_df, tie_df).orderBy("position").collect()
        assert [tuple(r)[:-1] for r in ordered] == report_rows(inv, tie, how)


# Generated file contents, made up for the test: short records joined by a
# random mix of CR, LF and CRLF, with or without a final break.
record_texts = st.lists(st.sampled_from(["a,1", "", "b", " c ", "x,y,z"]), min_size=1, max_size=6)
breaks = st.lists(st.sampled_from(["\r", "\n", "\r\n"]), min_size=6, max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=record_texts, seps=breaks, final=st.booleans())
def test_records_are_cut_at_any_break(spark, recs, seps, final):
    from ledgercube.sources import drops
    from tests.brute import records

    content = "".join(r + seps[i] for i, r in enumerate(recs[:-1])) + recs[-1] + (seps[-1] if final else "")
    df = spark.createDataFrame([("b/f.csv", content)], "path string, content string")
    got = [r.record for r in drops.file_records(df).orderBy("record_no").collect()]
    assert got == records(content)

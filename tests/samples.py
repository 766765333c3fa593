"""Small inputs written for the tests: an invoice file of 15 rows and a tier file
of 4.  The report they give is worked out row by row in ``tests.brute``."""

from tests import brute

SAMPLE_INVOICES = """invoice_id,legal_entity,counter_party,rating,status,value
501,North,K7,2,ACCR,310
502,North,K7,5,ARAP,125
503,North,K7,1,ARAP,75
504,South,K9,8,ARAP,-40
505,South,K7,3,ACCR,12
506,South,K9,8,PAID,999
507,East,K2,4,ARAP,6
508,East,K2,4,ARAP,6
509,North,K2,9,ACCR,81
510,East,K5,7,ACCR,0
511,South,K5,6,ARAP,230
512,North,K9,1,PAID,17
513,East,K7,2,ARAP,44
514,South,K2,5,ACCR,-9
515,East,K9,3,ACCR,58"""

SAMPLE_TIERS = """counter_party,tier
K2,11
K5,3
K7,1
K9,2"""


def parse_rows(text, types):
    rows = []
    for line in text.splitlines():
        values = []
        for v, t in zip(line.split(","), types):
            values.append(None if v == "" else (int(v) if t == "int" else v))
        rows.append(tuple(values))
    return rows


def invoices_df(spark, text=SAMPLE_INVOICES):
    from ledgercube.sources.tables import INVOICE_SCHEMA

    rows = parse_rows("\n".join(text.splitlines()[1:]), ["int", "str", "str", "int", "str", "int"])
    return spark.createDataFrame(rows, INVOICE_SCHEMA)


def tiers_df(spark, text=SAMPLE_TIERS):
    from ledgercube.sources.tables import TIER_SCHEMA

    rows = parse_rows("\n".join(text.splitlines()[1:]), ["str", "int"])
    return spark.createDataFrame(rows, TIER_SCHEMA)


def report_rows():
    """The expected report, in report order."""
    invoices = parse_rows("\n".join(SAMPLE_INVOICES.splitlines()[1:]), ["int", "str", "str", "int", "str", "int"])
    tiers = parse_rows("\n".join(SAMPLE_TIERS.splitlines()[1:]), ["str", "int"])
    return brute.report_rows([r[1:] for r in invoices], tiers)

"""Personal data spans against a plain search with Python's expressions.

All addresses, numbers and names here are made up for the tests.
"""

import hashlib
import random
import re

import pytest

from ledgercube.llm.personal_data import find_personal_data, mask_personal_data, span_digest

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain_search(text):
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(found)]


def odd_texts():
    rng = random.Random(5)
    parts = ["a@b.c", "_d@e.f", "@", ".", "1.2.3.4", "5.6", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1111",
             " ", "  ", "-", "+1 (555) 555-0100", "+12", "x", "é", "\U0001f600", "\n", "0", "79927398713", "+", "(", "%a@b",
             "378282246310005", "007.1.2.3", "1 2", "a-@-b.c-"]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]
    return [None, "", " ", "9" * 30_000, "a" * 30_000, "1 " * 5_000, "a@" * 3_000, "x@y.zz " * 2_000, *mixed]


def test_spans_equal_a_plain_search(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in span_digest(find_personal_data(docs)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain_search(text)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (text, want, rows[i].spans)
        assert rows[i].n_email == sum(x.startswith("email") for x in want)


def test_checksums_and_context_decide_other_kinds(spark):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "code DE88 3704 0044 0532 0130 00", "SSN 078-05-1120", "part 078-05-1120"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    kinds = [[s.kind for s in r.spans] for r in find_personal_data(docs).orderBy("doc_id").collect()]
    assert kinds == [["iban"], [], ["national_id"], []]


@pytest.mark.parametrize("text, masked", [
    ("write a@b.cc now", "write <email> now"), ("none", "none"), (None, None), ("", ""),
    ("+1 (555) 555-0100, é 1.2.3.4", "<phone>, é <ip>"),
])
def test_masking(spark, text, masked):
    docs = spark.createDataFrame([(1, text, "kept")], "doc_id long, text string, spans string")
    assert mask_personal_data(docs).collect() == [(1, masked, "kept")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert span_digest(find_personal_data(docs)).count() == 0

"""A row-by-row Python version of the quote-aware, sorted per-batch report,
used to check the Spark job on small tables."""

import csv
import itertools
import re

TOTAL = "Total"


def records(content):
    parts = re.split(r"\r\n|\r|\n", content)
    if re.search(r"[\r\n]\Z", content):
        parts = parts[:-1]
    return parts


def strict_int(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        if -(2**63) <= v < 2**63:
            return v
    return None


def csv_fields(record, width):
    fields = next(csv.reader([record]))
    fields = [None if f == "" else f for f in fields]
    return (fields + [None] * width)[:width]


def sorted_reports(files, failed=None):
    """files: iterable of (path, content).  Returns {batch: [rows in order]};
    the failed batches are added to ``failed`` when given."""
    batches = {}
    for path, content in files:
        batch = path.rsplit("/", 1)[0] if "/" in path else ""
        recs = records(content)
        width = len(recs[0].split(","))
        role = {6: "invoices", 2: "tiers"}.get(width)
        batches.setdefault(batch, []).append((role, recs))
    out = {}
    for batch, fs in batches.items():
        roles = [r for r, _ in fs]
        if roles.count("invoices") != 1 or roles.count("tiers") != 1:
            if failed is not None:
                failed.add(batch)
            continue
        inv, tie, bad = [], [], False
        for role, recs in fs:
            if role is None:
                continue
            for rec in recs[1:]:
                if rec == "":
                    continue
                if role == "invoices":
                    f = csv_fields(rec, 6)
                    nums = [f[0], f[3], f[5]]
                    if any(n is not None and strict_int(n) is None for n in nums):
                        bad = True
                    inv.append((f[1], f[2], None if f[3] is None else strict_int(f[3]), f[4],
                                None if f[5] is None else strict_int(f[5])))
                else:
                    f = csv_fields(rec, 2)
                    if f[1] is not None and strict_int(f[1]) is None:
                        bad = True
                    tie.append((f[0], None if f[1] is None else strict_int(f[1])))
        if bad:
            if failed is not None:
                failed.add(batch)
            continue
        out[batch] = report_rows(inv, tie)
    return out


def report_rows(inv, tie, how="full"):
    """The report over (entity, counterparty, rating, status, value) invoices
    and (counterparty, tier) tiers, in report order."""
    joined = []
    inv_keys = {i[1] for i in inv}
    for le, cp, rating, status, value in inv:
        matches = [t for t in tie if t[0] == cp]
        for t in matches or [(cp, None)]:
            joined.append((le, cp, t[1], rating, status, value))
    if how == "full":
        for cp, tier in tie:
            if cp not in inv_keys:
                joined.append((None, cp, tier, None, None, None))
    dims = 3
    groups = {}
    for k in range(1, dims + 1):
        for subset in itertools.combinations(range(dims), k):
            gid = sum(1 << (dims - 1 - d) for d in range(dims) if d not in subset)
            for row in joined:
                key = (gid,) + tuple(row[d] if d in subset else None for d in range(dims))
                g = groups.setdefault(key, [None, None, None])
                if row[3] is not None:
                    g[0] = row[3] if g[0] is None else max(g[0], row[3])
                for i, s in ((1, "ARAP"), (2, "ACCR")):
                    if row[4] == s and row[5] is not None:
                        g[i] = row[5] if g[i] is None else g[i] + row[5]
    rows = []
    for (gid, le, cp, tier), (m, a, c) in groups.items():
        def label(bit, v):
            return TOTAL if gid & bit else v

        rows.append(((gid, le, cp, tier), (label(4, le), label(2, cp), label(1, None if tier is None else str(tier)),
                                           m or 0, a or 0, c or 0)))

    def order(item):
        (gid, le, cp, tier), labels = item
        le_l, cp_l = labels[0], labels[1]
        return ((le_l is None, le_l or ""), (cp_l is not None, cp_l or ""), (gid & 1, tier is not None, tier or 0), gid)

    return [labels for _, labels in sorted(rows, key=order)]

"""Files joined on shared column names, against a row-by-row version.

The small files are made up for the test.
"""

import os
from collections import Counter
from itertools import product

import pandas as pd
import pytest

from ledgercube.plans.auto_join import auto_join
from tests.brute import records


def plain(files):
    batches = {}
    for path, content in files:
        cut = [r.split(",") for r in records(content)] or [[""]]
        if len(set(cut[0])) == len(cut[0]):
            table = batches.setdefault(path.rpartition("/")[0], {}).setdefault(tuple(sorted(cut[0])), [])
            table += [dict(zip(cut[0], r)) for r in cut[1:] if len(r) == len(cut[0])]
    out = Counter()
    for batch, tables in batches.items():
        main = min(tables, key=lambda names: (-len(names), names))
        for row in tables[main]:
            choices = []
            for names, rows in tables.items():
                shared = set(names) & set(main)
                if names != main and shared:
                    own = [[(n, r[n]) for n in names if n not in shared] for r in rows if all(r[n] == row[n] for n in shared)]
                    choices.append(own or [[(n, None) for n in names if n not in shared]])
            for found in product(*choices):
                pairs = list(row.items()) + [p for part in found for p in part]
                out[batch, tuple(sorted(pairs, key=lambda p: (p[0], p[1] is not None, p[1] or "")))] += 1
    return out


def joined(df):
    return Counter((r["batch"], tuple(map(tuple, r["fields"]))) for r in df.collect())


FILES = [
    ("b/1", "id,party,value\n1,A,5\n2,B,\n3,,7\n4,A"), ("b/2", "value,id,party\n9,9,C"), ("b/3", "party,tier\nA,1\nA,2\n,0"),
    ("b/4", "tier,id\n8,1"), ("b/5", "other\nx"), ("b/6", "id,id\n1,1"), ("c/1", "k\r1\r2"), ("d/1", ""), ("e/1", "a,b\n1,2"), ("e/2", "b,c\n2,3"),
]


def test_equals_a_row_by_row_join_in_any_order(spark):
    expected = plain(FILES)
    assert joined(auto_join(spark.createDataFrame(FILES, "path string, content string"))) == expected
    turned = [(p[0] + f"/{i}", c) for i, (p, c) in enumerate(reversed(FILES))]
    assert joined(auto_join(spark.createDataFrame(turned, "path string, content string"))) == expected
    assert auto_join(spark.createDataFrame([], "path string, content string")).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_dropped_files_equal_a_row_by_row_join(spark, data_root, folder):
    name = os.path.join(data_root, folder, "drop_files.parquet")
    files = pd.read_parquet(name)
    assert joined(auto_join(spark.read.parquet(name))) == plain(zip(files["path"], files["content"]))

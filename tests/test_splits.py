"""Even splits of database tables, against an in-memory Derby database built by the test."""

import random
import sqlite3
import uuid

import pytest
from lakeshift.sources.splits import even_conditions

CROWDED = [7] * 3000 + random.Random(1).choices(range(100, 400), k=3000) + [-(2**62), 2**62, None, None]


def parts(values, partitions, second=None):
    """Row numbers by the conditions that take them, in a database that holds ``values``."""
    database = sqlite3.connect(":memory:")
    database.execute("CREATE TABLE t (a INTEGER, b INTEGER)")
    database.executemany("INSERT INTO t VALUES (?, ?)", [(v, k) for k, v in enumerate(values)])
    conditions = even_conditions(lambda sql: database.execute(sql).fetchall(), "t", '"a"', partitions, second)
    return [[r[0] for r in database.execute(f"SELECT rowid FROM t WHERE {c}")] for c in conditions]


@pytest.mark.parametrize("values", [CROWDED, [], [None] * 5, [3], list(range(1000)), [5] * 100, [-(2**63), 2**63 - 1]])
@pytest.mark.parametrize("second", [None, '"b"'])
def test_every_row_meets_one_condition(values, second):
    found = [row for part in parts(values, 8, second) for row in part]
    assert sorted(found) == list(range(1, len(values) + 1))


def test_parts_are_even_where_ids_crowd():
    sizes = [len(p) for p in parts(CROWDED, 8, '"b"')]
    assert max(sizes) <= 1.1 * len(CROWDED) / 8 and len(sizes) <= 20
    # One id cannot be cut without a second column; the rest still is.
    sizes = sorted(len(p) for p in parts(CROWDED, 8))
    assert sizes[-1] < 3100 and sizes[-2] <= 1.1 * len(CROWDED) / 8

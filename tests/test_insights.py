"""Customers of periods, item sets, waiting times, unusual days, merged addresses and suggestions: against
DuckDB on the raw exports, and against plain counting on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from furrow.operators import addresses
from furrow.operators.transforms import deal


def test_tasks_get_as_many_rows_at_any_size(spark):
    few, many = (deal(spark.range(n), "id", per_task=100) for n in (50, 5000))
    assert few.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert many.rdd.getNumPartitions() == 50 and many.distinct().count() == 5000


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_typo_pairs_equal_plain_comparison(spark):
    rng = random.Random(6)
    rows = []
    for k in range(400):
        street = "".join(rng.choices("abA 1", k=rng.randint(4, 9)))
        rows.append((k, rng.choice([1, 2]), street, "Town", rng.choice([None, "Ohio"])))
    digits = lambda s: "".join(c for c in s if c.isdigit())
    want = set()
    for a, b in itertools.combinations(rows, 2):
        if (a[1], a[3], a[4], digits(a[2])) == (b[1], b[3], b[4], digits(b[2])) and min(len(a[2]), len(b[2])) >= 5:
            if 1 <= (d := _distance(a[2].lower(), b[2].lower())) <= 2:
                want.add((a[0], b[0], d))
    df = spark.createDataFrame(rows, "id bigint, house_number bigint, street string, city string, state string")
    found = [tuple(r) for r in addresses.typo_pairs(df).collect()]
    assert len(found) == len(set(found)) and set(found) == want

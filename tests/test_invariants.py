"""Operators checked against brute-force Python on random small inputs
(NULL keys, ties, repeated days and chains included)."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.operators import graph, ranking, sequences
from furrow.sources.lake import Lake

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

order_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),  # customer, NULL allowed
        st.integers(0, 6),  # day offset
        st.integers(0, 86399),  # second of day
        st.integers(-500, 5000),  # revenue in cents
    ),
    min_size=1,
    max_size=40,
)


def _orders(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [
        (i, c, base + dt.timedelta(days=d, seconds=s), (base + dt.timedelta(days=d)).date(), Decimal(v) / 100)
        for i, (c, d, s, v) in enumerate(rows)
    ]
    return spark.createDataFrame(
        data, "id long, customer_id long, created_on timestamp_ntz, order_date date, revenue decimal(38,2)"
    )


@SETTINGS
@given(rows=order_rows)
def test_running_totals_match_brute_force(spark, rows):
    df = _orders(spark, rows)
    got = {
        r["id"]: (r["seq"], r["running_total"])
        for r in sequences.running_totals(df, "customer_id", "order_date", ["created_on", "id"], "revenue").collect()
    }
    by_customer = defaultdict(list)
    for r in df.collect():
        by_customer[r["customer_id"]].append(r)
    want = {}
    for orders in by_customer.values():
        total = Decimal(0)
        for n, r in enumerate(sorted(orders, key=lambda r: (r["created_on"], r["id"])), start=1):
            total += r["revenue"]
            want[r["id"]] = (n, total)
    assert got == want


@SETTINGS
@given(rows=order_rows)
def test_gap_median_matches_brute_force(spark, rows):
    df = _orders(spark, rows).filter(F.col("customer_id").isNotNull())
    gaps = sequences.day_gaps(df, "customer_id", "order_date")
    got = {
        r[0]: r[1]
        for r in gaps.groupBy("customer_id").agg(F.expr("percentile(gap, 0.5, freq)")).collect()
    }
    by_customer = defaultdict(list)
    for r in df.collect():
        by_customer[r["customer_id"]].append(r)
    want = {}
    for c, orders in by_customer.items():
        ordered = sorted(orders, key=lambda r: (r["created_on"], r["id"]))
        diffs = [(b["order_date"] - a["order_date"]).days for a, b in zip(ordered, ordered[1:])]
        if diffs:
            want[c] = float(statistics.median(diffs))
    assert got == want


@SETTINGS
@given(edges=st.lists(st.tuples(st.integers(1, 12), st.integers(100, 108)), min_size=1, max_size=25))
def test_components_match_union_find(spark, edges):
    df = spark.createDataFrame(edges, "c long, a long")
    got = dict(graph.bipartite_components(df, "c", "a").collect())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for c, a in edges:
        parent[find(("c", c))] = find(("a", a))
    groups = defaultdict(set)
    for c, _ in edges:
        groups[find(("c", c))].add(c)
    want = {c: min(members) for members in groups.values() for c in members}
    assert got == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=30), k=st.integers(1, 5))
def test_top_k_keeps_ties(spark, values, k):
    df = spark.createDataFrame(list(enumerate(values)), "id long, v long")
    got = {r["id"]: r["rank"] for r in ranking.top_k_with_ties(df, "v", k).collect()}
    present = [v for v in values if v is not None]
    want = {}
    for i, v in enumerate(values):
        if v is None:
            continue
        rank = 1 + sum(1 for w in present if w > v)
        if rank <= k:
            want[i] = rank
    assert got == want


@SETTINGS
@given(
    first=st.dictionaries(st.integers(1, 20), st.one_of(st.none(), st.text(max_size=3)), min_size=1, max_size=10),
    second=st.dictionaries(st.integers(1, 20), st.one_of(st.none(), st.text(max_size=3)), min_size=1, max_size=10),
)
def test_upsert_is_a_dict_update_and_idempotent(spark, first, second):
    import tempfile

    lake = Lake(spark, tempfile.mkdtemp(prefix="furrow-prop-"))
    schema = "id long, v string"
    lake.upsert_or_create(spark.createDataFrame(list(first.items()), schema), "b", "t", ["id"])
    batch = spark.createDataFrame(list(second.items()), schema)
    lake.upsert_or_create(batch, "b", "t", ["id"])
    once = dict(lake.read("b", "t").collect())
    lake.upsert_or_create(batch, "b", "t", ["id"])
    twice = dict(lake.read("b", "t").collect())
    assert once == {**first, **second} == twice


def test_components_on_a_long_chain(spark):
    import random

    # A chain c0 - a0 - c1 - a1 - ... with customer ids in shuffled order, so
    # the smallest id sits somewhere in the middle.
    ids = list(range(1000, 1040))
    random.Random(7).shuffle(ids)
    edges = [(ids[i], 5000 + i) for i in range(40)] + [(ids[i + 1], 5000 + i) for i in range(39)]
    got = dict(graph.bipartite_components(spark.createDataFrame(edges, "c long, a long"), "c", "a").collect())
    assert got == {c: 1000 for c in ids}

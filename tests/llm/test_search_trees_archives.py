"""Ranked search, the tree of common beginnings and archive conversion on small made-up data."""

from __future__ import annotations

import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from furrow.llm import jobs, jobs_sql, lexical_search, prefix_tree, web_archives
from tests.conftest import data_dir
from tests.llm.test_corpus_operators import ODD, frame

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs: list[tuple], items: dict, top: int) -> list[tuple]:
    terms = [(i, Counter(TERM.findall((t or "").translate(CAPITALS)))) for i, t in docs if i is not None]
    terms = [(i, c) for i, c in terms if c]
    total, df = sum(sum(c.values()) for _, c in terms), Counter(t for _, c in terms for t in c)
    out = []
    for item, text in items.items():
        scores = []
        for doc, tf in terms:
            m = 75 + 25 * sum(tf.values()) * len(terms) // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                for t in TERM.findall((text or "").translate(CAPITALS))
            ), doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top]) if score < 0]
    return out


@pytest.mark.parametrize("limits", [{}, {"POOL": 10, "DOCS_PER_TILE": 3, "TERMS_PER_TILE": 4, "ITEMS_PER_PASS": 2}, {"EXACT": 10**9}])
def test_search_equals_plain_one(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(3)
    words = ["Tomato", "seed", "ÄPFEL", "b2", "the", "of", "x"]
    docs = [(k, rng.choice([" ", "-", "_\n"]).join(rng.choices(words, k=rng.randint(0, 12)))) for k in range(60)]
    docs += [(100 + k, docs[7][1]) for k in range(8)] + ODD  # ties
    items = {1: "tomato seed", 2: "the the of äpfel", 3: "", 4: None, 5: "ÄPFEL b2 unknown", 6: "same word"}
    found = lexical_search.search(frame(spark, docs), spark.createDataFrame(list(items.items()) * 2, "item_id bigint, text string"), 5)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items, 5))


def test_search_of_nothing(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert lexical_search.search(frame(spark, []), items).collect() == []
    assert lexical_search.search(frame(spark, {1: "a b"}), items.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_search_job(spark, folder):
    import duckdb

    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir(folder), name)}.parquet')")
    expected = con.execute(jobs_sql.RANKED_SEARCH_SQL).fetchall()
    found = jobs.ranked_search(spark, data_dir(folder))
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        leaves, saved = (sum(totals[c][k] for c in children[node]) for k in (0, 1))
        totals[node] = leaves or 1, saved + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), *totals[node], digest))
    return rows


@pytest.mark.parametrize("limits", [{}, {"SHARD": 2, "PART": 2, "IDS": 2}, {"SHARD": 5, "IN_MEMORY": 3}])
def test_tree_equals_plain_one(spark, monkeypatch, limits):
    """Made-up conversations: copies, common beginnings, one much longer than the others, one without turns."""
    for name, value in limits.items():
        monkeypatch.setattr(prefix_tree, name, value)
    rng = random.Random(5)
    turn = lambda: rng.choice([("user", "hi"), ("user", "hello"), ("bot", "hi"), ("", "")])
    talks = {k: [turn() for _ in range(rng.randint(0, 5))] for k in range(-3, 40)}
    talks[99] = talks[3] + [("user", str(k)) for k in range(50)]
    talks |= {200 + k: talks[99][:20] for k in range(5)}
    rows = [(c, 2 * k if k else None, *(x or None for x in t), "extra") for c, turns in talks.items() for k, t in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", ""))
    found = prefix_tree.prefix_tree(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string"),
        spark.createDataFrame([(c,) for c in talks], "conv_id bigint"),
    )
    order = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, found.collect()), key=order) == sorted(plain_tree(talks), key=order)


def test_tree_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert prefix_tree.prefix_tree(turns).collect() == []


def test_spilled_messages_come_in_order():
    queue, rng = prefix_tree.SpillingQueue(most=4), random.Random(1)
    messages = [(rng.randint(0, 5), k) for k in range(50)]
    for message in messages:
        queue.push(message)
    assert [m for address in range(6) for m in queue.take((address,))] == sorted(messages)


# Made-up archives of both versions; the second has a payload that looks like a record, a damaged line and a cut end.
PAGE = b"<p>one</p>\n" * 12
OLD = (
    b"filedesc://old.arc 0.0.0.0 19970101000000 text/plain 76\n1 0 made-up\n"
    b"URL IP-address Archive-date Content-type Archive-length\n\n"
)
BODIES = {
    "a": b"HTTP/1.0 200 OK\r\nX: 1\r\n\r\n" + PAGE,
    "b": b"HTTP/1.0 200 OK\r\n\r\n" + PAGE,
    "c": b"HTTP/1.0 200 OK\r\n\r\n\xff\xfe\r\n\r\nWARC/1.1\r\nhttp://x 1.1.1.1 1 t 3\n" + PAGE,
    "d": b"HTTP/1.0 404 No\r\n\r\n",
}


@pytest.fixture()
def archives(scratch):
    one = OLD[: OLD.index(b"\n") + 1].replace(b"76", str(len(OLD) - OLD.index(b"\n") - 2).encode()) + OLD[OLD.index(b"\n") + 1 :]
    for name, date in (("a", b"19970203040506"), ("b", b"199601")):
        one += b"http://x/%s 10.0.0.1 %s text/html %d\n" % (name.encode(), date, len(BODIES[name])) + BODIES[name] + b"\n"
    fields = b"2 0 made-up\n" + " ".join(web_archives.ARC_FIELDS[b"2"]).encode() + b"\n"
    two = b"filedesc://two.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 two.arc %d\n" % len(fields) + fields + b"\nno header\n"
    for name in "cd":
        two += b"http://x/%s 10.0.0.2 20020101000000 text/html 200 - - 9 two.arc %d\n" % (name.encode(), len(BODIES[name])) + BODIES[name] + b"\n"
    two += b"dns:x 10.0.0.2 20020101000000 text/dns 200 - - 9 two.arc 500\ncut"
    os.makedirs(f"{scratch}/arc")
    for name, data in (("one", one), ("two", two)):
        middle = len(data) // 2  # archives are often packed in several pieces
        with open(f"{scratch}/arc/{name}.arc.gz", "wb") as file:
            file.write(gzip.compress(data[:middle]) + gzip.compress(data[middle:]))
    return scratch


def test_archives_keep_their_records(spark, archives):
    web_archives.convert(spark, f"{archives}/arc", f"{archives}/warc")
    rows = web_archives.read_warc(spark, f"{archives}/warc").collect()
    assert Counter(r.record_type for r in rows) == {"warcinfo": 2, "response": 3, "revisit": 1, "resource": 1}
    by_url = {r.url: r for r in rows if r.url}
    for name in "bcd":
        http, _, payload = BODIES[name].partition(b"\r\n\r\n")
        row = by_url[f"http://x/{name}"]
        assert (bytes(row.http), bytes(row.payload)) == (http + b"\r\n\r\n", payload)
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
    assert by_url["http://x/a"].refers_to == by_url["http://x/b"].record_id  # the earlier one
    assert by_url["http://x/a"].payload_digest == hashlib.sha256(PAGE).hexdigest()
    assert by_url["http://x/a"].date == "1997-02-03T04:05:06Z" and by_url["http://x/b"].date == "1996-01-01T00:00:00Z"
    assert bytes(by_url["dns:x"].payload) == b"cut"
    text = b"".join(gzip.open(f"{archives}/warc/{f}").read() for f in os.listdir(f"{archives}/warc") if f.endswith(".gz"))
    assert text.count(b"WARC-Truncated: unspecified") == 1 and text.endswith(b"\r\n\r\n")


def test_originals_of_revisits(spark, archives):
    web_archives.convert(spark, f"{archives}/arc", f"{archives}/warc", order=F.col("url"))
    rows = web_archives.with_originals(web_archives.read_warc(spark, f"{archives}/warc", payloads=False), "url", "payload_bytes")
    revisit = rows.where("record_type = 'revisit'").collect()
    assert [(r.url, r.original_url, r.original_payload_bytes) for r in revisit] == [("http://x/b", "http://x/a", len(PAGE))]
    assert rows.count() == 7


def test_unpacked_archives_are_not_read_in_parts(spark, scratch):
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/large.arc", "wb") as file:
        file.write(OLD * 2000)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        with pytest.raises(Exception, match="pack it with gzip"):
            web_archives.read_arc(spark, f"{scratch}/arc").count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)

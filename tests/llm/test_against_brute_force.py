"""Corpus operators and jobs against plain Python over given documents and made-up random ones."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from furrow.llm import chunk_dedup, decontaminate, jobs, near_dedup
from tests.conftest import data_dir

SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def shingles(text: str | None) -> list[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(UPPER))
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_shared_lines_of_given_documents(spark, folder, texts):
    key = lambda line: line.strip(SPACES).translate(UPPER)
    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == doc]
        expected[doc] = len(lines), len(lines) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest()
    got = jobs.shared_line_removal(spark, folder).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in got} == expected and len(got) == len(texts)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Personal data as the patterns alone find it."""

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (p, right) in kinds.items() for m in re.finditer(p, text) if right(m.group())]


def test_personal_data_of_given_documents(spark, folder, texts):
    got = jobs.personal_data_spans(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        spans = plain_spans(texts[row.doc_id] or "")
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = Counter(kind for kind, _, _ in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(row.spans.split(","))


def test_damaged_benchmark_items(spark):
    """Every passage of an item's size that shares four fifths of its shingles is found, and nothing else."""
    rng = random.Random(21)
    items = {k: prose(rng, rng.choice([12, 40, 90, 300])) for k in range(30)}
    docs = {}
    for k in range(200):
        words = items[rng.randrange(30)].split()
        for _ in range(rng.randint(0, 1 + len(words) // 30)):
            words[rng.randrange(len(words))] = prose(rng, 1)
        docs[k] = f"{prose(rng, rng.randint(0, 50))} {' '.join(words)} {prose(rng, rng.randint(0, 50))}"
    expected = {}
    for item, text in items.items():
        sought = Counter(shingles(text))
        size = sum(sought.values())
        for doc, other in docs.items():
            found = shingles(other)
            if not sought.keys() & set(found):
                continue
            for at in range(max(1, len(found) - size + 1)):
                passage = Counter(found[at : at + size])
                share = sum((sought & passage).values()) / sum((sought | passage).values())
                if share >= 0.8:
                    expected[doc, item] = max(share, expected.get((doc, item), 0))
    rows = decontaminate.find_leaks(
        spark.createDataFrame(list(docs.items()), "doc_id bigint, text string"),
        spark.createDataFrame(list(items.items()), "item_id int, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == set(expected) and len(expected) > 50


def test_repeated_passages_are_repeated(spark):
    """Each passage stands in its document and, whole, in the first holder; no long shared text is missed."""
    rng = random.Random(22)
    parts = [prose(rng, rng.randint(60, 90)) for _ in range(15)]
    docs = {k: " ".join(rng.choice([prose(rng, 30), rng.choice(parts)]) for _ in range(4)) for k in range(60)}
    solid = {k: text.replace(" ", "") for k, text in docs.items()}
    covered = defaultdict(set)
    for r in chunk_dedup.repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")).collect():
        passage = solid[r.doc_id][r.start : r.start + r.length]
        assert len(passage) == r.length >= chunk_dedup.MIN_CHARS
        step = chunk_dedup.MIN_CHARS
        assert all(passage[k : k + step] in solid[r.first_doc_id] for k in (0, len(passage) - step))
        covered[r.doc_id].update(range(r.start, r.start + r.length))
    for part in (p.replace(" ", "") for p in parts):
        holders = [k for k in docs if part in solid[k]]
        edge = chunk_dedup.LONGEST + chunk_dedup.REACH
        if len(holders) > 1 and len(part) >= chunk_dedup.MIN_CHARS + edge:
            for k in holders:
                at = solid[k].index(part)
                assert set(range(at + edge, at + len(part) - edge)) <= covered[k]


def test_documents_held_out_of_training(spark, folder, texts):
    for job, part in ((jobs.language_model_scores, 10), (jobs.toxicity_scores, 5)):
        got = {r.doc_id: r.held_out for r in job(spark, folder).collect()}
        assert got == {k: zlib.crc32(str(k).encode()) % part == 0 for k in texts}


def test_mix_of_given_documents(spark, folder, texts):
    rows = jobs.source_mix(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {k: len(WORD.findall(t or "")) for k, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)


def test_one_row_of_rows_that_repeat_an_id_or_have_none(spark):
    rng = random.Random(23)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(7, a), (7, a), (None, a), (3, b), (7, b), (None, c), (None, c), (9, None), (9, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in near_dedup.one_of_each(docs).collect()]
    assert sorted(left, key=str) == sorted([(7, a), (3, b), (None, c), (9, None), (9, None), (4, "")], key=str)


def test_pipeline_on_odd_rows(spark, scratch):
    """Made-up documents with NULL, empty, repeated and very long texts, and a benchmark item in one of them."""
    rng = random.Random(24)
    clean, leak = [prose(rng, 200) for _ in range(12)], prose(rng, 60)
    rows = [(k, text, "web") for k, text in enumerate(clean)]
    rows += [(0, clean[0], "web"), (None, clean[1], None), (20, None, "web"), (21, "", None), (22, f"{prose(rng, 90)} {leak}", "web")]
    rows += [(23, prose(rng, 30000), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "source"]
    assert sorted(r.doc_id for r in docs.collect()) == [*range(12), 23]
    mixed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in mixed} <= {*range(12), 23} and max(Counter(r.doc_id for r in mixed).values()) <= 2

"""The corpus operators on small made-up texts, against brute force and on odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from furrow.llm import (
    chunk_dedup,
    context_tree,
    decontaminate,
    language_model,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    personal_data,
    quality_rules,
    toxicity,
)
from furrow.llm.tagger import Tagger
from furrow.llm.words import text_blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, score double, n int, node string, a string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def frame(spark, texts: dict[int | None, str | None] | list[tuple]):
    """Documents with extra columns whose names the operators use themselves."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "s", 1.0, 2, "x", "y") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "ä" * 30000), (5, "word " * 20000), (None, "no id here"), (7, "same"), (7, "same")]


@pytest.fixture(scope="module")
def odd(spark):
    return frame(spark, ODD)


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = {k: "\n".join(rng.choice(["a b c", "a b c d", "x # y", prose(rng, 9), " "]) for _ in range(k)) for k in range(40)}
    for row in quality_rules.quality_measures(frame(spark, texts)).collect():
        words = WORD.findall(texts[row.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = [any(0 <= j <= len(words) - 3 and windows[tuple(words[j : j + 3])] > 1 for j in (i - 2, i - 1, i)) for i in range(len(words))]
        lines = [x for x in texts[row.doc_id].split("\n") if WORD.search(x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), sum(inside))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), texts[row.doc_id].count("#"))
        assert row.base_failed == (len(words) < 50 or 2 * sum(inside) > len(words))


def test_quality_drops_repetition_and_keeps_prose(spark, odd):
    rng = random.Random(2)
    part = prose(rng, 40)
    docs = frame(spark, {1: prose(rng, 300), 2: prose(rng, 100) + " " + part + " " + prose(rng, 60) + " " + part})
    assert [r.doc_id for r in quality_rules.keep_good_documents(docs).collect()] == [1]
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    verdicts = quality_rules.quality_measures(odd).collect()
    assert len(verdicts) == len(ODD) and not any(r.kept for r in verdicts)


def test_shared_lines_stay_in_the_last_document_only(spark, odd):
    line = "This line stands in many documents, word for word."
    texts = {k: f"own {k}\n  {line.upper() if k % 2 else line}\t\nshort\n{line}" for k in range(1, 7)}
    got = {r.document.doc_id: r for r in line_dedup.drop_shared_lines(frame(spark, texts)).collect()}
    assert got[6].text == texts[6] and got[6].n_dropped == 0
    assert all(got[k].text == f"own {k}\nshort" and (got[k].n_lines, got[k].n_dropped) == (4, 2) for k in range(1, 6))
    few = line_dedup.drop_shared_lines(frame(spark, {k: texts[k] for k in range(1, 5)})).collect()
    assert all(r.n_dropped == 0 for r in few)
    same = line_dedup.without_shared_lines(odd)
    assert same.columns == odd.columns and Counter(same.collect()) == Counter(odd.collect())


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(k, prose(rng, rng.randint(0, 60)), rng.choice(["a", "a", "b", "é", None])) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = mixing.mix_sources(docs).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text))
    weights = dict(zip(["a", "b", "é", None], [5, 2, 1, 5]))
    targets, left = {}, 1.5 * sum(sizes.values())
    while True:  # share by weight, fix what is full, share the rest again
        open_ = [s for s in sizes if s not in targets]
        share = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if share * weights[s] > 2 * sizes[s]]
        if not full:
            break
        for s in full:
            targets[s] = 2.0 * sizes[s]
            left -= targets[s]
    targets |= {s: share * weights[s] for s in open_}
    taken = Counter()
    for r in mix:
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
    assert len(mix) == 600 and all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert sorted(mix, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(4)
    texts = {}
    for group in range(12):
        words = prose(rng, rng.choice([3, 6, 120, 150])).split()
        for _ in range(rng.choice([1, 2, 40])):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts[len(texts)] = " ".join(copy)
    texts |= {1000: None, 1001: "", 1002: "One", 1003: " one "}
    sets = {}
    for k, text in texts.items():
        words = WORD.findall((text or "").lower())
        sets[k] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in texts}
    for _ in range(len(texts)):
        before = dict(group)
        for x, y in itertools.combinations(texts, 2):
            if sets[x] and 100 * len(sets[x] & sets[y]) >= 85 * len(sets[x] | sets[y]):
                group[x] = group[y] = min(group[x], group[y])
        if group == before:
            break
    got = near_dedup.near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), group[k], group[k] == k) for k in texts}
    assert sorted(r.doc_id for r in near_dedup.one_of_each(frame(spark, texts)).collect()) == sorted(set(group.values()))


def test_thousands_of_copies_are_linked_by_their_original(spark):
    rng = random.Random(14)
    original = prose(rng, 200).split()
    texts = {}
    for k in range(2000):
        copy = list(original)
        for at in rng.sample(range(200), 2) if k != 1000 else ():
            copy[at] = f"other{k}"
        texts[k] = " ".join(copy)
    # Original and copy share 186 of 206 shingles, two copies mostly 176 of 216.
    assert {r.component_id for r in near_dedup.near_duplicates(frame(spark, texts)).collect()} == {0}


def test_training_mix_takes_one_of_texts_that_share_four_fifths(spark):
    rng = random.Random(15)
    words = prose(rng, 100).split()
    changed = [f"other{k}" if k in (30, 60) else word for k, word in enumerate(words)]
    docs = frame(spark, {1: " ".join(words), 2: " ".join(changed), 3: prose(rng, 100)})  # 86 of 106 shingles
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_leaks_are_found_despite_a_changed_word(spark, odd):
    rng = random.Random(5)
    items = [(k, prose(rng, 60)) for k in range(20)] + [(98, None), (99, "too short")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    changed = items[3][1].upper().split()
    changed[30] = "other"
    docs = frame(spark, {1: prose(rng, 500), 2: f"{prose(rng, 70)}\n{items[2][1]} {prose(rng, 5)}", 3: prose(rng, 9) + " " + " ".join(changed), 4: " ".join(items[4][1].split()[:30])})
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(2, 2): 1.0, (3, 3): pytest.approx(51 / 61)}
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()) == [1, 4]
    assert decontaminate.find_leaks(odd, benchmark).count() == 0


def test_repeated_passages_resist_shifts(spark, odd):
    rng = random.Random(6)
    shared = prose(rng, 80)
    docs = frame(spark, {1: prose(rng, 200), 2: prose(rng, 33) + " " + shared, 3: f"{shared.upper()}\n{prose(rng, 90)}", 4: " ".join(shared.split()[:8])})
    found = {r.doc_id: r for r in chunk_dedup.repeated_passages(docs).collect()}
    assert set(found) == {2, 3} and found[2].kept and found[3].first_doc_id == 2
    assert found[2].length == found[3].length > 0.5 * len(shared.replace(" ", ""))
    assert chunk_dedup.repeated_passages(odd).count() == 0
    data = np.frombuffer(b"any bytes at all, more than thirty-two of them", np.uint8)
    h, plain = 0, []
    for b in data:
        h = (2 * h + int(chunk_dedup._GEAR[b])) % 2**32
        plain.append(h)
    assert chunk_dedup.gear_hashes(data).tolist() == plain


def test_one_copy_of_each_repeated_text_stays(spark):
    rng = random.Random(16)
    a, b = prose(rng, 120), prose(rng, 120)
    solid = b.replace(" ", "")
    # Document 0 holds short pieces of b, document 1 all of a.
    pieces = " ".join(prose(rng, 5) + solid[k : k + 40] for k in range(0, len(solid), 20))
    texts = {0: pieces, 1: f"{prose(rng, 50)} {a}", 5: f"{a} {b}", 7: f"{prose(rng, 30)} {b}"}
    found = {(r.doc_id, r.first_doc_id, r.kept) for r in chunk_dedup.repeated_passages(frame(spark, texts)).collect()}
    assert found == {(1, 1, True), (5, 1, False), (5, 5, True), (7, 5, False)}


def test_all_passages_of_51_words_are_found(spark):
    rng = random.Random(17)
    texts = {}
    for k in range(0, 1000, 2):
        shared = " ".join("".join(rng.choices("abcdefghij", k=rng.choice([4, 5, 5, 6, 6]))) for _ in range(51))
        texts |= {k + i: f"{prose(rng, rng.randint(0, 60))} {shared} {prose(rng, rng.randint(0, 60))}" for i in (0, 1)}
    found = {(r.doc_id, r.first_doc_id) for r in chunk_dedup.repeated_passages(frame(spark, texts)).collect()}
    assert found == {(k, k - k % 2) for k in texts}


def test_language_model_prefers_what_it_knows(spark, odd):
    rng = random.Random(7)
    vocabulary = prose(rng, 60).split()
    known = {k: " ".join(rng.choices(vocabulary, k=200)) for k in range(40)}
    texts = known | {100: " ".join(rng.choices(vocabulary, k=50)), 101: "ZQX 09 %% vvw " * 12, 102: None}
    got = {r.doc_id: r for r in language_model.score_texts(frame(spark, texts), F.col("doc_id") >= 100).collect()}
    counts = Counter(w for t in known.values() for w in [*WORD.findall(t), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for k, text in texts.items():
        tokens = [*WORD.findall((text or "").lower()), "\n"]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert got[k].base_score == pytest.approx(base) and got[k].train_tokens == total
        assert (got[k].n_tokens, got[k].n_known) == (len(tokens), sum(t in counts for t in tokens))
    assert got[100].score / len(texts[100]) > 3 * got[101].score / len(texts[101])
    assert language_model.score_texts(odd, F.lit(True)).where("score > 0 or score is null").count() == 0


def test_toxicity_learns_words_from_labels(spark, odd):
    rng = random.Random(8)
    bad = {k: k % 4 == 0 for k in range(600)}
    texts = {k: f"{prose(rng, 40)} {'Nasty!' if toxic else 'kind.'} {prose(rng, 20)}" for k, toxic in bad.items()}
    labels = spark.createDataFrame([(k, int(v)) for k, v in bad.items()] + [(9999, None)], "doc_id bigint, toxic int")
    got = toxicity.score_toxicity(frame(spark, texts), labels, F.col("doc_id") % 3 == 0).collect()
    held = [r for r in got if r.doc_id % 3 == 0]
    assert sum(r.predicted == bad[r.doc_id] for r in held) >= 0.95 * len(held)
    none = toxicity.score_toxicity(odd, labels.limit(0), F.lit(False)).collect()
    assert len(none) == len(ODD) and {r.score for r in none} == {0.5}


def test_personal_data_patterns(spark, odd):
    # Made-up addresses and numbers.
    text = "é a.b@c.org, 10.0.0.255 1.2.3.256 4111 1111 1111 1111 4111111111111112 +1 (555) 010-9999 x@y +12"
    docs = frame(spark, {1: text, 2: "nothing here"})
    got = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 0, 1)
    assert "email:2:11" in got[1].spans and f"ip:{text.index('10.0')}:{text.index(' 1.2')}" in got[1].spans
    assert got[2].spans == "" and got[2].n_email == 0
    assert {r.spans for r in personal_data.find_personal_data(odd).collect()} == {""}


def test_spelt_addresses_are_found_without_digits(spark):
    # Made-up addresses.
    before = "the people of the old town went to the market and bought bread and apples for the winter " * 2
    texts = {k: f"{before}{name} (at) example.com {before}" for k, name in enumerate(["jane.doe", "tom.miller", "carla.singer"])}
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert got == {k: f"email:{len(before)}:{len(text) - len(before) - 1}" for k, text in texts.items()}


def test_tagger_gradients():
    codes, tags = personal_data.labelled_windows(3)
    tagger = Tagger(9, 3)
    _, slopes = tagger.gradients(codes, tags)
    for name, weights in tagger.w.items():
        at, step = np.unravel_index(np.abs(slopes[name]).argmax(), weights.shape), 1e-2
        start, losses = weights[at], []
        for move in (step, -step):
            weights[at] = start + move
            losses.append(tagger.gradients(codes, tags)[0])
        weights[at] = start
        assert slopes[name][at] == pytest.approx((losses[0] - losses[1]) / 2 / step, rel=0.02)


def test_main_text_leaves_surroundings_out(spark):
    page = """<html><head><title>T</title></head><body><header><a href=/>Home</a></header><div class="cookie-notice">We use
    cookies</div><nav><ul><li><a>One</a></ul></nav><main><article><h1>A &amp; B</h1><p>First  <b>bold</b> words<br>go on.
    <p>Second.<script>if (a < b) "</p>"</script><form>Mail <input></form></article><section id=comments><p>Nice text, I
    read it twice and will tell all my friends about it.</section></main><aside>More</aside><footer>(c)</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "Plain words without any markup make a page too, if a short one."), (5, "u", "<p>" * 3000 + "<!-- open")]
    got = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got[1].text == "A & B\nFirst bold words go on.\nSecond."
    assert (got[2].text, got[3].text, got[5].text) == ("", "", "") and got[4].n_chars == len(rows[3][2])


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div class="widget"', "form id=page"])
def test_main_text_inside_a_marked_wrapper(wrapper):
    tree, words = main_text.fit_tree(*main_text.labelled_table()), "Words of the article go on and on. " * 5
    teaser = "<article><p>Another article that you may want to read after this one.</article>"
    page = f"""<{wrapper}><nav><a>Home</a></nav><main><article><p>{words}</article></main><aside>{teaser}</aside>
    <div class=comments>{teaser}</div></{wrapper.split()[0]}>"""
    assert main_text.main_text(page, tree) == words.strip()


def test_empty_tables(spark):
    docs = frame(spark, []).limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    for result in (
        quality_rules.quality_measures(docs),
        line_dedup.drop_shared_lines(docs),
        mixing.mixed_documents(docs),
        near_dedup.near_duplicates(docs),
        decontaminate.find_leaks(docs, benchmark),
        chunk_dedup.repeated_passages(docs),
        language_model.score_texts(docs, F.lit(False)),
        toxicity.score_toxicity(docs, labels, F.lit(False)),
        personal_data.find_personal_data(docs),
    ):
        assert result.count() == 0


def test_odd_rows_in_groups_and_mix(odd):
    groups = near_dedup.near_duplicates(odd).collect()
    assert len(groups) == 7 and all(r.component_id == r.doc_id for r in groups)
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and mixed.count() >= 3


def plain_tree_score(training: list[bytes], text: bytes, order: int) -> float:
    """log10 probability of a text by a context tree that is written out node by node."""
    counts = Counter()

    def choices(data: bytes):
        for i, byte in enumerate(data + b"\0"):
            before = data[max(0, i - order) : i].rjust(order, b"\0")
            for k in range(8):
                yield before, (1 << k) + (byte >> (8 - k)), byte >> (7 - k) & 1

    for before, choice, bit in (x for data in training for x in choices(data)):
        for depth in range(order + 1):
            counts[before[order - depth :], choice, bit] += 1
    below = {}
    for context, choice in {(c, x) for c, x, _ in counts}:
        below.setdefault((context[1:], choice), set()).add(context) if context else None

    def estimate(context, choice):
        zeros, ones = counts[context, choice, 0], counts[context, choice, 1]
        log = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        return log, (ones + 0.5) / (zeros + ones + 1), zeros + ones

    def weighted(context, choice):
        own = estimate(context, choice)[0]
        if len(context) == order:
            return own
        deeper = sum(weighted(c, choice) for c in below[context, choice])
        return math.log(0.5 * math.exp(own) + 0.5 * math.exp(deeper))

    def one(before, choice, depth):
        context = before[order - depth :]
        log, here, _ = estimate(context, choice)
        if depth == order or not estimate(before[order - depth - 1 :], choice)[2]:
            return here
        share = 0.5 * math.exp(log - weighted(context, choice))
        return share * here + (1 - share) * one(before, choice, depth + 1)

    total = 0.0
    for before, choice, bit in choices(text):
        p = one(before, choice, 0) if estimate(b"", choice)[2] else 0.5
        total += math.log10(p if bit else 1 - p)
    return total


@pytest.mark.parametrize("slots", [language_model.SLOTS, 7])
def test_context_tree_equals_plain_one(spark, monkeypatch, slots):
    monkeypatch.setattr(language_model, "SLOTS", slots)  # with few slots, nearly all runs are joined
    monkeypatch.setattr(context_tree, "CHUNK", 10)
    texts = {1: "the cat sat on the mat", 2: "the hat of the cat", 3: "ä cat", 4: "", 10: "that cat sat", 11: "über 7 mats"}
    rows = language_model.score_texts(frame(spark, texts), F.col("doc_id") >= 10).collect()
    got = {r.doc_id: r.score for r in rows}
    assert all(r.bits_per_byte == pytest.approx(-r.score * math.log2(10) / (len(texts[r.doc_id].encode()) + 1)) for r in rows)
    training = [t.encode() for k, t in texts.items() if k < 10]
    for k, text in texts.items():
        assert got[k] == pytest.approx(plain_tree_score(training, text.encode(), context_tree.ORDER), rel=1e-5)


def test_runs_are_counted_in_bounded_memory(monkeypatch):
    """A task counts 24 MB of text whose runs hardly repeat; two such tasks share an executor's memory."""
    letters = np.random.default_rng(5).integers(97, 123, 24 << 20, dtype=np.uint8).tobytes().decode()
    texts = pa.array([letters[at : at + 4096] for at in range(0, len(letters), 4096)])
    batch = pa.record_batch([texts, pa.array(np.arange(len(texts)) % 10 > 0)], ["text", "training"])
    tracemalloc.start()
    try:
        counted = sum(map(lambda rows: int(rows[1].sum()), context_tree.count_runs(iter([batch]))))
        assert tracemalloc.get_traced_memory()[1] < 300e6
    finally:
        tracemalloc.stop()
    assert counted == len(letters) + len(texts)  # each text has an end

    monkeypatch.setattr(context_tree, "HELD", 100)
    few = batch.slice(0, 3)
    found = Counter()
    for rows in context_tree.count_runs(iter([few, few])):
        for run, n, seen in rows.T.tolist():
            found[run] += n + 1000 * seen
    block = next(text_blocks(few.column(0)))
    runs, doc = context_tree.byte_runs(block)
    expected = Counter()
    for run, d in zip(context_tree.turn(runs).tolist(), doc.tolist(), strict=True):
        expected[run] += 2 * (1 + 1000 * (d > 0))
    assert found == expected


LONG = "Words of the article go on and on with much to say. " * 6


def _main(page: str) -> list[str]:
    return main_text.main_text(page, main_text.fit_tree(*main_text.labelled_table())).split("\n")


@pytest.mark.parametrize("name", ["content ads-free", "article search-result", "social-science", "post"])
def test_names_that_only_look_like_surroundings(name):
    page = f'<nav><a href="/">Home</a></nav><div class="{name}"><h1>The title</h1><p>{LONG}</p><p>So what?</p><p>{LONG}</p></div>'
    assert _main(page) == ["The title", LONG.strip(), "So what?", LONG.strip()]


@pytest.mark.parametrize("name", ["comments", "responses", "sidebar left", "ad-box", "share-buttons", "site-footer"])
def test_names_of_surroundings(name):
    assert _main(f'<article><p>{LONG}</p></article><div class="{name}"><p>{LONG}</p></div>') == [LONG.strip()]


def test_links_in_an_article():
    """A list of links at its end is no part of the text; a linked heading or word is, and so is a formula."""
    links = "".join(f"<li><a href=x>Read more about {k}</a></li>" for k in ("trees", "flowers", "seeds", "soil"))
    page = f"<article><h2><a href=x>A linked title</a></h2><p>{LONG}</p><p>See the <a>manual</a> for <math><mi>x</mi></math>.</p><p>{LONG}</p><ul>{links}</ul></article>"
    assert _main(page) == ["A linked title", LONG.strip(), "See the manual for x.", LONG.strip()]


def test_tree_looks_at_neighbours():
    columns, trees = set(), [main_text.fit_tree(*main_text.labelled_table())]
    while trees:
        tree = trees.pop()
        if tree.low is not None:
            columns.add(tree.column)
            trees += [tree.low, tree.high]
    assert columns & {4, 5, 7, 8}


def test_many_open_tags_are_read_in_linear_time():
    import time

    start = time.monotonic()
    assert _main(f"<p>{LONG}</p>" + "<a " * 100_000)[0] == LONG.strip()
    assert time.monotonic() - start < 1


def test_pages_with_odd_rows(spark):
    schema = "page_id bigint, url string, html string, text string, n_chars string"
    rows = [(1, None, None, "x", "y"), (2, "u", "", "x", "y"), (3, "u", f"<p>{LONG}</p>", "x", "y"), (3, "u", f"<p>{LONG}</p>", "x", "y"), (None, "u", "<nav>a</nav>", "x", "y")]
    got = [(r.page_id, r.text, r.n_chars) for r in main_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()]
    text = LONG.strip()
    assert sorted(got, key=str) == sorted([(1, "", 0), (2, "", 0), (3, text, len(text)), (3, text, len(text)), (None, "", 0)], key=str)
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).collect() == []

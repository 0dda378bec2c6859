"""Personal data in texts: exact patterns, and spans that a character tagger adds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furrow.llm.tagger import Tagger, character_codes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STEP = 96, 48
MARGIN = (WINDOW - STEP) // 2
TRAINING_STEPS, EXAMPLES = 250, 2500

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELT_AT = re.compile(r"\(at\)")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free = 0  # where the last match ended
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _NOT_LOCAL.match(text[start - 1]) is None:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield 0, start, found.end()
            free = found.end()
        at = text.find("@", max(at + 1, free))


def _from(starts: list[int], pattern: re.Pattern, text: str) -> Iterator[re.Match]:
    """Matches that begin at one of the starts, apart from each other."""
    free = 0
    for at in starts:
        if at >= free and (found := pattern.match(text, at)):
            yield found
            free = found.end()


def sign_places(text: str) -> tuple[np.ndarray, list[int]]:
    """Where a text has a digit, an @ or an (at), one of which every kind contains, and where its numbers begin."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    digit = codes - np.uint32(48) < 10
    places = np.flatnonzero(digit | (codes == 64))
    numbers = places[digit[places]]
    if spelt := [m.start() for m in _SPELT_AT.finditer(text)]:
        places = np.concatenate([places, spelt])
    return places, numbers[np.diff(numbers, prepend=-2) > 1].tolist()


def exact_spans(text: str, numbers: list[int]) -> list[Span]:
    """Matches of the patterns, leftmost first and apart within a kind; numbers must add up as their kind asks.

    No match of a number pattern can begin inside a run of digits, so only the places in ``numbers`` are tried.
    """
    spans = list(_emails(text))
    for m in _from(numbers, _IP, text):
        if all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _from(numbers, _CARD, text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    plus = [at - 1 for at in numbers if at and text[at - 1] == "+"]
    spans += [(3, *m.span()) for m in _from(plus, _PHONE, text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def labelled_windows(n: int, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Made-up windows of text with labelled spans: the four kinds in many notations, beside look-alikes that are none.

    Tags: 0 outside, 2k + 1 first and 2k + 2 further characters of kind k.
    """
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    digits = lambda k: "".join(map(str, rng.integers(0, 10, k)))
    letters = lambda lo, hi: "".join(rng.choice(list("aeioulnrstmdhckpbgfvwyéñüß"), rng.integers(lo, hi)))
    plain = lambda: "".join(rng.choice(list("aeioulnrstmdhckpbgfvwy"), rng.integers(2, 9)))

    def card() -> str:
        body = pick("4", "5", "37", "6011", "") + digits(13)
        body = body[: pick(12, 14, 15, 15, 15)]
        whole = next(body + str(x) for x in range(10) if passes_luhn(body + str(x)))
        mark = pick("", " ", "-")
        return mark.join(whole[k : k + 4] for k in range(0, len(whole), 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick(f"+{digits(pick(1, 2))} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{digits(2)} {a} {b}{c}", f"{a}.{b}.{c}", f"0{digits(2)}/{digits(7)}")

    makers = (
        lambda: plain() + pick("", ".", "_", "-", "+") + pick(digits(2), plain(), "") + pick("@", "@", "@", " @ ", " (at) ") + plain() + pick("", digits(1)) + "." + pick("com", "org", "example.com", "de", "co.uk"),
        lambda: ".".join(str(x) for x in rng.integers(0, 256, 4)),
        card,
        phone,
    )
    alike = (
        lambda: digits(rng.integers(1, 13)),
        lambda: f"{digits(4)}-{digits(2)}-{digits(2)}",
        lambda: f"{digits(1)}.{digits(1)}",
        lambda: f"{digits(2)}:{digits(2)}",
        lambda: "".join(rng.choice(list("0123456789abcdef"), pick(16, 32, 40))),
        lambda: f"{digits(3)},{digits(3)}.{digits(2)}",
        lambda: "@" + plain(),
        lambda: f"{digits(2)}.{digits(2)}.{digits(4)}",
        lambda: " ".join(digits(rng.integers(1, 4)) for _ in range(3)),
    )
    codes, tags = np.zeros((n, WINDOW), np.uint8), np.zeros((n, WINDOW), np.int64)
    for row in range(n):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            kind = rng.integers(0, 24)
            if kind < 4:
                piece = makers[kind]()
                marks += [2 * kind + 1] + [2 * kind + 2] * (len(piece) - 1)
            else:
                piece = alike[rng.integers(len(alike))]() if kind < 8 else letters(1, 11)
                marks += [0] * len(piece)
            after = pick(" ", " ", " ", " ", ", ", ". ", "\n", '" ')
            text, marks = text + piece + after, marks + [0] * len(after)
        cut = rng.integers(0, len(text) - WINDOW)
        codes[row], tags[row] = character_codes(text[cut : cut + WINDOW]), marks[cut : cut + WINDOW]
    return codes, tags


def train_tagger() -> Tagger:
    tagger = Tagger(2 * len(KINDS) + 1)
    tagger.fit(*labelled_windows(EXAMPLES), TRAINING_STEPS)
    return tagger


def _plausible(kind: int, found: str) -> bool:
    n = sum(map(str.isdigit, found))
    if kind == 0:
        return re.fullmatch(r"[^\s@]+(?:\s?@\s?|\s?\(at\)\s?)[^\s@]+\.[A-Za-z]{2,}", found) is not None
    if kind == 1:
        return re.fullmatch(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", found) is not None
    if kind == 2:
        return 13 <= n <= 19 and passes_luhn(re.sub("[^0-9]", "", found))
    return 9 <= n <= 15 and re.fullmatch(r"[+(]?[0-9][0-9().\x20/-]+[0-9]", found) is not None and re.search(r"[(). /-]", found) is not None


def tagged_spans(texts: list[str], signs: list[np.ndarray], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds. Overlapping windows cover each text; every character takes its tag from the
    window in whose middle it stands, and spans are read from the tags of the whole text. Windows without a
    digit, an @ or an (at) nearby are skipped: no kind does without."""
    codes, places = [], []
    for row, text in enumerate(texts):
        near = np.unique(signs[row] // STEP).tolist()
        windows = sorted({k + d for k in near for d in (-1, 0, 1) if 0 <= (k + d) * STEP < len(text)})
        if windows:
            padded = np.full(len(text) + 2 * WINDOW, 32, np.uint8)
            padded[MARGIN : MARGIN + len(text)] = character_codes(text)
            codes += [padded[k * STEP : k * STEP + WINDOW] for k in windows]
            places += [(row, k) for k in windows]
    tags = [np.zeros(0, np.int64)] * len(texts)
    for at in range(0, len(codes), 2048):
        for (row, k), found in zip(places[at : at + 2048], tagger.decode(np.stack(codes[at : at + 2048])), strict=True):
            if not len(tags[row]):
                tags[row] = np.zeros(len(texts[row]) + STEP, np.int64)
            tags[row][k * STEP : (k + 1) * STEP] = found[MARGIN : MARGIN + STEP]
    spans: list[list[Span]] = []
    for text, own in zip(texts, tags, strict=True):
        found = []
        kinds = (own + 1) // 2
        if not kinds.any():
            spans.append(found)
            continue
        edges = np.flatnonzero((np.diff(kinds, prepend=0, append=0) != 0) | np.append(own % 2 == 1, False))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if kinds[start]:
                part = text[start:end]
                start += len(part) - len(part.lstrip())
                part = part.strip(" \n\t,;\"'")
                if part and _plausible(int(kinds[start]) - 1, part):
                    found.append((int(kinds[start]) - 1, start, start + len(part)))
        spans.append(found)
    return spans


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text the exact spans, and these with the tagger's that touch none of them."""
    places, out = [sign_places(text) for text in texts], []
    found = tagged_spans(texts, [signs for signs, _ in places], tagger)
    for text, (_, numbers), more in zip(texts, places, found, strict=True):
        exact = sorted(exact_spans(text, numbers))
        taken = np.zeros(len(text) + 1, bool) if more else None
        for _, start, end in exact if more else ():
            taken[start:end] = True
        out.append((exact, sorted(exact + [s for s in more if not taken[s[1] : s[2]].any()])))
    return out


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{start}:{end}" for k, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text of ``docs`` (``doc_id``, ``text``): the number of exact matches of each kind, a
    digest of them (``base_sha256``), and all ``spans`` as kind:start:end in code points, end exclusive.

    The tagger is trained in one task on made-up examples and sent to the executors (about 60 kB). It adds
    notations that the patterns don't know. NULL reads as empty and has no spans. Rows are judged alone, other columns are ignored.
    """
    spark = docs.sparkSession

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            weights = train_tagger().w
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(weights)), pa.array([list(v.shape) for v in weights.values()], pa.list_(pa.int64())), pa.array([v.tobytes() for v in weights.values()])],
                ["name", "shape", "values"],
            )

    rows = spark.range(1, numPartitions=1).mapInArrow(train, "name string, shape array<bigint>, values binary").collect()
    weights = spark.sparkContext.broadcast({r.name: np.frombuffer(bytes(r["values"]), np.float32).reshape(r.shape) for r in rows})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(2 * len(KINDS) + 1)
        tagger.w = weights.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = all_spans([x or "" for x in part.column(1).to_pylist()], tagger)
                counts = [pa.array([sum(s[0] == k for s in exact) for exact, _ in found], pa.int64()) for k in range(len(KINDS))]
                digests = pa.array([hashlib.sha256(_listed(exact).encode()).hexdigest() for exact, _ in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *counts, digests, pa.array([_listed(both) for _, both in found])],
                    ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
                )

    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(find, schema)

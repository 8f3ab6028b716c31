"""Personal data: exact rules, and wider candidate patterns judged by boosted trees.

Four kinds (email, ip, card, phone) have exact rules whose spans always count. Beside them,
high-recall patterns propose more spans, which may overlap: numbers and addresses written in
other ways, bank accounts, secrets. Gradient-boosted trees score each candidate by its own format and
by the characters and words around it; a threshold calibrated on held-out examples decides, and
of overlapping spans the likeliest stays.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.tables import texts_of

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
EXACT = {
    # From the @ on; what stands before it is read backwards, so that long runs without an @ cost nothing.
    "email": re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A character without which a text holds no span of the kind.
NEEDS = {"email": "@", "phone": "+"}

#: Candidates: kind and pattern. They propose more than they should; the trees decide.
CANDIDATES = (
    ("email", re.compile(r"(?<![\w.])[\w.+-]{1,64} ?(?:\(at\)|\[at\]|\{at\}| at ) ?[\w-]{1,63}(?:(?: ?(?:\(dot\)|\[dot\]|\{dot\}) ?| dot |\.)[A-Za-z0-9-]{2,24}){1,4}", re.ASCII | re.IGNORECASE)),
    ("phone", re.compile(r"(?<![\w.+-])(?:00|\()?[0-9]{1,5}\)?(?:[ .()/-]{1,2}[0-9]{2,5}){1,5}(?![\w-])", re.ASCII)),
    ("phone", re.compile(r"(?<![\w.+-])\(?[0-9]{1,5}\)?(?:[ .()/-]{1,3}[0-9]{2,5}){0,3}?[ .()/-]{1,3}[0-9]{6,11}(?:-[0-9]{1,5})?(?![\w-])", re.ASCII)),
    ("phone", re.compile(r"(?<![\w.+-])[0-9]{6,15}(?![\w-])", re.ASCII)),
    ("iban", re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")),
    ("secret", re.compile(r"(?<![\w/+-])(?=[A-Za-z_/+-]*[0-9])[\w/+-]{16,}=*(?![\w/+])", re.ASCII)),
)
_DIGIT = re.compile("[0-9]")
_AT = re.compile(r"[(\[{]at[)\]}]| at [\w-]+ ?(?:\(dot|\[dot|\{dot| dot |\.)", re.IGNORECASE)
_CUES = re.compile(r"(phone|\b(?:call|tel|mobil|fax|ring\b|sms|text me|dial|whatsapp|cell\b|(?:my|his|her|our|their) number))|(mail|contact|write|reach)|(iban|account|bank|card|pay)|(password|passwd|secret|token|key|auth|credential|session|cookie|bearer)|(base64|image|font|version|page|isbn|order|invoice|price|date|total|items?|section|commit|build|score|lot)", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for found in EXACT["email"].finditer(text):
        start = found.start()
        while start > last and text[start - 1] in _BEFORE_AT:
            start -= 1
        if start < found.start():
            last = found.end()
            yield "email", start, last


def exact_spans(text: str) -> list[Span]:
    """Spans by the exact rules: kinds in order, each leftmost and without overlap; matches that fail their check are dropped."""
    digits, spans = _DIGIT.search(text) is not None, list(_emails(text)) if NEEDS["email"] in text else []
    for kind in KINDS[1:]:
        if NEEDS[kind] in text if kind in NEEDS else digits:
            spans += [(kind, m.start(), m.end()) for m in EXACT[kind].finditer(text) if _holds(kind, m[0])]
    return spans


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """A candidate's format and its surroundings as numbers."""
    own, before, after = text[start:end], text[max(0, start - 32) : start], text[end : end + 8]
    groups = re.findall("[0-9]+", own)
    digits, letters = sum(map(len, groups)), sum(c.isalpha() for c in own)
    shares = [own.count(c) / len(own) for c in set(own)]
    cue = next((m.lastindex for m in reversed(list(_CUES.finditer(before)))), 0)
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(own, own[1:]))
    return [
        ["email", "phone", "iban", "secret"].index(kind), len(own), digits, letters / len(own), sum(c.isupper() for c in own) / len(own),
        len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0), len(groups[0]) if groups else 0, len(groups[-1]) if groups else 0,
        own.count("."), own.count("-"), own.count(" "), own.count("(") + own.count("["), own.count("/"), -sum(p * math.log2(p) for p in shares), changes / len(own),
        cue, before[-1:] == "=" or before[-2:] == '"' or before[-1:] in "\"'" and before != "", after[:1].isalnum() or after[:1] in "%$€", luhn("".join(groups)) if groups else 0, len(own) - len(own.lstrip("(0")),
        before[-2:-1].isdigit() and before[-1:] in " ./-" or before[-3:-2].isdigit() and before[-2:] in (") ", " /", "- "),
    ]


class BoostedTrees:
    """Gradient boosting of depth-limited regression trees on the logistic loss."""

    def __init__(self, data: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 24):
        self.base = float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))
        self.depth, self.trees = depth, []
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in data.T]
        binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, data.T)])
        raw = np.full(len(labels), self.base)
        for _ in range(trees):
            p = 1 / (1 + np.exp(-raw))
            slope, curve = labels - p, p * (1 - p)
            column, value = np.zeros(2**depth, np.int64), np.full(2**depth, np.inf)
            node = np.ones(len(labels), np.int64)
            for parent in range(1, 2**depth):
                rows = np.flatnonzero(node == parent)
                best = 1e-6
                if len(rows) >= 20:
                    total_g, total_h = slope[rows].sum(), curve[rows].sum()
                    for j, c in enumerate(cuts):
                        g = np.cumsum(np.bincount(binned[rows, j], slope[rows], len(c) + 1))[:-1]
                        h = np.cumsum(np.bincount(binned[rows, j], curve[rows], len(c) + 1))[:-1]
                        gain = g**2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g**2 / (total_h + 1)
                        if gain.max() > best:
                            best, column[parent], value[parent] = gain.max(), j, c[gain.argmax()]
                node[rows] = 2 * parent + (data[rows, column[parent]] > value[parent])
            leaf = rate * np.bincount(node, slope, 2 ** (depth + 1)) / (np.bincount(node, curve, 2 ** (depth + 1)) + 1)
            raw += leaf[node]
            self.trees.append((column, value, leaf))

    def predict(self, data: np.ndarray) -> np.ndarray:
        """The probability of each row."""
        raw, each = np.full(len(data), self.base), np.arange(len(data))
        for column, value, leaf in self.trees:
            node = np.ones(len(data), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (data[each, column[node]] > value[node])
            raw += leaf[node]
        return 1 / (1 + np.exp(-raw))


def _examples(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Made-up candidates in made-up surroundings, half of them personal data or secrets: no labelled corpus is needed."""
    draw = random.Random(seed)
    digits = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    letters = lambda k, of="abcdefghijklmnopqrstuvwxyz": "".join(draw.choice(of) for _ in range(k))
    word = lambda: letters(draw.randint(2, 9))
    area = lambda: f"{draw.randint(1, 9)}{digits(draw.randint(1, 2))}"
    capital = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    base64 = capital + capital.lower() + "0123456789+/"
    good: list[tuple[str, Callable[[], str], str]] = [
        ("email", lambda: f"{word()}{draw.choice(['(at)', ' [at] ', '{at}', ' (at) '])}{word()}{draw.choice(['.', '(dot)', ' [dot] '])}{draw.choice(['com', 'org', 'de', 'net'])}", "mail|contact|reach|to"),
        ("phone", lambda: draw.choice([f"({digits(3)}) {digits(3)}-{digits(4)}", f"{digits(3)}-{digits(3)}-{digits(4)}", f"0{digits(3)} {digits(3)} {digits(4)}", f"00{digits(2)} {digits(3)} {digits(3)} {digits(3)}", f"{digits(3)}.{digits(3)}.{digits(4)}"]), "phone|call|tel|mobile|at|"),
        ("phone", lambda: draw.choice([f"{draw.randint(2, 9)}{digits(9)}", f"{draw.randint(2, 9)}{digits(6)}", f"1{draw.randint(2, 9)}{digits(9)}", f"{digits(3)} {digits(7)}"]), "phone|call|tel|mobile|contact|reach|my number is"),
        ("phone", lambda: draw.choice([f"0{area()}{digits(draw.randint(7, 8))}", f"00{area()}{digits(draw.randint(8, 10))}", f"0{area()} {digits(draw.randint(6, 8))}", f"0{area()}/{digits(draw.randint(6, 8))}", f"0{area()}-{digits(draw.randint(6, 8))}", f"(0{area()}) {digits(draw.randint(6, 8))}", f"00{area()} {digits(3)} {digits(7)}"]), "phone|call|tel|mobile|contact|at|"),
        ("iban", lambda: draw.choice(["DE", "FR", "ES", "GB", "NL"]) + digits(2) + "".join(" " + digits(4) for _ in range(draw.randint(3, 5))), "iban|account|bank|"),
        ("secret", lambda: "AKIA" + letters(16, capital + "234567"), "key|token|of|"),
        ("secret", lambda: letters(draw.choice([18, 32, 40]), "0123456789abcdef"), 'password=|token = "|secret: |api key '),
        ("secret", lambda: letters(draw.randint(20, 48), capital + capital.lower() + "0123456789"), 'password=|token = "|secret: |key |'),
        ("secret", lambda: letters(draw.randint(100, 1500), draw.choice(["0123456789abcdef", base64])) + draw.choice(["", "="]), 'password=|token = "|secret: |key |session=|cookie: |bearer '),
    ]
    bad: list[tuple[str, Callable[[], str], str]] = [
        ("email", lambda: f"{word()} at {word()}.{word().capitalize()}", "look|was|is|he"),
        ("phone", lambda: draw.choice([f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(2)}.{digits(2)}.20{digits(2)}", f"{digits(2)}/{digits(2)}/20{digits(2)}", f"{digits(1)}.{digits(2)}", f"{digits(2)}.{digits(3)}", f"{digits(4)}-{digits(4)}", f"{digits(2)} {digits(3)}", f"978-{digits(1)}-{digits(4)}-{digits(4)}", f"{digits(3)} {digits(3)} {digits(3)}", f"{digits(2)}.{digits(2)}.{digits(2)}"]), "on|version|page|isbn|total|order|of|"),
        ("phone", lambda: draw.choice([f"{draw.randint(1, 9)}{digits(draw.randint(5, 14))}", f"000{digits(draw.randint(4, 9))}", f"20{digits(2)} {digits(draw.randint(6, 10))}", f"{draw.randint(1, 9)} {digits(draw.randint(6, 9))}"]), "on|version|page|isbn|total|order|invoice|of|"),
        ("iban", lambda: letters(2, capital) + digits(2) + draw.choice(["", " "]) + letters(4, capital + "0123456789") + letters(4, capital), "order|lot|build|the"),
        ("secret", lambda: "_".join([word() + word(), word(), digits(draw.randint(1, 3)), word()]), "function|file|the|"),
        ("secret", lambda: "-".join([word(), word(), word(), digits(4)]), "page|see|the|"),
        ("secret", lambda: digits(draw.randint(16, 22)), "total|order|of|"),
        ("secret", lambda: letters(40, "0123456789abcdef"), "commit|build|version"),
        ("secret", lambda: letters(draw.randint(100, 1500), base64) + draw.choice(["", "=", "=="]), 'data:image/png;base64,|src="data:font/woff2;base64,|base64 |image '),
    ]
    rows, labels = [], []
    for i in range(n):
        kind, make, cues = draw.choice(bad if i % 2 else good)
        cue, own = draw.choice(cues.split("|")), make()
        before = f"{word()} {word()} {cue}" + ("" if cue[-1:] in ("=", '"', ",", " ") or not cue else " ")
        rows.append(features(kind, f"{before}{own} {word()}", len(before), len(before) + len(own)))
        labels.append(1 - i % 2)
    return np.array(rows, float), np.array(labels, float)


@lru_cache(maxsize=2)
def fit_judge(rows: int = 6000, precision: float = 0.99, seed: int = 5) -> tuple[BoostedTrees, float]:
    """The trees, and the lowest threshold at which ``precision`` of held-out examples above it are real."""
    model = BoostedTrees(*_examples(rows, seed))
    data, labels = _examples(rows // 2, seed + 1)
    scores = model.predict(data)
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(labels[order]) / np.arange(1, len(order) + 1)
    return model, max(0.5, float(scores[order][np.flatnonzero(right >= precision)[-1]]))


def candidate_spans(text: str) -> list[Span]:
    """Every proposed span; they may overlap one another."""
    if _DIGIT.search(text) is None:
        patterns = CANDIDATES[:1] if _AT.search(text) else ()
    else:
        patterns = CANDIDATES if _AT.search(text) else CANDIDATES[1:]
    return [(kind, m.start(), m.end()) for kind, pattern in patterns for m in pattern.finditer(text)]


def find_spans(text: str | None, model: BoostedTrees, threshold: float) -> tuple[list[Span], list[Span]]:
    """Spans by the exact rules, and those that the model adds; none of the latter overlaps another span."""
    exact = exact_spans(text := text or "")
    starts = sorted(start for _, start, _ in exact)
    reach = list(accumulate((end for _, _, end in sorted(exact, key=lambda s: s[1])), max))  # how far the spans up to each start go
    free = lambda start, end: not (before := bisect_left(starts, end)) or reach[before - 1] <= start
    candidates = [c for c in candidate_spans(text) if free(c[1], c[2])]
    if not candidates:
        return exact, []
    scores = model.predict(np.array([features(kind, text, start, end) for kind, start, end in candidates], float))
    added, borders = [], []  # starts and ends of the spans so far, in order: another one fits only between two of them
    for score, one in sorted(zip(scores, candidates), key=lambda x: (-x[0], x[1][1] - x[1][2], x[1])):
        place = bisect_right(borders, one[1])
        if score >= threshold and place % 2 == 0 and (place == len(borders) or one[2] <= borders[place]):
            added.append(one)
            borders[place:place] = one[1:]
    return exact, added


def redact_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one, named by the first."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_rows(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with all its columns, personal data in ``text`` replaced by its kind; ids may be null or repeated."""
    model, threshold = fit_judge()
    at = docs.columns.index("text")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [text and redact_text(text, sum(find_spans(text, model, threshold), [])) for text in batch["text"].to_pylist()]
            yield pa.record_batch([*batch.columns[:at], pa.array(clean, batch["text"].type), *batch.columns[at + 1 :]], batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)


_SPANS = "array<struct<kind: string, start: bigint, end: bigint, exact: boolean>>"


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, exact) of every whole text; with ``redact`` also ``redacted``, the text without them.

    Places count code points, ``end`` exclusive. Spans stand by kind (email, ip, card, phone,
    then others by name), then start. A null text has no spans and stays null. Repeated rows stay.
    """
    model, threshold = fit_judge()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())]))
    rank = {name: f"{i}" for i, name in enumerate(KINDS)}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, clean = [], []
            for text in batch["text"]:
                exact, added = find_spans(text := text.as_py(), model, threshold)
                spans = [(*s, True) for s in exact] + [(*s, False) for s in added]
                rows.append([dict(zip(("kind", "start", "end", "exact"), s)) for s in sorted(spans, key=lambda s: (rank.get(s[0], s[0]), s[1]))])
                if redact:
                    clean.append(text and redact_text(text, exact + added))
            columns = [batch["doc_id"], pa.array(rows, kind)] + [pa.array(clean, pa.string())] * redact
            yield pa.record_batch(columns, ["doc_id", "spans", "redacted"][: len(columns)])

    return texts_of(docs).mapInArrow(find, f"doc_id bigint, spans {_SPANS}" + ", redacted string" * redact)

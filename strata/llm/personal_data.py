"""Find personal data by patterns and by a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers that
are written cleanly. The random field finds more of the same kinds: it scores whole
candidate spans near digits and @ signs by features of the span, and a dynamic program
over spans of bounded length chooses borders and kinds together. It learns from what
the patterns find, also in copies with stray marks between the parts.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import stored, text_or_empty

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int]
Weights = dict[tuple[str, str], float]

# Digits are matched possessively and from the start of their run: the same finds, in linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A word with a digit or an @.
_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[ \t-\r]+|[^A-Za-z0-9 \t-\r]")
LONGEST = 16


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield start, done
        at = text.find("@", done)


def pattern_spans(text: str) -> dict[str, list[Span]]:
    """What the patterns find, by kind; finds of one kind don't overlap."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return {
        "email": list(_emails(text)),
        "ip": [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))],
        "card": [m.span() for m in _CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))],
        "phone": [m.span() for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15],
    }


def regions(text: str) -> Iterator[Span]:
    """Runs of words with a digit or an @; up to three marks may stand between two words."""
    start = end = None
    for m in _WORD.finditer(text):
        if end is not None and m.start() - end <= 5 and not re.search(r"\w", text[end : m.start()]):
            end = m.end()
            continue
        if end is not None:
            yield start, end
        start, end = m.span()
    if end is not None:
        yield start, end


def span_features(tokens: list[str], start: int, stop: int) -> list[str]:
    """What a span of tokens looks like as a whole."""
    span = tokens[start:stop]
    text = "".join(span)
    numbers = [len(t) for t in span if t[0] in "0123456789"]
    marks = "".join(sorted({t for t in span if not t.isalnum() and not t.isspace()} & set("@.+()-")))
    shape = "-".join(str(min(n, 6)) for n in numbers[:6])
    return [
        "span",
        f"digits {min(sum(numbers), 20)}",
        f"numbers {shape}",
        f"marks {marks}",
        f"letters {any(t.isalpha() for t in span)} {marks}",
        f"first {'9' if numbers and span[0][0].isdigit() else 'a' if span[0].isalpha() else span[0]} {marks}",
        f"last {'9' if span[-1].isdigit() else 'a' if span[-1].isalpha() else span[-1]}",
        f"luhn {16 <= sum(numbers) <= 19 and passes_luhn(''.join(t for t in span if t.isdigit()))}" if text.isascii() else "other script",
        f"cuts {start > 0 and tokens[start - 1].isalnum()} {stop < len(tokens) and tokens[stop].isalnum()}",
        f"inside mark before {start > 0 and tokens[start - 1] in '+(.-@'}",
    ]


def _segments(tokens: list[str]) -> Iterator[tuple[int, int, list[str]]]:
    """Candidate spans: at most LONGEST tokens, with a digit, and no mark or space at an
    end but an opening plus or bracket."""
    for start, token in enumerate(tokens):
        if not (token[0].isascii() and token.isalnum() or token in "+("):
            continue
        numeric = False
        for stop in range(start + 1, min(start + LONGEST, len(tokens)) + 1):
            last = tokens[stop - 1]
            numeric = numeric or last[0] in "0123456789@"
            if numeric and last[0].isascii() and last.isalnum():
                yield start, stop, span_features(tokens, start, stop)


def _scores(segments: list[tuple[int, int, list[str]]], weights: Weights) -> np.ndarray:
    return np.array([[sum(weights.get((kind, f), 0.0) for f in features) for kind in KINDS] for _, _, features in segments]).reshape(-1, len(KINDS))


def best_spans(tokens: list[str], weights: Weights, margin: float) -> list[tuple[str, int, int]]:
    """The kinds and borders, in tokens, of the best choice of spans. Each span must score
    above ``margin``, where leaving its tokens unmarked scores 0."""
    segments = list(_segments(tokens))
    ending = defaultdict(list)
    for (start, stop, _), row in zip(segments, _scores(segments, weights)):
        ending[stop].append((start, int(row.argmax()), float(row.max())))
    best, back = [0.0], [None]
    for stop in range(1, len(tokens) + 1):
        score, choice = best[-1], None
        for start, kind, own in ending[stop]:
            if own > margin and best[start] + own > score:
                score, choice = best[start] + own, (KINDS[kind], start, stop)
        best.append(score)
        back.append(choice)
    found, at = [], len(tokens)
    while at:
        if back[at]:
            found.append(back[at])
        at = back[at][1] if back[at] else at - 1
    return found[::-1]


def fit(examples: list[tuple[str, list[tuple[str, int, int]]]], passes: int = 6, rate: float = 0.3, decay: float = 1e-3) -> Weights:
    """Fit by stochastic gradient steps on the likelihood of each example's spans; the sums
    over all choices of spans run forwards and backwards over its tokens."""
    weights: Weights = defaultdict(float)
    prepared = []
    for text, spans in examples:
        tokens = _TOKEN.findall(text)
        at = {p: i for i, p in enumerate(np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).tolist())}
        prepared.append((tokens, list(_segments(tokens)), {(at.get(a), at.get(b), kind) for kind, a, b in spans}))
    for _ in range(passes):
        for tokens, segments, wanted in prepared:
            if not segments:
                continue
            scores, n = np.clip(_scores(segments, weights), -50, 50), len(tokens)
            starting, ending = defaultdict(list), defaultdict(list)
            for i, (start, stop, _) in enumerate(segments):
                starting[start].append(i)
                ending[stop].append(i)
            total = np.logaddexp.reduce(scores, axis=1)
            forward, backward = np.zeros(n + 1), np.zeros(n + 1)
            for p in range(1, n + 1):
                forward[p] = np.logaddexp.reduce([forward[p - 1], *(forward[segments[i][0]] + total[i] for i in ending[p])])
            for p in range(n - 1, -1, -1):
                backward[p] = np.logaddexp.reduce([backward[p + 1], *(backward[segments[i][1]] + total[i] for i in starting[p])])
            for (start, stop, features), row in zip(segments, scores):
                chance = np.exp(forward[start] + row + backward[stop] - forward[n])
                for k, kind in enumerate(KINDS):
                    gap = ((start, stop, kind) in wanted) - chance[k]
                    if abs(gap) > 1e-3:
                        for f in features:
                            weights[kind, f] += rate * (gap - decay * weights[kind, f])
    return dict(weights)


def _disturbed(text: str, spans: list[tuple[str, int, int]], mark: str) -> tuple[str, list[tuple[str, int, int]]]:
    """The text with a mark after each of its words, and where its spans are then."""
    ends = [m.end() for m in re.finditer(r"[^ ]+", text)]
    moved = lambda p: p + len(mark) * sum(e < p for e in ends)
    for end in reversed(ends):
        text = text[:end] + mark + text[end:]
    return text, [(kind, moved(a), moved(b)) for kind, a, b in spans]


def learn(docs: DataFrame, most: int = 400) -> Weights:
    """Learn from at most ``most`` regions of ``docs`` in which the patterns find each kind,
    and as many in which they find none, the same ones on each run. So a kind has examples
    however rare it is among all regions."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {text[a:b] for text in batch["text"].to_pylist() for a, b in regions(text) if b - a <= 100}
            rows = [(region, kind) for region in found for kind in [k for k, own in pattern_spans(region).items() if own] or ["none"]]
            yield pa.RecordBatch.from_pydict({"region": pa.array([r for r, _ in rows], pa.string()), "kind": pa.array([k for _, k in rows], pa.string())})

    known = stored(docs.select("text").mapInArrow(sample, "region string, kind string").distinct().withColumn("place", F.xxhash64("region")))
    chosen = {(r.place, r.region) for kind in [*KINDS, "none"] for r in known.where(F.col("kind") == kind).orderBy("place", "region").limit(most).collect()}
    examples = []
    for i, (_, text) in enumerate(sorted(chosen)):
        spans = [(kind, a, b) for kind, own in pattern_spans(text).items() for a, b in own]
        examples += [(text, spans), _disturbed(text, spans, ("***", " |", "!!", "$$$")[i % 4])]
    return fit(examples)


def find_personal_data(docs: DataFrame, margin: float = 3.0, most: int = 400) -> DataFrame:
    """Find personal data in every text.

    ``docs`` has ``doc_id`` and ``text`` (null: empty); other columns are ignored. Returns
    per row: doc_id, pattern_spans and spans, each an array of (kind, start, end) in
    characters, by kind and start. ``spans`` has the patterns' finds and those of the random
    field that overlap none of them and score at least ``margin``. The field learns from at most
    ``most`` regions for each kind, and as many without personal data."""
    mentions = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    weights = learn(mentions.where("text rlike '[0-9@]'"), most)
    kind = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sure, every = [], []
            for text in batch["text"].to_pylist():
                found = [(k, a, b) for k, own in pattern_spans(text).items() for a, b in own] if re.search("[0-9@]", text) else []
                sure.append([dict(zip(("kind", "start", "end"), s)) for s in found])
                more = [*found, *_added(text, found, weights, margin)] if re.search("[0-9@]", text) else []
                every.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(more, key=lambda s: (KINDS.index(s[0]), s[1]))])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sure, pa.list_(kind)), pa.array(every, pa.list_(kind))], ["doc_id", "pattern_spans", "spans"])

    spans = "array<struct<kind: string, start: long, end: long>>"
    return mentions.mapInArrow(find, f"doc_id long, pattern_spans {spans}, spans {spans}")


def _added(text: str, found: list[tuple[str, int, int]], weights: Weights, margin: float) -> Iterator[tuple[str, int, int]]:
    taken = sorted((a, b) for _, a, b in found)
    at = 0
    for start, end in regions(text):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        inside = []
        for a, b in taken[at:]:
            if a >= end:
                break
            inside.append((max(a, start), min(b, end)))
        # What the patterns found splits the region.
        for a, b in zip([start, *(b for _, b in inside)], [*(a for a, _ in inside), end]):
            if a < b and re.search("[0-9@]", text[a:b]):
                tokens = _TOKEN.findall(text[a:b])
                places = np.concatenate([[a], a + np.cumsum([len(t) for t in tokens])]).tolist()
                for kind, first, last in best_spans(tokens, weights, margin):
                    yield kind, places[first], places[last]


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in the ``documents`` table: counts per kind and a digest of what the
    patterns find, and all spans as text (kind:start:end, comma-joined)."""
    found = find_personal_data(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))

"""Find credentials in texts, by fixed rules and by formats learned from what these find.

Three rules name the certain cases: an assignment to a telling name, an access
key with its prefix, and a long run of hex digits. The values found are labelled
examples of how credentials look here. For each kind a prefix tree of them is
merged into a probabilistic automaton: two states become one if what follows them
doesn't differ beyond chance. Any other unbroken run of characters is a
candidate, and is reported if an automaton finds it as likely as its examples.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.words import slices
from ledgerlake.plans.workspace import new_run_dir

NAMES = ("password", "passwd", "secret", "token", "api")  # what every telling name starts with
ASSIGNMENT = re.compile(
    r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")

#: A candidate is a run of these characters of at least this length.
_RUN_BYTES = np.isin(np.arange(256), np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-", np.uint8))
SHORTEST = 16

#: Distinct examples of a kind that an automaton is inferred from, and the same again to set
#: its limits; a kind with fewer than LEAST_EXAMPLES of either has none.
EXAMPLES = 1_000
LEAST_EXAMPLES = 25
#: Longer values than this are no examples: keys are short, what is longer is data.
LONGEST_EXAMPLE = 256
#: Share of the examples kept for the limits that may lie outside them, on either side.
OUTSIDE = 0.01
#: Chance of an error in telling two states apart.
_DOUBT = 0.01

SPANS = "array<struct<kind:string, start:long, end:long>>"


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of what the fixed rules find, leftmost first and without overlaps within a kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    return found


def long_runs(texts: pa.Array) -> list[list[tuple[int, int]]]:
    """Start and end, in bytes, of the candidates of each text."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    outside = np.flatnonzero(~_RUN_BYTES[data])
    edges = np.concatenate([[-1], outside, [len(data)]])
    found: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    offsets = offsets - offsets[0]
    for i in np.flatnonzero(np.diff(edges) > SHORTEST):
        low, high = edges[i] + 1, edges[i + 1]
        first = int(np.searchsorted(offsets, low, "right")) - 1
        while low < high:  # a run never spans two texts
            end = min(high, int(offsets[first + 1]))
            if end - low >= SHORTEST:
                found[first].append((int(low - offsets[first]), int(end - offsets[first])))
            low, first = max(end, low), first + 1
    return found


def symbols(value: str) -> str:
    """A value with each character as its class: digits, hex letters and other letters of
    either case; marks stand for themselves."""
    return value.translate(_CLASSES)


_CLASSES = {ord(c): s for chars, s in (("0123456789", "0"), ("abcdef", "a"), ("ghijklmnopqrstuvwxyz", "z"), ("ABCDEF", "A"), ("GHIJKLMNOPQRSTUVWXYZ", "Z")) for c in chars}


class State:
    """How often values came here, ended here, and went on with each symbol."""

    __slots__ = ("seen", "ended", "counts", "to")

    def __init__(self) -> None:
        self.seen, self.ended, self.counts, self.to = 0, 0, Counter(), {}


class Format(NamedTuple):
    """An automaton as log-chances: of each symbol with the state after it, and of the end."""

    steps: list[dict[str, tuple[float, int]]]
    ends: list[float]
    low: float = -np.inf
    high: float = np.inf

    def score(self, value: str) -> float:
        """Mean log-chance per symbol, the end included."""
        state, total = 0, 0.0
        shape = symbols(value)
        for symbol in shape:
            if symbol not in self.steps[state]:
                return -np.inf
            chance, state = self.steps[state][symbol]
            total += chance
        return (total + self.ends[state]) / (len(shape) + 1)

    def fits(self, value: str) -> bool:
        return self.low <= self.score(value) <= self.high


def _apart(part: int, of: int, other: int, of_other: int) -> bool:
    """Whether two shares differ beyond chance (Hoeffding's bound)."""
    return abs(part / of - other / of_other) > np.sqrt(0.5 * np.log(2 / _DOUBT)) * (of**-0.5 + of_other**-0.5)


def _alike(a: State, b: State) -> bool:
    """Whether what follows two states may be one distribution."""
    pairs = deque([(a, b)])
    while pairs:
        a, b = pairs.popleft()
        if _apart(a.ended, a.seen, b.ended, b.seen):
            return False
        for symbol in a.counts.keys() | b.counts.keys():
            if _apart(a.counts[symbol], a.seen, b.counts[symbol], b.seen):
                return False
            if symbol in a.to and symbol in b.to:
                pairs.append((a.to[symbol], b.to[symbol]))
    return True


def _fold(into: State, tree: State) -> None:
    """Add a subtree's counts to a state and those after it."""
    pairs = [(into, tree)]
    while pairs:
        a, b = pairs.pop()
        a.seen, a.ended = a.seen + b.seen, a.ended + b.ended
        a.counts.update(b.counts)
        for symbol, after in b.to.items():
            if symbol in a.to:
                pairs.append((a.to[symbol], after))
            else:
                a.to[symbol] = after


def infer_format(values: Iterable[str]) -> Format:
    """Merge the values' prefix tree into an automaton, nearest states first."""
    root = State()
    for value in values:
        state = root
        state.seen += 1
        for symbol in symbols(value):
            state.counts[symbol] += 1
            state = state.to.setdefault(symbol, State())
            state.seen += 1
        state.ended += 1
    settled, waiting = [root], deque((root, s) for s in sorted(root.to))
    while waiting:
        above, symbol = waiting.popleft()
        state = above.to[symbol]
        if any(state is s for s in settled):
            continue
        same = next((s for s in settled if _alike(s, state)), None)
        if same is None:
            settled.append(state)
            waiting.extend((state, s) for s in sorted(state.to))
        else:
            above.to[symbol] = same
            _fold(same, state)
            waiting.extend((s, x) for s in settled for x in sorted(s.to) if not any(s.to[x] is t for t in settled))
    number = {id(s): i for i, s in enumerate(settled)}
    steps = [{x: (float(np.log(s.counts[x] / (s.seen + 1))), number[id(s.to[x])]) for x in s.to} for s in settled]
    return Format(steps, [float(np.log((s.ended + 0.5) / (s.seen + 1))) for s in settled])  # an unseen end is unlikely, not impossible


def learn_formats(values: Iterable[tuple[str, str]]) -> list[Format]:
    """An automaton per kind from (kind, value), with the limits its examples keep.

    Every other value is left out of the automaton and tells how likely unseen
    credentials are; both tails of that are cut, since a common word can be
    likelier than any key.
    """
    by_kind: dict[str, list[str]] = {}
    for kind, value in sorted(set(values)):
        by_kind.setdefault(kind, []).append(value)
    formats = []
    for kind in sorted(by_kind):
        fitted, others = by_kind[kind][::2], by_kind[kind][1::2]
        if len(others) >= LEAST_EXAMPLES:
            found = infer_format(fitted)
            scores = [s for s in map(found.score, others) if s > -np.inf]
            if len(scores) >= LEAST_EXAMPLES:
                formats.append(found._replace(low=float(np.quantile(scores, OUTSIDE)), high=float(np.quantile(scores, 1 - OUTSIDE))))
    return formats


_FOUND = "doc_id long, rules array<struct<kind:string, start:long, end:long, value:string>>, runs array<struct<start:long, end:long, value:string>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]
    rules_type, runs_type = pa.list_(pa.struct([("kind", pa.string()), *span])), pa.list_(pa.struct(span))
    for batch in slices(batches):
        rules, runs = [], []
        for text, places in zip(batch.column("text").to_pylist(), long_runs(batch.column("text"))):
            found = rule_spans(text or "")
            rules.append([dict(zip(("kind", "start", "end", "value"), f)) for f in found])
            others, data, at, chars = [], (text or "").encode() if places else b"", 0, 0
            for low, high in places:
                chars += len(data[at:low].decode())
                at, end = low, chars + high - low
                if not any(chars < f[2] and f[1] < end for f in found):
                    others.append({"start": chars, "end": end, "value": data[low:high].decode()})
            runs.append(others)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(rules, rules_type), pa.array(runs, runs_type)], ["doc_id", "rules", "runs"]
        )


def find_credentials(docs: DataFrame) -> DataFrame:
    """Every document with the ``spans`` of its credentials: doc_id, spans (kind, start, end).

    Places count characters, the end excluded. Spans are in order of their start,
    then of KINDS; those of kind ``learned`` come from the automata and touch no
    other. A null or empty text has none. Rows with the same doc_id stay apart, a
    null doc_id stays null, and other columns are ignored. The automata are
    inferred from up to 2 * EXAMPLES distinct values of each kind, picked by hash
    from the whole corpus; where it holds too few, the rules alone decide.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "credentials")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_scan, _FOUND).write.parquet(folder)
    found = spark.read.parquet(folder)
    values = found.select(F.explode("rules").alias("r")).select("r.kind", "r.value").filter(F.length("value") <= LONGEST_EXAMPLE).distinct()
    examples = [
        tuple(r)
        for kind in KINDS[:3]
        for r in values.filter(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(2 * EXAMPLES).collect()
    ]
    formats = learn_formats(examples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for rules, runs in zip(batch.column("rules").to_pylist(), batch.column("runs").to_pylist()):
                rules += [{"kind": "learned", **r} for r in runs if any(f.fits(r["value"]) for f in formats)]
                spans.append(sorted(((r["start"], KINDS.index(r["kind"]), r["end"]) for r in rules)))
            rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in s] for s in spans]
            kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kinds)], ["doc_id", "spans"])

    return found.mapInArrow(judge, f"doc_id long, spans {SPANS}")


def document_credentials(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials of every document: counts by rule, a digest of the rules' spans, and all spans as text."""
    found = find_credentials(spark.read.parquet(f"{tables}/documents.parquet"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )

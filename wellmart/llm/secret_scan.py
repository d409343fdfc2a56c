"""Finding secrets by fixed rules and by learnt formats.

The rules find assignments, access keys and long hexadecimal strings. What they
find labels credentials, and from a bounded sample of those a probabilistic
automaton per kind is inferred: the prefix tree of their character classes, with
states merged whose continuations are statistically compatible. Every other long
string of every text is then scored by how much likelier the credentials' format
makes it than the format of ordinary long strings, and than no format at all.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellmart.session import materialize

# Kinds in their order of report; the last are strings found by their format alone.
KINDS = ("assign", "access", "hex", "format")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
WORDS = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_LENGTH = 16
LONG = re.compile(rf"[A-Za-z0-9+/_.=-]{{{LEAST_LENGTH},}}")

# Distinct strings per kind from which its automaton is learnt.
SAMPLE = 400

# Confidence of the test that keeps two states apart.
ALPHA = 0.05

# Natural log of how much likelier, per string, a credential's format must make it. Set between
# the scores of ordinary strings and of credentials that the automata had not learnt from.
EVIDENCE = 10.0

FOUND = ("doc_id {id}, starts array<int>, ends array<int>, kinds array<int>, labelled array<string>, "
         "other_starts array<int>, others array<string>")
SPANS = "doc_id {id}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_format long"


def rule_spans(text: str, long_ones: list[re.Match]) -> list[tuple[int, int, int, str]]:
    """(start, end, kind, credential) of each rule's leftmost non-overlapping matches."""
    spans = []
    folded = text.lower()
    if any(word in folded for word in WORDS):
        spans = [(m.start(), m.end(), 0, m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for run in long_ones:
        # Both patterns use characters of the long strings only, so their matches lie inside.
        for kind, pattern in ((1, ACCESS), (2, HEX)):
            spans += [(run.start() + m.start(), run.start() + m.end(), kind, m[0]) for m in pattern.finditer(run[0])]
    return sorted(spans)


def parts_outside(run: re.Match, spans: list[tuple[int, int, int, str]]) -> list[tuple[int, str]]:
    """Start and text of each long part that the spans, sorted by start, leave of a long string.

    Equals signs that join a part to the span before it are no part of it.
    """
    parts, at = [], run.start()
    for start, end in [*((s[0], s[1]) for s in spans if s[0] < run.end() and run.start() < s[1]), (run.end(), run.end())]:
        part = run.string[at:max(at, start)]
        if at > run.start():
            part = part.lstrip("=")
        if len(part) >= LEAST_LENGTH:
            parts.append((start - len(part), part))
        at = max(at, end)
    return parts


def find_candidates(docs: DataFrame) -> DataFrame:
    """Per document the rules' spans, and all long strings outside them with their starts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for text in part.column(1).to_pylist():
                    long_ones = list(LONG.finditer(text or ""))
                    spans = rule_spans(text or "", long_ones)
                    others = [part for m in long_ones for part in parts_outside(m, spans)] if spans else [(m.start(), m[0]) for m in long_ones]
                    rows.append(([s[0] for s in spans], [s[1] for s in spans], [s[2] for s in spans], [s[3] for s in spans],
                                 [start for start, _ in others], [string for _, string in others]))
                kinds = [pa.list_(pa.int32())] * 3 + [pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.string())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(list(column), kind) for column, kind in zip(zip(*rows), kinds))],
                    names=["doc_id", "starts", "ends", "kinds", "labelled", "other_starts", "others"])

    return docs.mapInArrow(find, FOUND.format(id=dict(docs.dtypes)["doc_id"]))


# Character classes, each with the number of its characters; punctuation stands for itself.
CLASSES = str.maketrans({**dict.fromkeys("0123456789", "9"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "z"),
                         **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "Z")})
CLASS_SIZES = {"9": 10, "a": 6, "z": 20, "Z": 26}
SYMBOLS = 11


class Automaton:
    """A probabilistic automaton over character classes, inferred from strings.

    Where only one string goes on, its rest is kept as it is, in ``rest``, and
    takes no states of its own, so strings may have any length.
    """

    def __init__(self, strings: list[str], alpha: float = ALPHA):
        self.next: list[dict[str, int]] = []
        self.taken: list[Counter] = []
        self.ended: list[int] = []
        self.rest: dict[int, tuple[str, int]] = {}
        self._add_state()
        for string in strings:
            self._follow(0, string.translate(CLASSES), 0)
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _add_state(self) -> int:
        self.next.append({})
        self.taken.append(Counter())
        self.ended.append(0)
        return len(self.next) - 1

    def _step(self, state: int, string: str, at: int) -> int | None:
        """Count what a string does at a state; the next state, or None where the string ends or goes on alone."""
        if at == len(string):
            self.ended[state] += 1
            return None
        symbol = string[at]
        self.taken[state][symbol] += 1
        if symbol not in self.next[state]:
            self.next[state][symbol] = self._add_state()
            self.rest[self.next[state][symbol]] = string, at + 1
            return None
        return self.next[state][symbol]

    def _follow(self, state: int | None, string: str, at: int) -> None:
        while state is not None:
            if state in self.rest:
                self._step(state, *self.rest.pop(state))
            state, at = self._step(state, string, at), at + 1

    def total(self, state: int) -> int:
        return 1 if state in self.rest else self.ended[state] + self.taken[state].total()

    def _differ(self, k1: int, n1: int, k2: int, n2: int) -> bool:
        return abs(k1 / n1 - k2 / n2) > self.bound * (n1 ** -0.5 + n2 ** -0.5)

    def _compatible(self, one: int, two: int) -> bool:
        """Hoeffding's test on the ends and continuations of both states and of all that follow.

        A single string tells no states apart.
        """
        open_pairs = [(one, two)]
        while open_pairs:
            a, b = open_pairs.pop()
            n, m = self.total(a), self.total(b)
            if n < 2 or m < 2:
                continue
            if self._differ(self.ended[a], n, self.ended[b], m):
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if self._differ(self.taken[a][symbol], n, self.taken[b][symbol], m):
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    open_pairs.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, kept: int, gone: int) -> None:
        """Add the tree below ``gone`` to ``kept``."""
        open_pairs = [(kept, gone)]
        while open_pairs:
            a, b = open_pairs.pop()
            if b in self.rest:
                self._follow(a, *self.rest.pop(b))
                continue
            if a in self.rest:
                self._step(a, *self.rest.pop(a))
            self.ended[a] += self.ended[b]
            self.taken[a].update(self.taken[b])
            for symbol, child in self.next[b].items():
                if symbol in self.next[a]:
                    open_pairs.append((self.next[a][symbol], child))
                else:
                    self.next[a][symbol] = child

    def _merge_states(self) -> None:
        """Fold each state at the edge into the first settled state it is compatible with."""
        settled = [0]
        while edge := [(s, symbol, t) for s in settled for symbol, t in sorted(self.next[s].items()) if t not in settled]:
            state, symbol, target = max(edge, key=lambda e: self.total(e[2]))
            for other in settled:
                if self._compatible(other, target):
                    self.next[state][symbol] = other
                    self._fold(other, target)
                    break
            else:
                settled.append(target)

    def log_likelihood(self, string: str) -> float:
        """Natural log of the probability of the string; unseen continuations keep a little."""
        state, score = 0, 0.0
        for symbol in string.translate(CLASSES):
            n = self.total(state) if state is not None else 0
            seen = self.taken[state][symbol] if n else 0
            score += math.log((seen + 0.1) / (n + 0.1 * SYMBOLS)) - math.log(CLASS_SIZES.get(symbol, 1))
            state = self.next[state].get(symbol) if n else None
        n = self.total(state) if state is not None else 0
        return score + math.log(((self.ended[state] if n else 0) + 0.1) / (n + 0.1 * SYMBOLS))


def sample_strings(strings: DataFrame, size: int = SAMPLE) -> list[str]:
    """At most ``size`` distinct strings, those of the smallest hashes."""
    return [r[0] for r in strings.distinct().orderBy(F.xxhash64("string"), "string").limit(size).collect()]


def learn_formats(found: DataFrame) -> tuple[list[Automaton], Automaton]:
    """An automaton per rule's kind that occurs, and one of ordinary long strings.

    Without any string to learn from, the latter finds all character classes alike.
    """
    labelled = found.select(F.explode(F.arrays_zip("kinds", "labelled")).alias("x")).select("x.kinds", F.col("x.labelled").alias("string"))
    samples = [sample_strings(labelled.where(F.col("kinds") == kind).select("string")) for kind in range(3)]
    ordinary = sample_strings(found.select(F.explode("others").alias("string")), 3 * SAMPLE)
    return [Automaton(s) for s in samples if s], Automaton(ordinary)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", evidence: float = EVIDENCE) -> DataFrame:
    """Find secrets in every whole text; one row per document.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 of the rules' spans,
    spans (kind:start:end of all, by start) and n_format, the number of spans found
    by format alone, which looks at strings of ``LEAST_LENGTH`` characters or more:
    shorter ones hold too little evidence. Positions are code points. A null text counts as empty and has
    no spans; rows that repeat an id are scanned each on its own; other columns are
    ignored; an empty input gives an empty result.
    """
    found = materialize(find_candidates(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))), "secret-candidates")
    formats, ordinary = learn_formats(found)
    untrained = Automaton([])

    def is_secret(string: str) -> bool:
        # What is new to the ordinary strings is no credential for that alone.
        plain = max(ordinary.log_likelihood(string), untrained.log_likelihood(string))
        return any(f.log_likelihood(string) - plain > evidence for f in formats)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                base = sorted(zip(row["starts"], row["kinds"], row["ends"]))
                extra = [(start, 3, start + len(s)) for start, s in zip(row["other_starts"], row["others"]) if is_secret(s)]
                written, every = (",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans) for spans in (base, sorted(base + extra)))
                count = Counter(row["kinds"])
                rows.append((row["doc_id"], count[0], count[1], count[2], hashlib.sha256(written.encode()).hexdigest(), every, len(extra)))
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [batch.column(0).type, *[pa.int64()] * 3, pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"])

    return found.mapInArrow(report, SPANS.format(id=dict(docs.dtypes)[id_col]))

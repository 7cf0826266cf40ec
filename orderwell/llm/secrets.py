"""Secrets in texts: known patterns, and formats inferred from the credentials these find.

Credentials that the patterns label train one automaton for each kind. Its
states start as a tree of all their beginnings; states whose continuations
differ no more than chance would have it are merged, until a small
probabilistic automaton of the format is left. One more is trained on tokens
known to be ordinary: plain words of the texts and numbers, alone and joined. Every
token that no pattern covers, from the least length of a credential on, is then scored
by how much likelier a credential's format makes it than the ordinary one does. A fixed
ratio decides, so any share of these tokens can be credentials.

The automata see the kind of each character (digit, ``a`` to ``f``, other small
letter, capital, or the sign itself), so they learn formats, not values. They are
fitted on at most ``TRAIN_TOKENS`` distinct tokens of each kind, found in all texts;
scoring is a map over whole texts without a shuffle. NULL and empty texts hold
nothing. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict, deque
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.lineage import cut
from orderwell.llm.text import as_list, by_slices

# Patterns of labelled credentials, in the order in which spans of equal start are listed.
PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
ASSIGNED_LENGTH = 6
LEARNED = "format"
ORDINARY = "ordinary"
TOKEN = re.compile(rf"[A-Za-z0-9+/_.=-]{{{ASSIGNED_LENGTH},}}")
# Words in usual case and numbers, with nothing but a full stop next to them.
PLAIN = re.compile(r"(?<![A-Za-z0-9+/_.=-])(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)\.?(?![A-Za-z0-9+/_.=-])")
JOINTS = ("", "-", "_", "", ".", "/", "", "=")
# A text without a match of this has neither spans nor tokens to score.
WORTH_A_LOOK = TOKEN.pattern

TRAIN_TOKENS = 2000
TRAIN_LENGTH = 64
MERGE_RISK = 0.2
UNSEEN = math.log(1e-4)
# Least gain in log-likelihood for each character, and for a whole token: a few letters alone prove little.
LEAST_GAIN, LEAST_PROOF = 0.3, 6.0
# Tokens whose verdict a model remembers, as most words come again.
REMEMBERED = 200_000

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_KINDS = str.maketrans({chr(c): "0" if c < 58 else "A" if c < 91 else "a" if c < 103 else "g" for c in range(48, 123) if chr(c).isalnum()})


def known_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and credential of each pattern's matches, by start."""
    found = [
        (m.start(), m.end(), kind, m.group(m.re.groups))
        for kind, pattern in PATTERNS.items()
        for m in pattern.finditer(text)
        if kind != "assign" or len(m.group(2)) >= ASSIGNED_LENGTH
    ]
    return sorted(found, key=lambda span: span[0])


def other_tokens(text: str, spans: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str]]:
    """Tokens as long as a credential outside ``spans``, and the parts that these leave of longer ones."""
    out, at = [], 0
    for start, end in [*(span[:2] for span in spans), (len(text), len(text))]:
        if start > at:
            out += [(m.start(), m.end(), m.group()) for m in TOKEN.finditer(text, at, start)]
        at = max(at, end)
    return out


def ordinary_tokens(text: str) -> list[str]:
    """Plain words from a place in the text that its checksum picks: one alone, then two joined, and so on.

    The checksum itself, whole or in parts, stands for numbers, dates and addresses, which a corpus may hold too few of.
    """
    seed = zlib.crc32(text.encode("utf-8", "replace"))
    words = [m.group() for m in islice(PLAIN.finditer(text, seed % max(1, len(text) - 400)), 21)]
    parts = [str(seed)] if seed % 5 == 0 else [str((seed >> 7 * i) % 10 ** (1 + (seed >> i) % 4)) for i in range(2 + seed % 3)]
    out = ["-_./"[seed % 4].join(parts)]
    while words:
        run, words = words[: len(out)], words[len(out) :]
        out.append(JOINTS[(seed + len(out)) % len(JOINTS)].join([*(w.rstrip(".") for w in run[:-1]), run[-1]]))
    return out


@dataclass
class Automaton:
    """A probabilistic automaton: log-probabilities of arcs and of ending, by state; state 0 is the start."""

    arcs: list[dict[str, tuple[int, float]]]
    ends: list[float]

    def log_likelihood(self, token: str) -> float:
        """Log-probability of the token's format. After a character that no arc has, it goes on from the start."""
        state, total = 0, 0.0
        for letter in token.translate(_KINDS):
            state, gain = self.arcs[state].get(letter, (0, UNSEEN))
            total += gain
        return total + self.ends[state]


def infer(tokens: list[str], risk: float = MERGE_RISK) -> Automaton:
    """Merge compatible states of the tokens' prefix tree, nearest to the root first."""
    arcs: list[dict[str, int]] = [{}]
    passed, ended = [defaultdict(int)], [0]
    for token in tokens:
        state = 0
        for letter in token.translate(_KINDS)[:TRAIN_LENGTH]:
            passed[state][letter] += 1
            if letter not in arcs[state]:
                arcs[state][letter] = len(arcs)
                arcs.append({})
                passed.append(defaultdict(int))
                ended.append(0)
            state = arcs[state][letter]
        ended[state] += 1
    width = math.sqrt(0.5 * math.log(2 / risk))

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = ended[a] + sum(passed[a].values()), ended[b] + sum(passed[b].values())
            if not n or not m:
                continue
            bound = width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(ended[a] / n - ended[b] / m) > bound:
                return False
            for letter in passed[a].keys() | passed[b].keys():
                if abs(passed[a].get(letter, 0) / n - passed[b].get(letter, 0) / m) > bound:
                    return False
            pairs += [(arcs[a][x], arcs[b][x]) for x in arcs[a].keys() & arcs[b].keys()]
        return True

    def fold(kept: int, gone: int) -> None:
        """Add the tree below ``gone`` to the automaton at ``kept``."""
        pairs = [(kept, gone)]
        while pairs:
            a, b = pairs.pop()
            ended[a] += ended[b]
            for letter, count in passed[b].items():
                passed[a][letter] += count
                if letter in arcs[a]:
                    pairs.append((arcs[a][letter], arcs[b][letter]))
                else:
                    arcs[a][letter] = arcs[b][letter]

    settled, waiting = [0], deque((0, x) for x in sorted(arcs[0]))
    while waiting:
        parent, letter = waiting.popleft()
        state = arcs[parent][letter]
        if state in settled:
            continue
        same = next((s for s in settled if compatible(s, state)), None)
        if same is None:
            settled.append(state)
            waiting.extend((state, x) for x in sorted(arcs[state]))
        else:
            arcs[parent][letter] = same
            fold(same, state)
            waiting.extend((s, x) for s in settled for x in sorted(arcs[s]) if arcs[s][x] not in settled and (s, x) not in waiting)
    number = {state: i for i, state in enumerate(settled)}
    out = Automaton([], [])
    for state in settled:
        total = ended[state] + sum(passed[state].values()) + 1
        out.arcs.append({x: (number[to], math.log(passed[state][x] / total)) for x, to in arcs[state].items()})
        out.ends.append(math.log((ended[state] + 0.1) / total))
    return out


@dataclass
class SecretModel:
    """An automaton for each kind of token it was shown."""

    automata: dict[str, Automaton] = field(default_factory=dict)
    judged: dict[str, bool] = field(default_factory=dict, repr=False, compare=False)

    def gain(self, token: str) -> float:
        """Log-likelihood by the best credential format over the ordinary one, for each character."""
        ordinary = self.automata[ORDINARY].log_likelihood(token)
        return (max(a.log_likelihood(token) for k, a in self.automata.items() if k != ORDINARY) - ordinary) / len(token)

    def is_credential(self, token: str) -> bool:
        """Whether a credential's format explains the token clearly better than the ordinary one."""
        if token not in self.judged:
            if len(self.judged) >= REMEMBERED:
                self.judged.clear()
            self.judged[token] = self.gain(token) >= max(LEAST_GAIN, LEAST_PROOF / len(token))
        return self.judged[token]

    def spans(self, text: str) -> list[dict]:
        """All spans of a text, by start."""
        known = known_spans(text)
        found = [(start, end, kind) for start, end, kind, _ in known]
        if ORDINARY in self.automata and len(self.automata) > 1:
            found += [(start, end, LEARNED) for start, end, token in other_tokens(text, known) if self.is_credential(token)]
        return [{"kind": kind, "start": start, "end": end} for start, end, kind in sorted(found, key=lambda s: s[0])]


def _map_texts(function, texts: pa.Array) -> list:
    """``function`` of the texts that may hold something; an empty list for all others."""
    out: list[list] = [[] for _ in range(len(texts))]
    worth = np.flatnonzero(pc.match_substring_regex(texts.fill_null(""), WORTH_A_LOOK).to_numpy(zero_copy_only=False))
    for row, text in zip(worth.tolist(), as_list(texts.take(pa.array(worth))), strict=True):
        out[row] = function(text)
    return out


def labelled_tokens(docs: DataFrame, text: str = "text") -> DataFrame:
    """``kind`` and ``token`` of all credentials that the patterns label, and of ordinary tokens from each text."""

    def tokens(text: str) -> list[dict]:
        found = {(kind, token) for _, _, kind, token in known_spans(text)} | {(ORDINARY, token) for token in ordinary_tokens(text)}
        return [{"kind": kind, "token": token[:TRAIN_LENGTH]} for kind, token in found]

    @F.arrow_udf("array<struct<kind string, token string>>")
    def labelled(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("token", pa.string())]))
        return by_slices(lambda part: _map_texts(tokens, part), texts, kind)

    return docs.select(F.inline(labelled(text)))


def train(tokens: dict[str, list[str]]) -> SecretModel:
    """One automaton for each kind."""
    return SecretModel({kind: infer(found) for kind, found in tokens.items() if found})


def fit(docs: DataFrame, text: str = "text", per_kind: int = TRAIN_TOKENS) -> SecretModel:
    """Train on up to ``per_kind`` distinct tokens of each kind, picked by a hash."""
    found = cut(labelled_tokens(docs, text).distinct())
    first = [found.where(F.col("kind") == kind).orderBy(F.xxhash64("token"), "token").limit(per_kind) for kind in (*PATTERNS, ORDINARY)]
    tokens: dict[str, list[str]] = {}
    for row in reduce(DataFrame.unionAll, first).orderBy("kind", F.xxhash64("token"), "token").collect():
        tokens.setdefault(row.kind, []).append(row.token)
    return train(tokens)


def secrets(model: SecretModel, text: Column | str) -> Column:
    """An array of ``kind``, ``start`` and ``end`` for each whole text, by start."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<kind string, start int, end int>>")
    def spans(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: _map_texts(sent.value.spans, part), texts, pa.list_(SPAN))

    return spans(text)

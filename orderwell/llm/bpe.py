"""Byte-pair encoding with a published vocabulary, and decoding.

The vocabulary is a ``tokenizers`` file of the kind with word ends: text is put
into composed form and lower case, white space is dropped, and letters, single
digits and other signs are encoded apart. All new words of a slice of text are
encoded together. Their symbols lie in one flat array; each round looks up the
pairs next to each other by binary search over the sorted pair keys and merges,
in every word at once, its pair of lowest rank, until no word has one left.

Token ids are kept as binary, four bytes each, lowest first: the layout of
token files for training. NULL and empty texts give no bytes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.text import as_list, by_slices, split_words

# The vocabulary files' split pattern, and the white space outside ASCII that they drop.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
FAR_SPACES = re.compile(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Encoded words that a worker remembers; when there are more, it starts afresh.
REMEMBERED = 600_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merge rules as arrays sorted by pair key, and the text of each id. ``ranks`` has one more entry, for no rule."""

    pieces: list[str]
    inner: np.ndarray
    final: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]
    known: dict[str, bytes] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a ``tokenizers`` JSON file, on the driver."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, end = content["model"], content["model"]["end_of_word_suffix"]
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        pieces = [""] * (1 + max([*ids.values(), *special.values()]))
        for piece, number in [*ids.items(), *special.items()]:
            pieces[number] = piece
        pairs = [(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]]
        left, right, merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        keys = left << 32 | right
        order = np.argsort(keys)
        letters = byte_letters()
        inner, final = (np.array([ids[c + suffix] for c in letters]) for suffix in ("", end))
        return cls(pieces, inner, final, keys[order], np.append(order, len(order)), merged[order], special)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each non-empty word, by merge rounds over all of them."""
        sizes = np.array([len(w) for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        octets = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[octets]
        symbols[np.cumsum(sizes) - 1] = self.final[octets[np.cumsum(sizes) - 1]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = len(self.keys)
        found = np.full(len(symbols), none)  # the rule that fits each symbol and the next
        changed = np.arange(len(symbols))
        while len(symbols):
            after = np.minimum(changed + 1, len(symbols) - 1)
            keys = symbols[changed] << 32 | symbols[after]
            at = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            found[changed] = np.where((self.keys[at] == keys) & (word[changed] == word[after]) & (after > changed), at, none)
            rank = self.ranks[found]
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            ready = lowest == none
            done.append((word[ready], symbols[ready]))
            chosen = np.flatnonzero((rank == lowest) & ~ready)
            if len(chosen) > 1:
                # Where the same pair overlaps itself, as in aaa, every other one counts, from the left.
                run = np.flatnonzero(np.concatenate(([True], np.diff(chosen) > 1)))
                nth = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
                chosen = chosen[nth % 2 == 0]
            symbols[chosen] = self.merged[found[chosen]]
            left = ~ready
            left[chosen + 1] = False
            place = np.cumsum(left) - 1
            symbols, word, found = symbols[left], word[left], found[left]
            near = np.zeros(len(symbols), bool)
            near[place[chosen]] = near[np.maximum(place[chosen] - 1, 0)] = True
            changed = np.flatnonzero(near)
        owner = np.concatenate([w for w, _ in done])
        order = np.argsort(owner, kind="stable")
        tokens = np.concatenate([s for _, s in done])[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(words))) * 4).tolist()
        return [tokens[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words without white space and remember their ids."""
        found = [(w, [w] if w.isalpha() else WORD.findall(w)) for w in words]
        distinct = list({p for _, parts in found for p in parts})
        ids = dict(zip(distinct, self._merge([p.encode() for p in distinct]), strict=True)) if distinct else {}
        self.known.update((w, ids[parts[0]] if len(parts) == 1 else b"".join([ids[p] for p in parts])) for w, parts in found)

    def _plain(self, text: str) -> str:
        """Composed, lower-case text with ASCII white space only."""
        if not text.isascii():
            # Python gives a capital sigma at a word's end its final form; the vocabulary's lower case doesn't.
            text = FAR_SPACES.sub(" ", unicodedata.normalize("NFC", text).replace("Σ", "σ"))
        return text.lower()

    def _marked(self, text: str) -> str:
        """As ``_plain``, but names of special tokens become words in capitals, which no other word has."""
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if self.special else [text]
        return "".join([f" {part.upper()} " if i % 2 else self._plain(part) for i, part in enumerate(parts)])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Binary token ids of each text; names of special tokens in it become those tokens."""
        plain = [self._marked(t) if "<" in t else self._plain(t) for t in as_list(texts.fill_null(""))]
        words, bounds = split_words(pa.array(plain, pa.string()))
        coded = words.dictionary_encode()
        if not self.known or len(self.known) > REMEMBERED:
            self.known = {mark.upper(): number.to_bytes(4, "little") for mark, number in self.special.items()}
        distinct = as_list(coded.dictionary)
        ids = list(map(self.known.get, distinct))
        if new := [i for i, found in enumerate(ids) if found is None]:
            self._learn([distinct[i] for i in new])
            for i in new:
                ids[i] = self.known[distinct[i]]
        sizes = np.array([len(x) for x in ids], np.int64) // 4
        pool, starts, codes = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes, coded.indices.to_numpy()
        lengths = sizes[codes]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        tokens = pool[np.repeat(starts[codes] - ends[:-1], lengths) + np.arange(ends[-1])]
        offsets = (ends[bounds] * 4).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens' own spelling, joined by spaces: the file names no other way to decode."""
        ids = ids.fill_null(b"")
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False)) // 4)).astype(np.int32)
        tokens = np.frombuffer(b"".join(as_list(ids)), "<u4")
        return pc.binary_join(pa.ListArray.from_arrays(bounds, pa.array(self.pieces).take(pa.array(tokens))), " ")


def encode(vocabulary: Vocabulary, text: Column | str) -> Column:
    """Token ids of each whole text, as binary; the vocabulary, whose size is fixed, is broadcast."""
    sent = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return by_slices(sent.value.encode, texts, pa.binary())

    return encoded(text)


def decode(vocabulary: Vocabulary, ids: Column | str) -> Column:
    """The text that binary token ids spell out."""
    sent = SparkSession.active().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decoded(column: pa.Array) -> pa.Array:
        return by_slices(sent.value.decode, column, pa.string())

    return decoded(ids)

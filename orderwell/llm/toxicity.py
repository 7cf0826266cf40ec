"""Toxicity of texts: a small bidirectional recurrent network over words and their letters.

Each word enters as a few numbers: how much more often the word, and the
letter groups inside it, occur in toxic than in clean training texts. The
letter groups let the network recognise inflected or newly coined insults.
A gated recurrent layer reads every window of ``WINDOW`` words in both
directions, attention pooling weighs its states, and a logistic unit gives the
window's probability. Windows overlap, cover the whole text, and the text's
score is that of its worst window.

Training is plain numpy on a bounded sample (``TRAIN_PER_CLASS`` texts for each
label, each at most ``TRAIN_CHARS`` characters long); scoring is a map over all
rows without a shuffle. NULL and empty texts, and all texts when the sample
lacks one of the two labels, score 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.text import as_list, by_slices, split_words

TRAIN_PER_CLASS = 1500
TRAIN_CHARS = 40_000
WINDOW, STRIDE = 32, 8
# How often training goes on with the windows that the network then finds worst.
ROUNDS = 6
WEIGHT_DECAY = 0.01
HIDDEN = 6
GRAMS = (4, 6)  # bytes, counting one space on either side of the word
BUCKETS = 1 << 20
INPUTS = 6


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> tuple[DataFrame, float]:
    """Up to ``per_class`` texts of either label, picked by a hash of ``doc_id``, and the share of toxic ones among all.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a NULL in either are
    ignored, as are those without a text in ``docs``, and a document labelled
    both ways counts as toxic.
    """
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, TRAIN_CHARS))
    known = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(texts.select("doc_id"), "doc_id", "left_semi")
    sizes = {r.toxic: r["count"] for r in known.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    place, most = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)), 1 << 30
    picked = [
        # Only about twice as many rows as are needed are put in order.
        known.where((F.col("toxic") == label) & (place <= int(most * min(1.0, (2 * per_class + 50) / sizes.get(label, 1)))))
        .orderBy(place, "doc_id")
        .limit(per_class)
        for label in (0, 1)
    ]
    chosen = texts.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("doc_id", "text", "toxic")
    return chosen, sizes.get(1, 0) / max(1, sum(sizes.values()))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _letter_groups(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every letter group and of every whole word, and the index of the word each is from."""
    text = np.frombuffer(b" " + b" ".join(as_list(words.cast(pa.binary()))) + b" ", np.uint8)
    gaps = text == 32
    owner = np.cumsum(gaps) - 1
    buckets, owners = [], []
    code, inside = np.zeros(len(text), np.uint32), np.ones(len(text), bool)
    for k in range(min(GRAMS[-1], len(text))):
        code = code[: len(text) - k] * np.uint32(0x01000193) ^ text[k:]
        if k > 1:
            inside = inside[: len(text) - k] & ~gaps[k - 1 : -1]
        if k + 1 in GRAMS:
            at = np.flatnonzero(inside[: len(code)])
            found = code[at]
            buckets.append(((found ^ (found >> np.uint32(15))) & np.uint32(BUCKETS - 1)).astype(np.int32))
            owners.append(owner[at])
    starts = np.flatnonzero(gaps)[:-1]
    powers = np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(text)) - starts[np.minimum(owner, len(starts) - 1)]).astype(np.uint64)
    mixed = (text.astype(np.uint64) + np.uint64(1)) * (powers ^ (powers >> np.uint64(31)) | np.uint64(1))
    whole = np.add.reduceat(mixed, starts)
    buckets.append(((whole ^ (whole >> np.uint64(32))) % np.uint64(BUCKETS)).astype(np.int32))
    owners.append(np.arange(len(words)))
    return np.concatenate(buckets), np.concatenate(owners)


def _inputs(words: pa.Array, odds: np.ndarray) -> np.ndarray:
    """The network's numbers for each word: highest, lowest and mean log-odds inside it, its own, its length, 1."""
    buckets, owners = _letter_groups(words)
    value = odds[buckets]
    order = np.argsort(owners[: -len(words)], kind="stable")
    parts, owned = value[: -len(words)][order], owners[: -len(words)][order]
    out = np.zeros((len(words), INPUTS), np.float32)
    if len(parts):
        first = np.flatnonzero(np.concatenate(([True], owned[1:] != owned[:-1])))
        at = owned[first]
        out[at, 0] = np.maximum.reduceat(parts, first)
        out[at, 1] = np.minimum.reduceat(parts, first)
        out[at, 2] = np.add.reduceat(parts, first) / np.diff(np.append(first, len(parts)))
    out[:, 3] = value[-len(words) :]
    out[:, 4] = np.minimum(pc.binary_length(words).to_numpy(zero_copy_only=False), 40) / 20
    out[:, 5] = 1
    return out


def _log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Smoothed log ratio of the shares of toxic and clean texts that hold a bucket; 0 for one never seen."""
    share = n_toxic / (n_toxic + n_clean)
    return (
        np.log((toxic + share) / n_toxic) - np.log((clean + 1 - share) / n_clean) - np.log(share / n_toxic) + np.log((1 - share) / n_clean)
    ).astype(np.float32)


def _windows(offsets: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window, and the text it is from. The last window of a text may run past its end."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // stride)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return offsets[text] + nth * stride, text


@dataclass
class ToxicityModel:
    """Trained weights: ``odds`` by letter-group bucket, and the network's arrays by name."""

    odds: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        words, offsets = split_words(pc.utf8_lower(texts))
        scores = np.zeros(len(texts))
        if not self.weights or not len(words):
            return scores
        coded = words.dictionary_encode()
        table = np.vstack([_inputs(coded.dictionary, self.odds), np.zeros((1, INPUTS), np.float32)])
        starts, owner = _windows(offsets)
        codes, ends = coded.indices.to_numpy(), offsets[owner + 1]
        for part in np.array_split(np.arange(len(starts)), 1 + len(starts) // 2048):
            at = starts[part, None] + np.arange(WINDOW)
            grid = np.where(at < ends[part, None], codes[np.minimum(at, len(codes) - 1)], len(table) - 1)
            chance = _forward(self.weights, table, grid)[0]
            np.maximum.at(scores, owner[part], chance)
        return scores


def _forward(w: dict[str, np.ndarray], table: np.ndarray, grid: np.ndarray, saved: list | None = None):
    """Probability of each window, then its attention shares and the states' outputs by word and direction.

    Axis 0 of the states is the reading direction. ``saved`` gets what the backward pass needs.
    """
    rows, steps = grid.shape
    fed = table @ w["inputs"] + w["bias"][:, None]
    heads = np.stack([w["attention"], w["out"]], -1)
    read = np.empty((steps, 2, rows, 2), np.float32)
    h = np.zeros((2, rows, HIDDEN), np.float32)
    for t in range(steps):
        x = np.stack([fed[0].take(grid[:, t], 0), fed[1].take(grid[:, steps - 1 - t], 0)])
        back = h @ w["recurrent"]
        gates = _sigmoid(x[..., : 2 * HIDDEN] + back[..., : 2 * HIDDEN])
        keep, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        new = np.tanh(x[..., 2 * HIDDEN :] + reset * back[..., 2 * HIDDEN :])
        after = new + keep * (h - new)
        if saved is not None:
            saved.append((h, keep, reset, new, back[..., 2 * HIDDEN :], after))
        h = after
        seen = h @ heads
        read[t, 0], read[steps - 1 - t, 1] = seen[0], seen[1]
    energy = np.where(grid.T < len(table) - 1, read[..., 0].sum(1), -1e9)
    share = np.exp(energy - energy.max(0))
    share /= share.sum(0)
    outputs = read[..., 1].sum(1)
    return _sigmoid((share * outputs).sum(0) + w["level"]), share, outputs


def _gradients(w: dict[str, np.ndarray], table: np.ndarray, grid: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
    """Mean gradient of the log loss over the windows of ``grid``, by backpropagation through time."""
    saved: list = []
    chance, share, outputs = _forward(w, table, grid, saved)
    steps, error = grid.shape[1], ((chance - target) / len(target)).astype(np.float32)
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["level"] += error.sum()
    d_output = share * error
    d_energy = d_output * (outputs - (share * outputs).sum(0))
    carried = np.zeros_like(saved[0][0])
    for t in reversed(range(steps)):
        h, keep, reset, new, back, after = saved[t]
        by_output = np.stack([d_output[t], d_output[steps - 1 - t]])[..., None]
        by_energy = np.stack([d_energy[t], d_energy[steps - 1 - t]])[..., None]
        g["out"] += (after * by_output).sum(1)
        g["attention"] += (after * by_energy).sum(1)
        d_h = carried + by_output * w["out"][:, None] + by_energy * w["attention"][:, None]
        d_new = d_h * (1 - keep) * (1 - new**2)
        d_keep = d_h * (h - new) * keep * (1 - keep)
        d_reset = d_new * back * reset * (1 - reset)
        d_fed = np.concatenate([d_keep, d_reset, d_new], -1)
        d_back = np.concatenate([d_keep, d_reset, d_new * reset], -1)
        x = np.stack([table[grid[:, t]], table[grid[:, steps - 1 - t]]])
        g["inputs"] += x.transpose(0, 2, 1) @ d_fed
        g["bias"] += d_fed.sum(1)
        g["recurrent"] += h.transpose(0, 2, 1) @ d_back
        carried = d_h * keep + d_back @ w["recurrent"].transpose(0, 2, 1)
    return g


def _worst_windows(w: dict[str, np.ndarray], table: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, whose rows in ``table`` begin at ``offsets``, the rows of the window with the highest probability."""
    starts, owner = _windows(offsets, WINDOW)
    cells = starts[:, None] + np.arange(WINDOW)
    cells = np.where(cells < offsets[owner + 1, None], cells, len(table) - 1)
    level = []
    for part in np.array_split(cells, 1 + len(cells) // 2048):
        own = np.vstack([table[part[0, 0] : part[-1, 0] + WINDOW], table[-1:]])
        level.append(_forward(w, own, np.where(part < len(table) - 1, part - part[0, 0], len(own) - 1))[0])
    level = np.concatenate(level)
    order = np.lexsort((-level, owner))
    return cells[order[np.flatnonzero(np.diff(owner[order], prepend=-1))]]


def train(texts: list[str], toxic: list[int], toxic_share: float | None = None, steps: int = 80, batch: int = 256, seed: int = 7) -> ToxicityModel:
    """Fit the log-odds, then the network on the worst window of each text.

    A training text's own occurrence is left out of the log-odds it is shown
    with, so the network learns how far to trust them on unseen texts. Half of
    all words are shown without odds of their own, as new words are. The first
    windows are those with the most suspicious letters; each further round takes
    those that the network itself finds worst, as a text is later judged by them.

    Either label has half of each batch, so at the end the network's log-odds
    move to ``toxic_share``, the share of toxic texts (by default that in ``toxic``).
    """
    split = [split_words(pc.utf8_lower(pa.array([text])))[0] for text in texts]
    label = np.array([kind for words, kind in zip(split, toxic, strict=True) if len(words)], np.int64)
    split = [words for words in split if len(words)]
    if len(np.unique(label)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32))
    random = np.random.default_rng(seed)
    seen = np.zeros((2, BUCKETS), np.float32)
    for words, kind in zip(split, label, strict=True):
        seen[kind, np.unique(_letter_groups(words.unique())[0])] += 1
    totals = np.bincount(label, minlength=2)
    odds = _log_odds(seen[1], seen[0], totals[1], totals[0])
    without = [
        _log_odds(seen[1], np.maximum(seen[0] - 1, 0), totals[1], totals[0]),
        _log_odds(np.maximum(seen[1] - 1, 0), seen[0], totals[1], totals[0]),
    ]
    offsets = np.concatenate(([0], np.cumsum([len(words) for words in split])))
    table = np.zeros((offsets[-1] + 1, INPUTS), np.float32)
    for start, words, kind in zip(offsets, split, label):
        coded = words.dictionary_encode()
        table[start : start + len(words)] = _inputs(coded.dictionary, without[kind])[coded.indices.to_numpy()]
    w = {
        "inputs": random.normal(0, 0.3, (2, INPUTS, 3 * HIDDEN)),
        "bias": np.zeros((2, 3 * HIDDEN)),
        "recurrent": random.normal(0, 0.3, (2, HIDDEN, 3 * HIDDEN)),
        "attention": random.normal(0, 0.3, (2, HIDDEN)),
        "out": random.normal(0, 0.3, (2, HIDDEN)),
        "level": np.zeros(1),
    }
    w = {k: v.astype(np.float32) for k, v in w.items()}
    by_label = [np.flatnonzero(label == k) for k in (0, 1)]
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    peaks = [start + int(np.argmax(table[start:end, 0])) for start, end in zip(offsets, offsets[1:])]
    cells = np.maximum(np.array(peaks) - WINDOW // 2, offsets[:-1])[:, None] + np.arange(WINDOW)
    shown = [np.where(cells < offsets[1:, None], cells, len(table) - 1)]
    for step in range(1, ROUNDS * steps + 1):
        if step > 1 and step % steps == 1:
            shown.append(_worst_windows(w, table, offsets))
        rows = np.concatenate([random.choice(at, batch // 2) for at in by_label])
        # Clean texts are shown with all windows found so far, toxic ones with the last, as one window makes them so.
        turn = np.where(label[rows] == 1, len(shown) - 1, random.integers(0, len(shown), batch))
        grid = np.stack([shown[t][row] for t, row in zip(turn, rows)])
        local = np.vstack([table[grid].reshape(-1, INPUTS), table[-1:]])
        local[:-1, 3] *= random.random(len(local) - 1) < 0.5
        cells = np.where(grid < len(table) - 1, np.arange(grid.size).reshape(-1, WINDOW), len(local) - 1)
        for k, g in _gradients(w, local, cells, label[rows]).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] -= 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6) + WEIGHT_DECAY * w[k]
    share = np.clip(totals[1] / totals.sum() if toxic_share is None else toxic_share, 1e-6, 1 - 1e-6)
    w["level"] += np.float32(np.log(share / (1 - share)))
    return ToxicityModel(odds, w)


def fit(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents."""
    sample, share = training_sample(docs, labels, per_class)
    rows = sorted(sample.collect(), key=lambda r: (r.doc_id, r.text))
    return train([r.text for r in rows], [r.toxic for r in rows], share)


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Score from 0 to 1 of each whole text; the model (a few MB at any corpus size) is broadcast."""
    shared = F.col(text) if isinstance(text, str) else text
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return by_slices(sent.value.score, texts, pa.float64())

    return score(shared)

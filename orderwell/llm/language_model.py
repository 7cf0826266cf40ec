"""Scoring texts with a word-pair language model, run as a backoff automaton.

Each word is a state; a text's beginning is the state of the end mark. A state
has an arc for every word that ever followed it, and a failure arc to the root,
which knows all words. A text is read once from left to right: each word adds
the weight of its arc, or of the failure arc and the root's arc, and leads to
its own state.

The automaton grows with the texts learned from. The words used most
(``FREQUENT``, a fixed number) and the arcs between the very first of them
(``HEAD``) are sent to every executor. All other steps of all texts are dealt out by their two words
and meet there the number of times that the same step was learned. None of these
has more than one in ``HEAD`` of all steps, as its rarer word has no more; so no
task grows with a common pair. What is sent changes how fast a text is scored,
never its score.

The root gives a word seen ``c`` times the probability ``(c + 1) / (N + V + 1)``,
with ``N`` tokens and ``V`` distinct ones. An arc of a pair seen ``n`` times adds
``(n - DISCOUNT) / c`` to what the failure arc leaves of that.

Words are runs of characters other than spaces and U+0009 to U+000D, with A to Z
in lower case; each text has one more token, its end. NULL counts as empty. Rows
that repeat identifier and text each get their score. Rare words are told apart
by 63 bits of a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.lineage import held, stored
from orderwell.llm.text import slices, split_words

FREQUENT = 200_000
HEAD = 1_000
DISCOUNT = 0.75
END = ""
# More text at once than elsewhere: the fewer parts are counted, the fewer rows are shuffled.
COUNTED_BYTES = 16 << 20
TOKENS_AT_ONCE = 2_000_000


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All tokens in order, ends included, and the offsets at which each text's tokens start."""
    words, bounds = split_words(pc.ascii_lower(texts.fill_null("")))
    order = np.insert(np.arange(len(words)), bounds[1:], len(words))
    return pa.concat_arrays([words, pa.array([END])]).take(pa.array(order)), bounds + np.arange(len(bounds))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for every distinct token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), COUNTED_BYTES):
                found = tokens(part)[0].value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_ids(words: pa.Array, frequent: pa.Array) -> np.ndarray:
    """The place of each frequent word, and a negative 63-bit hash of each other one."""
    place = pc.index_in(words, frequent)
    rare = pc.is_null(place)
    ids = place.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    others = words.filter(rare).dictionary_encode()
    hashes = pd.util.hash_array(others.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    ids[rare.to_numpy(zero_copy_only=False)] = ~(hashes >> np.uint64(1)).astype(np.int64)[others.indices.to_numpy()]
    return ids


def most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """The rows of the highest ``n``, at most ``limit`` of them; rows of equal ``n`` are all in or all out."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("rows")).toArrow().sort_by([("n", "descending")])
    reach = np.cumsum(sizes["rows"].to_numpy())
    fits = int(np.searchsorted(reach, limit, side="right"))
    if not fits:
        return counts.limit(0).toArrow()
    return counts.where(F.col("n") >= sizes["n"][fits - 1].as_py()).toArrow()


def encoded_texts(docs: DataFrame, frequent: pa.Array) -> DataFrame:
    """``docs`` with the word ids of each ``text`` in its place, as ``tokens``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                read, bounds = tokens(part)
                ids = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(word_ids(read, frequent)))
                others = batch.slice(done, len(part)).drop_columns(["text"])
                done += len(part)
                yield others.append_column("tokens", ids)

    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(encode, ", ".join([*kinds, "tokens array<long>"]))


def steps(batch: pa.RecordBatch, most: int = TOKENS_AT_ONCE) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a batch of encoded texts: their rows, the state before each token, the token, and where each text starts."""
    offsets = batch.column("tokens").offsets.to_numpy()
    start = 0
    while start < len(batch):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1)
        part = batch.slice(start, stop - start)
        word = part.column("tokens").flatten().to_numpy()
        # The state before a text's first token is that of an end, and every text ends with one.
        yield part, np.concatenate((word[-1:], word[:-1])), word, offsets[start : stop + 1] - offsets[start]
        start = stop


def followers(texts: DataFrame) -> DataFrame:
    """``first``, ``second``, ``followers`` and ``n``: how many different words follow a state, and how often.

    The pairs of the ``HEAD`` most frequent words have a row each; in a state's row for all others, ``second`` is NULL.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, first, second, _ in steps(batch):
                order = np.lexsort((second, first))
                first, second = first[order], second[order]
                at = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1]))))
                n = np.diff(np.append(at, len(first)))
                for some in np.array_split(np.arange(len(at)), 1 + len(at) // 100_000):
                    columns = [pa.array(x) for x in (first[at[some]], second[at[some]], n[some])]
                    yield pa.RecordBatch.from_arrays(columns, ["first", "second", "n"])

    counted = texts.select("tokens").mapInArrow(count, "first long, second long, n long")
    # Each part is counted already, so counts are only added up behind the shuffle.
    pairs = counted.repartition("first", "second").groupBy("first", "second").agg(F.sum("n").alias("n"))
    both = F.col("first").between(0, HEAD - 1) & F.col("second").between(0, HEAD - 1)
    return pairs.groupBy("first", F.when(both, F.col("second")).alias("second")).agg(F.count("*").alias("followers"), F.sum("n").alias("n"))


def arc_gain(n: Column | np.ndarray, followers: Column | np.ndarray, chance: Column | np.ndarray) -> Column | np.ndarray:
    """How many times likelier an arc makes a word than the failure arc and the root do."""
    return 1 + (n - DISCOUNT) / (followers * DISCOUNT * chance)


@dataclass
class Automaton:
    """Its frequent part: root and failure weights by word, and the gains of the arcs between the first words."""

    root: np.ndarray
    failure: np.ndarray
    gains: np.ndarray

    def read(self, state: np.ndarray, word: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Per text: tokens, known frequent ones, both scores so far, and the rare words to look up."""
        rare = word < 0
        # The last weight of either list is 0, for words looked up later.
        root, failure = self.root[np.where(rare, -1, word)], self.failure[np.where(state < 0, -1, state)]
        gained = root + failure
        sent = self.sent(state, word)
        gained[sent] += self.gains[state[sent], word[sent]]
        ends = np.concatenate(([0], np.cumsum(rare)))[bounds].astype(np.int32)
        return {
            "n_tokens": np.diff(bounds).astype(np.int64),
            "n_known": np.add.reduceat((~rare).astype(np.int64), bounds[:-1]),
            "base_score": np.add.reduceat(root, bounds[:-1]),
            "score": np.add.reduceat(gained, bounds[:-1]),
            "words": pa.ListArray.from_arrays(ends, pa.array(word[rare])),
        }

    def sent(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which steps are settled by the arcs at hand."""
        return (state >= 0) & (state < len(self.gains)) & (word >= 0) & (word < len(self.gains))


def frequent_part(states: DataFrame, followed: DataFrame) -> Automaton:
    """The automaton's part that is sent to the executors; its size is fixed."""
    weights = states.where("id >= 0").select("id", "chance", "followers", "failure").toArrow().sort_by("id")
    chance, following = weights["chance"].to_numpy(), weights["followers"].to_numpy()
    arcs = followed.where("second is not null").select("first", "second", "n").toArrow()
    first, second = arcs["first"].to_numpy(), arcs["second"].to_numpy()
    gains = np.zeros((min(HEAD, len(chance)),) * 2)
    gains[first, second] = np.log10(arc_gain(arcs["n"].to_numpy(), following[first], chance[second]))
    return Automaton(np.append(np.log10(chance), 0.0), np.append(weights["failure"].to_numpy(), 0.0), gains)


def learned_steps(texts: DataFrame, head: int, rare: bool) -> DataFrame:
    """``row``, ``first``, ``second`` and ``n`` for each step of each text that was learned ``n`` times.

    Either the steps between frequent words, other than those between the first ``head``, or those from or to a rare word.
    Two frequent words are shuffled as one number, ``first * FREQUENT + second``; steps of other texts than those
    learned from carry the complement of their ``row``.
    """
    frequent = FREQUENT

    def list_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, first, second, bounds in steps(batch):
                least = np.minimum(first, second)
                chosen = np.flatnonzero(least < 0 if rare else (least >= 0) & (np.maximum(first, second) >= head))
                row = part.column("row").to_numpy()
                row = np.where(part.column("learned").to_numpy() == 1, row, ~row)[np.searchsorted(bounds, chosen, side="right") - 1]
                first, second = first[chosen], second[chosen]
                columns = {"row": row} | ({"first": first, "second": second} if rare else {"pair": first * frequent + second})
                for start in range(0, len(row), 100_000):
                    yield pa.RecordBatch.from_pydict({name: pa.array(x[start : start + 100_000]) for name, x in columns.items()})

    key = ["first", "second"] if rare else ["pair"]
    listed = texts.select("row", "learned", "tokens").mapInArrow(list_steps, ", ".join(f"{c} long" for c in ["row", *key]))
    times = F.count(F.when(F.col("row") >= 0, 1)).over(Window.partitionBy(*key))
    seen = listed.withColumn("n", times).where("n > 0").withColumn("row", F.greatest("row", F.bitwise_not("row")))
    if rare:
        return seen
    return seen.select("row", F.expr(f"pair div {frequent}").alias("first"), (F.col("pair") % frequent).alias("second"), "n")


def join_states(pairs: DataFrame, column: str, states: DataFrame) -> DataFrame:
    """``pairs`` with the columns of the state whose id is in ``column``; the frequent ones, a fixed number, are sent."""
    states = states.withColumnRenamed("id", column)
    often = pairs.where(F.col(column) >= 0).join(F.broadcast(states.where(F.col(column) >= 0)), column)
    return often.unionByName(pairs.where(F.col(column) < 0).join(states.where(F.col(column) < 0), column))


def score_texts(docs: DataFrame, learn: Column, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows where ``learn`` holds. Scores are log10
    probabilities of the whole text: ``base_score`` with the root alone,
    ``score`` with the automaton. ``n_known`` tokens occur in the texts that
    were learned from, ``train_tokens`` of them in all.
    """
    learned = F.coalesce(learn, F.lit(False)).cast("int").alias("learned")
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), learned)
    counts = stored(word_counts(docs.where("learned = 1")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unseen = float(total + distinct + 1)
    frequent = most_frequent(counts, FREQUENT).sort_by([("n", "descending"), ("word", "ascending")])["word"].combine_chunks()

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(word_ids(batch.column("word"), frequent)), batch.column("n")], ["id", "n"])

    words = counts.mapInArrow(identify, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    with held(encoded_texts(docs, frequent).withColumn("row", F.monotonically_increasing_id())) as texts:
        followed = stored(followers(texts.where("learned = 1")))
        following = followed.groupBy(F.col("first").alias("id")).agg(F.sum("followers").alias("followers"))
        left = F.log10(DISCOUNT * F.col("followers") / F.col("n"))
        chance = (F.col("n") + 1) / F.lit(unseen)
        states = stored(words.join(following, "id").select("id", "followers", chance.alias("chance"), left.alias("failure")))
        automaton = frequent_part(states, followed)
        sent = docs.sparkSession.sparkContext.broadcast(automaton)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, *step in steps(batch):
                    yield pa.RecordBatch.from_pydict({"row": part.column("row"), "doc_id": part.column("doc_id"), **sent.value.read(*step)})

        kind = docs.schema["doc_id"].dataType.simpleString()
        plan = f"row long, doc_id {kind}, n_tokens long, n_known long, base_score double, score double, words array<long>"
        found = stored(texts.select("row", "doc_id", "tokens").mapInArrow(read, plan))

        none, nothing = F.lit(0.0), F.lit(0).cast("long")

        def summed(known: Column, base: Column, more: Column, parts: DataFrame) -> DataFrame:
            """Sums by text, written at once, so that Spark can remove the shuffled steps before the next kind is listed."""
            return stored(parts.groupBy("row").agg(F.sum(known).alias("known"), F.sum(base).alias("base"), F.sum(more).alias("more")))

        gain = F.log10(arc_gain(F.col("n"), F.col("followers"), F.col("chance")))
        weights = (("first", "followers"), ("second", "chance"))
        with held(learned_steps(texts, len(automaton.gains), rare=True)) as pairs:
            for column, weight in weights:
                pairs = join_states(pairs, column, states.select("id", weight))
            of_rare_pairs = summed(nothing, none, gain, pairs)
        pairs = learned_steps(texts, len(automaton.gains), rare=False)
        for column, weight in weights:
            pairs = pairs.join(F.broadcast(states.where("id >= 0").select(F.col("id").alias(column), weight)), column)
        of_pairs = summed(nothing, none, gain, pairs)
    base = F.log10(F.coalesce("chance", F.lit(1 / unseen)))
    words = found.select("row", F.explode("words").alias("id")).join(states.where("id < 0"), "id", "left")
    of_words = summed(F.col("chance").isNotNull().cast("long"), base, base + F.coalesce("failure", none), words)
    looked_up = of_words.unionAll(of_pairs).unionAll(of_rare_pairs).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "base", "more")))
    return found.join(looked_up, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", none)).alias("base_score"),
        (F.col("score") + F.coalesce("more", none)).alias("score"),
    )

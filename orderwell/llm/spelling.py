"""Spelling variants: words of a corpus that differ by one letter from a much more frequent word.

Each word is a path through two tries, one of the words and one of the words
written backwards. Leaving out letter ``i`` of a word gives a pair of nodes: that
of the letters before it and that of the letters after it. Words that share such
a pair differ in that letter only. A word that has the same pair with nothing left
out is the one without the letter. So all neighbours come out of one grouping by
two numbers, and no letters are compared again. A pair is shared by at most one
word for each letter of the alphabet and one without a letter, so groups stay
small however large the vocabulary is.

The tries are numbered in parts: sorted words are cut at ``splits``, and nodes
that lie on the path of a split word, which alone can occur in several parts, are
numbered once for all of them. No part or number depends on how Spark deals the
rows.

Texts that are NULL or hold no letters count no words. Words may be of any length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.lineage import stored

NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words numbered by one task, and sampled words for each split between tasks.
PART_WORDS = 100_000
SAMPLED_PER_PART = 32

# How many times as frequent as its variant a word must be.
RATIO = 5
# Steps of doubling that follow a word's forms to the last: each form is RATIO times as frequent, and counts have 63 bits.
DOUBLINGS = 5

Path = tuple[str, list[int]]


def runs_of_letters(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters of every text, with A to Z in lower case."""
    word = F.explode(F.split(F.translate(text, UPPER, LOWER), NOT_LETTERS)).alias("word")
    return docs.select(F.col(doc_id).alias("doc_id"), word).where("word <> ''")


def vocabulary(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its number of rows in ``words``, for long and frequent enough words."""
    long_enough = words.where(F.char_length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _shared(a: str, b: str) -> int:
    """Number of letters with which both words begin."""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return i
    return min(len(a), len(b))


def trie_paths(words: Sequence[str], new: Iterator[int], before: Path = ("", [0]), after: Path = ("", [0])) -> Iterator[list[int]]:
    """The trie nodes on the path of each of the sorted ``words``, from the root down.

    Nodes on the paths of ``before`` and ``after``, the words on either side,
    have their numbers already; all others are taken from ``new``.
    """
    last, path = before
    for word in words:
        known, ahead = _shared(last, word), _shared(after[0], word)
        path = path[: known + 1] + [after[1][i] if i <= ahead else next(new) for i in range(known + 1, len(word) + 1)]
        last = word
        yield path


def _splits(words: DataFrame, total: int) -> list[str]:
    """Words that cut the sorted vocabulary into parts of about ``PART_WORDS``."""
    parts = -(-total // PART_WORDS)
    if parts < 2:
        return []
    share = min(1.0, parts * SAMPLED_PER_PART / total)
    chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = sorted(r.word for r in chosen.select("word").collect())
    return sorted({sample[len(sample) * i // parts] for i in range(1, parts)}) if sample else []


def _numbered(words: DataFrame, splits: list[str], name: str) -> DataFrame:
    """``word``, its ``place`` in sorted order and, as column ``name``, the nodes on its path."""
    paths = [("", [0]), *zip(splits, trie_paths(splits, count(1))), ("", [0])]

    @F.arrow_udf("int")
    def part_of(column: pa.Array) -> pa.Array:
        return pa.array([bisect_right(splits, word) for word in column.to_pylist()], pa.int32())

    def number(part: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        at = part[0].as_py()
        ordered = rows.sort_by("word")["word"]
        first = (at + 1) << 40
        found = trie_paths(ordered.to_pylist(), count(first), paths[at], paths[at + 1])
        place = pa.array(range(first, first + len(ordered)), pa.int64())
        return pa.table({"word": ordered, "place": place, name: pa.array(found, pa.list_(pa.int64()))})

    return words.select("word", part_of("word").alias("part")).groupBy("part").applyInArrow(number, f"word string, place long, {name} array<long>")


def _pairs(words: DataFrame) -> DataFrame:
    """A row for each pair of nodes of each word: one for each letter left out, and one for each gap between letters.

    Leaving out any of several equal letters in a row gives the same word, so only the first stands for a shorter one.
    """
    size = F.size("heads") - 1

    def without(i: Column) -> Column:
        repeated = (i > 0) & (F.get("letters", i) == F.get("letters", i - 1))
        return F.struct(F.get("heads", i).alias("head"), F.get("tails", size - i - 1).alias("tail"), F.when(repeated, "repeated").otherwise("letter").alias("out"))

    def gap(i: Column) -> Column:
        return F.struct(F.get("heads", i).alias("head"), F.get("tails", size - i).alias("tail"), F.lit("nothing").alias("out"))

    both = F.concat(F.transform(F.sequence(F.lit(0), size - 1), without), F.transform(F.sequence(F.lit(0), size), gap))
    return words.withColumn("letters", F.split("word", "")).select("place", "n", F.explode(both).alias("pair")).select("place", "n", "pair.*")


def _near(one: Column, other: Column) -> Column:
    """Whether two members of a pair's group are one letter apart, and not found so by another pair too."""
    return (one.place != other.place) & (
        ((one.out != "nothing") & (other.out != "nothing"))
        | ((one.out == "nothing") & (other.out == "letter"))
        | ((one.out == "letter") & (other.out == "nothing"))
    )


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word that has any: the number of words one letter apart, and the most frequent of them."""
    member = F.struct("place", "n", "out")
    groups = _pairs(words).groupBy("head", "tail").agg(F.collect_list(member).alias("members")).where(F.size("members") > 1)
    each = groups.select("members", F.explode("members").alias("one"))
    near = each.select("one.place", F.filter("members", lambda other: _near(F.col("one"), other)).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda o: F.struct((-o.n).alias("rarity"), o.place.alias("place"))))
    return (
        near.select("place", F.size("near").alias("found"), best.alias("best"))
        .groupBy("place")
        .agg(F.sum("found").alias("n_near"), F.min("best").alias("best"))
        .select("place", "n_near", (-F.col("best.rarity")).alias("best_n"), F.col("best.place").alias("best"))
    )


def _followed(forms: DataFrame) -> DataFrame:
    """``place`` and ``root``, the end of its chain, from ``place`` and ``form``."""
    reached = forms.select("place", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        onward = reached.select(F.col("place").alias("root"), F.col("root").alias("next"))
        reached = stored(reached.join(onward, "root", "left").select("place", F.coalesce("next", "root").alias("root")))
    return reached


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word``, ``n``, ``form``, ``root``, ``n_near`` and ``form_n`` for each row of ``words``.

    ``words`` has distinct, non-NULL ``word``s, each with its count ``n``. Two words
    are near if one inserted, deleted or replaced letter turns one into the
    other. A word's ``form`` is its most frequent near word (the first in
    code-point order, if several are) where that is at least ``ratio`` times as
    frequent, else NULL. ``root`` follows the forms to the last.
    """
    words = stored(words.select("word", "n"))
    total = words.count()
    backwards = words.select(F.reverse("word").alias("word"))
    heads = _numbered(words, _splits(words, total), "heads")
    tails = _numbered(backwards, _splits(backwards, total), "tails").select(F.reverse("word").alias("word"), "tails")
    numbered = stored(words.join(heads, "word").join(tails, "word"))
    near = stored(_neighbours(numbered))
    words = numbered.select("place", "word", "n")
    forms = stored(words.join(near, "place").where(F.col("best_n") >= ratio * F.col("n")).select("place", F.col("best").alias("form"), "best_n"))

    def names(column: str) -> DataFrame:
        return words.select(F.col("place").alias(column), F.col("word").alias(f"{column}_word"))

    named = forms.join(_followed(forms), "place").join(names("form"), "form").join(names("root"), "root")
    return (
        words.join(near.select("place", "n_near"), "place", "left")
        .join(named.select("place", "form_word", "root_word", "best_n"), "place", "left")
        .select(
            "word",
            "n",
            F.col("form_word").alias("form"),
            F.coalesce("root_word", "word").alias("root"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.col("best_n").alias("form_n"),
        )
    )

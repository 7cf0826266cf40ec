"""Removing passages that earlier documents already hold.

A window is ``DEPTH`` consecutive words of a document. A word goes if a window
covers it whose words also stand together in a document with a smaller
``doc_id``. All windows are judged on the documents as given.

Repeats are the deep nodes of a suffix tree over all documents: suffixes that
meet below depth ``DEPTH`` begin with the same window. The tree is built in
parts, one for each prefix. A window's suffixes go to the part of its lowest-hashed group of
``PREFIX`` words, which any two equal windows share, and only if more than one document has that
group; so neighbouring windows travel together, as one short passage. Where more
than ``CROWD`` documents share a prefix, it is extended to the full depth: nothing is then left to
build, and the smallest document of each such node is found by aggregation. A
part thus always fits in memory, and no common passage goes to one task.

NULL and empty texts have no words. Rows that repeat both ``doc_id`` and text
are treated alike. Rows without a ``doc_id`` neither lose words nor cost others any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.lineage import cut
from orderwell.llm.text import as_list, slices, split_words

DEPTH = 13
PREFIX = 5
CROWD = 20_000
# Stands for a missing doc_id: joins on a column that can't be NULL scan and shuffle the texts only once.
NO_ID = -(1 << 63)


def _prefixes(words: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of the texts, and the hash of the window's prefix group."""
    count = len(words) - DEPTH + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    coded = words.dictionary_encode()
    value = np.array([xxhash.xxh64_intdigest(w) for w in as_list(coded.dictionary)], np.uint64)[coded.indices.to_numpy()]
    size = len(value) - PREFIX + 1
    group = value[:size].copy()
    for k in range(1, PREFIX):
        group *= np.uint64(0x9E3779B97F4A7C15)
        group += value[k : k + size]
    group ^= group >> np.uint64(31)
    group *= np.uint64(0xBF58476D1CE4E5B9)
    lowest, span = group, 1
    while span * 2 <= DEPTH - PREFIX + 1:
        lowest, span = np.minimum(lowest[:-span], lowest[span:]), span * 2
    lowest = np.minimum(lowest[:count], lowest[DEPTH - PREFIX + 1 - span :][:count])
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    starts = np.flatnonzero(owner[:count] == owner[DEPTH - 1 :])
    return starts, lowest[starts].view(np.int64)


def _text_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``prefix``, ``doc_id`` and ``version`` for each distinct prefix of each row."""
    for batch in batches:
        done = 0
        for part in slices(batch.column("text")):
            words, bounds = split_words(part)
            starts, prefix = _prefixes(words, bounds)
            text = np.searchsorted(bounds, starts, side="right") - 1
            first = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (text[1:] != text[:-1])))[: len(prefix)])
            row = pa.array(text[first] + done)
            done += len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[first]), batch.column("doc_id").take(row), batch.column("version").take(row)], ["prefix", "doc_id", "version"]
            )


def _passages(whole: bool):
    """A function that cuts out what has one of the row's ``wanted`` prefixes: single windows, or neighbours together if ``whole``."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in slices(batch.column("text")):
                words, bounds = split_words(part)
                starts, prefix = _prefixes(words, bounds)
                text = np.searchsorted(bounds, starts, side="right") - 1
                wanted = batch.column("wanted").slice(done, len(part))
                chosen = np.zeros(len(starts), bool)
                ends = np.searchsorted(text, np.arange(len(part) + 1))
                offsets, values = wanted.offsets.to_numpy(), wanted.values.to_numpy(zero_copy_only=False)
                for row in range(len(part)):
                    at = slice(ends[row], ends[row + 1])
                    chosen[at] = np.isin(prefix[at], values[offsets[row] : offsets[row + 1]])
                starts, prefix, text = starts[chosen], prefix[chosen], text[chosen]
                new = np.ones(len(starts), bool)
                if whole:
                    new[1:] = (prefix[1:] != prefix[:-1]) | (starts[1:] != starts[:-1] + 1) | (text[1:] != text[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(starts))[: len(first)] - 1
                listed = as_list(words)
                spelled = [" ".join(listed[a : b + DEPTH]) for a, b in zip(starts[first].tolist(), starts[last].tolist(), strict=True)]
                row = pa.array(text[first] + done)
                done += len(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(prefix[first]),
                        batch.column("doc_id").take(row),
                        batch.column("version").take(row),
                        pa.array((starts[first] - bounds[text[first]]).astype(np.int32)),
                        pa.array(spelled, pa.string()),
                    ],
                    ["prefix", "doc_id", "version", "start", "passage"],
                )

    return passages


def deep_nodes(rows: pa.Table) -> Iterator[tuple[int, int, int]]:
    """``doc_id``, ``version`` and ``start`` of every window whose words a smaller document has too.

    The leaves of the subtrees are put in order, so that those below one node
    follow each other, the smallest document first.
    """
    leaves = []
    for doc, version, start, passage in zip(*(as_list(rows[c].combine_chunks()) for c in ("doc_id", "version", "start", "passage")), strict=True):
        words = passage.split(" ")
        leaves += [(" ".join(words[i : i + DEPTH]), doc, version, start + i) for i in range(len(words) - DEPTH + 1)]
    leaves.sort()
    node, owner = None, None
    for window, doc, version, start in leaves:
        if window != node:
            node, owner = window, doc
        elif doc > owner:
            yield doc, version, start


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``deep_nodes`` of rows sorted by prefix, a batch of whole parts at a time."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        columns = list(zip(*deep_nodes(rows), strict=True)) or [(), (), ()]
        kinds = zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in kinds], ["doc_id", "version", "start"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        prefix = batch.column("prefix").to_numpy()
        cut_at = int(np.searchsorted(prefix, prefix[-1]))
        if cut_at or (waiting and waiting[-1].column("prefix")[-1].as_py() != prefix[0]):
            yield found(pa.Table.from_batches([*waiting, batch.slice(0, cut_at)]))
            waiting = []
        waiting.append(batch.slice(cut_at))
    if waiting:
        yield found(pa.Table.from_batches(waiting))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words, and what is left of them when the windows at ``starts`` are taken out."""
    for batch in batches:
        done = 0
        for part in slices(batch.column("text")):
            words, bounds = split_words(part)
            listed, kept, removed = as_list(words), [], []
            starts = batch.column("starts").slice(done, len(part)).to_numpy(zero_copy_only=False)
            for row in range(len(part)):
                own = listed[bounds[row] : bounds[row + 1]]
                change = np.zeros(len(own) + 1, np.int32)
                if starts[row] is not None:
                    at = np.unique(starts[row])
                    change[at] += 1
                    change[at + DEPTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                kept.append(" ".join([own[i] for i in np.flatnonzero(~gone)] if removed[-1] else own))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(done, len(part)),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept"],
            )
            done += len(part)


def repeated_windows(texts: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``doc_id``, ``version`` and ``start`` of all windows that a smaller document has too.

    ``texts`` has ``doc_id`` (``NO_ID`` if missing), ``text`` and ``version``, a
    number that tells apart texts with one ``doc_id``.
    """
    prefixes = texts.where(F.col("doc_id") != NO_ID).mapInArrow(_text_prefixes, "prefix long, doc_id long, version long")
    documents = prefixes.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    shared = cut(documents.where("low < high").select("prefix", (F.col("n") > crowd).alias("crowded")))

    def passages(crowded: bool) -> DataFrame:
        wanted = prefixes.join(shared.where(F.col("crowded") == crowded).select("prefix"), "prefix")
        wanted = wanted.groupBy("doc_id", "version").agg(F.collect_set("prefix").alias("wanted"))
        plan = "prefix long, doc_id long, version long, start int, passage string"
        return texts.join(wanted, ["doc_id", "version"]).mapInArrow(_passages(whole=not crowded), plan)

    parts = passages(crowded=False).repartition("prefix").sortWithinPartitions("prefix")
    found = parts.mapInArrow(_subtrees, "doc_id long, version long, start int")
    if not shared.where("crowded").isEmpty():
        windows = passages(crowded=True)
        owners = windows.groupBy("passage").agg(F.min("doc_id").alias("owner"))
        common = windows.join(owners, "passage").where("owner < doc_id")
        found = found.unionByName(common.select("doc_id", "version", "start"))
    return found


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by spaces."""
    number = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id")
    several = not docs.groupBy(number).agg(F.count("*").alias("n")).where(F.col("doc_id") != NO_ID).where("n > 1").isEmpty()
    version = F.xxhash64(text) if several else F.lit(0).cast("long")
    texts = docs.select(number, F.col(text).alias("text"), version.alias("version"))
    gone = repeated_windows(texts, crowd).groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"))
    joined = texts.join(gone, ["doc_id", "version"], "left").select("doc_id", "text", "starts")
    left = joined.mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept string")
    return left.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))

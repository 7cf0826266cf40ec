"""Near-duplicate documents by SimHash fingerprints and covering masks.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it. Two documents are linked when their fingerprints differ
in at most ``radius`` bits; a group is everything reachable over links.

Linked pairs are found without comparing all fingerprints. Each bit position
gets a non-zero vector of ``radius + 1`` bits, and each non-zero vector of that
length gives a mask: the positions whose vectors have an odd product with it.
The vectors of up to ``radius`` differing positions can't span the whole space,
so some mask avoids them all: every linked pair agrees under at least one of
the ``2 ** (radius + 1) - 1`` masks, with no pair missed.

Fingerprints that agree with up to ``CROWD`` others under a mask are compared
with each other. Where more agree, their pairs are never formed: such a
fingerprint is listed under each value within half the radius of its own. Two
fingerprints share such a value exactly if they are linked (an even radius is
needed), and all that share one are linked with each other, so one link from each to
the smallest is enough. No more fingerprints than such values exist share one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.components import components
from orderwell.llm.lineage import cut
from orderwell.llm.text import as_list, by_slices, split_words

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
# Beyond this, listing values within half the radius costs less than comparing pairs.
CROWD = 64


def fingerprints(texts: pa.Array, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text, A to Z in lower case; 0 for a text without words."""
    found, offsets = split_words(pc.ascii_lower(texts))
    joined = memoryview(b" ".join(as_list(found.cast(pa.binary()))))
    ends = np.cumsum(pc.binary_length(found).to_numpy(zero_copy_only=False).astype(np.int64) + 1) - 1
    begins = np.concatenate(([0], ends[:-1] + 1)) if len(ends) else ends
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    first = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - offsets[:-1], counts)
    last = np.minimum(first + words, np.repeat(offsets[1:], counts)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[b:e], HASH_SEED) for b, e in zip(begins[first].tolist(), ends[last].tolist(), strict=True)), "<u8", len(first)
    )
    out, filled = np.zeros(len(texts), np.uint64), counts > 0
    if len(hashes):
        starts = (np.cumsum(counts) - counts)[filled]
        total = np.empty((filled.sum(), 64), np.int64)
        for bit in range(64):
            total[:, bit] = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
        set_bits = total * 2 > counts[filled][:, None]
        out[filled] = (set_bits.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(1, dtype=np.uint64)
    return out


def with_fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and the fingerprint of each row, as a signed 64-bit number."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return by_slices(lambda part: fingerprints(part, words).view(np.int64), texts, pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int = RADIUS) -> list[int]:
    """Masks of 64 bits of which at least one avoids any given ``radius`` positions."""
    vectors = (1 << (radius + 1)) - 1
    return [
        _signed(sum(1 << bit for bit in range(64) if ((bit % vectors + 1) & mask).bit_count() % 2))
        for mask in range(1, vectors + 1)
    ]


def near_links(distinct: DataFrame, radius: int = RADIUS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` that connect all values of the column ``fingerprint`` within ``radius`` bits.

    The values must be distinct. Not all linked pairs are returned, but enough
    that whatever is connected by all of them is connected by these.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    masked = [
        F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value"))
        for i, m in enumerate(covering_masks(radius))
    ]
    keyed = distinct.select("fingerprint", F.inline(F.array(*masked)))
    sizes = keyed.groupBy("mask", "value").agg(F.count("*").alias("size")).where("size > 1")
    # There are many times more masked values than Spark's estimate, which knows nothing of the listing above:
    # by that estimate it would send them whole to the driver and all tasks.
    company = cut(keyed.join(sizes.hint("merge"), ["mask", "value"]))

    few = company.where(F.col("size") <= crowd).select("mask", "value", F.col("fingerprint").alias("a"))
    pairs = few.join(few.withColumnRenamed("a", "b").hint("merge"), ["mask", "value"]).where(
        (F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius)
    )

    flips = [_signed(sum(1 << bit for bit in bits)) for n in range(radius // 2 + 1) for bits in combinations(range(64), n)]
    crowded = company.where(F.col("size") > crowd).select(F.col("fingerprint").alias("a")).distinct()
    near = F.transform(F.lit(np.array(flips)), lambda flip: flip.bitwiseXOR(F.col("a")))
    stars = crowded.select("a", F.explode(near).alias("near")).select("a", F.min("a").over(Window.partitionBy("near")).alias("b"))
    return pairs.select("a", "b").unionByName(stars.where("a > b").distinct())


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``, the group's smallest ``doc_id``.

    Texts without words (NULL and empty ones too) have fingerprint 0 and are
    linked like all others. A NULL ``doc_id`` is ignored when the smallest is
    picked, so ``component_id`` is NULL only for a group that has no other.
    """
    marked = cut(with_fingerprints(docs, words, text, doc_id))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    linked = components(near_links(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = member.groupBy("component").agg(F.min("first").alias("component_id"))
    found = member.select("fingerprint", "component").join(groups, "component").drop("component")
    return marked.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` can't be told apart and all stay. Rows that
    repeat a ``doc_id`` stay together if that document stays.
    """
    found = near_duplicates(docs, words, radius, text, doc_id)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[doc_id] == F.col("_dropped"), "left_anti")

"""Mixing a corpus to target weights, as DataFrame operations only.

Documents belong to leaves of a tree (by default domain, language, source). A
token budget is handed down from the root: each node splits what it has among
its children by their weights. No child gets more than its documents can give
in ``epochs`` passes; what one can't use goes to its siblings first, and only
what all siblings together can't use stays with their parent's siblings.

A leaf then takes whole epochs and, for the rest, a prefix of one more. Each
epoch has its own order, drawn from a seed: first of ``BLOCKS`` blocks that the
leaf's documents are hashed into, then of the documents within a block. Only
the block in which the budget ends is ordered row by row, so no task has to
order a leaf, however large.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.lineage import cut

LEVELS = ("domain", "lang", "source")
BLOCKS = 4096
# A table of leaves is sent to all executors up to this many rows, about 10 MB; beyond it, Spark joins by shuffle.
SENT_LEAVES = 100_000


def count_words(text: str | Column) -> Column:
    """Words of a text, parted by spaces and the characters U+0009 to U+000D; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, (left[n].eqNullSafe(right[f"_{n}"]) for n in names), F.lit(True))


def _joined(left: DataFrame, right: DataFrame, names: list[str]) -> DataFrame:
    """Join on ``names``, where NULL equals NULL."""
    right = right.withColumnsRenamed({n: f"_{n}" for n in names})
    return left.join(right, _same(left, right, names)).drop(*(f"_{n}" for n in names))


def leaf_budgets(supply: DataFrame, weights: dict[tuple[str, ...], float], budget: int | None, epochs: int) -> DataFrame:
    """The tokens that each leaf is to give, in column ``target``.

    ``supply`` has a row per leaf: the tree's columns, then ``tokens``.
    ``weights`` maps paths from the root, such as ``("web", "en")``, to shares
    among siblings; a node without one counts with its share of its siblings'
    tokens. Shares needn't add up to 1. Without a ``budget``, the total is the
    smallest that uses every leaf's documents at least once.
    """
    levels = [c for c in supply.columns if c != "tokens"]
    given = [x for path, w in weights.items() for x in (F.array(*map(F.lit, path)), F.lit(float(w)))]
    nodes, shares = [], supply
    for depth in range(1, len(levels) + 1):
        path, above = levels[:depth], Window.partitionBy(*levels[: depth - 1])
        node = supply.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens"))
        natural = F.col("tokens") / F.greatest(F.sum("tokens").over(above), F.lit(1))
        wanted = F.coalesce(F.create_map(*given)[F.array(*path)], natural) if given else natural
        node = node.withColumn("wanted", F.when(F.col("tokens") > 0, wanted).otherwise(0.0))
        node = node.withColumn("own", F.coalesce(F.try_divide("wanted", F.sum("wanted").over(above)), F.lit(0.0)))
        nodes.append(node.drop("wanted"))
        above = _joined(node, shares, levels[: depth - 1]) if depth > 1 else node.withColumn("share", F.lit(1.0))
        shares = above.select(*path, (F.col("own") * F.col("share")).alias("share"))
    if budget is None:
        budget = _joined(supply, shares, levels).agg(F.max(F.try_divide(F.col("tokens"), F.col("share")))).first()[0] or 0
    handed = None
    for depth, node in enumerate(nodes, 1):
        path, above = levels[:depth], levels[: depth - 1]
        node = node.where("own > 0")
        if handed is None:
            node = node.withColumn("held", F.lit(float(budget)))
        else:
            node = _joined(node, handed.withColumnRenamed("target", "held"), above)
        node = node.withColumn("most", F.col("tokens") * epochs)
        order = Window.partitionBy(*above).orderBy(F.col("most") / F.col("own"), *path)
        before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        after = F.sum("own").over(order.rowsBetween(0, Window.unboundedFollowing))
        # Children that the level reaches give all they have; the others get the highest level that is left.
        node = node.withColumn("level", (F.col("held") - before) / after)
        level = F.max("level").over(Window.partitionBy(*above))
        handed = node.withColumn("target", F.least("most", F.greatest(level, F.lit(0.0)) * F.col("own"))).select(*path, "target")
    return handed


def mix(
    docs: DataFrame,
    weights: dict[tuple[str, ...], float],
    budget: int | None = None,
    levels: tuple[str, ...] = LEVELS,
    epochs: int = 4,
    seed: int = 0,
    tokens: Column | None = None,
    doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` with a row for each use of a document, numbered from 1 in column ``epoch``.

    ``tokens`` counts a row's tokens (words of ``text`` by default). A leaf's
    last epoch ends before the first document that would exceed its target.
    NULL is a branch of its own at every level. Leaves without tokens and nodes
    of weight 0 give nothing. Rows that repeat a ``doc_id`` count as documents
    of their own. An existing column ``epoch`` is replaced.
    """
    columns, levels_ = [c for c in docs.columns if c != "epoch"], list(levels)
    counted = docs.withColumns(
        {
            "_tokens": tokens if tokens is not None else count_words("text"),
            "_block": F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 52).cast("int"),
        }
    )
    blocks = cut(counted.groupBy(*levels_, "_block").agg(F.sum("_tokens").alias("held")))
    supply = blocks.groupBy(*levels_).agg(F.sum("held").alias("tokens"))
    plan = _joined(supply, leaf_budgets(supply, weights, budget, epochs), levels_)
    # A whole-token target: rounding down would lose an epoch to the last bit of a fraction.
    plan = plan.withColumn("target", F.round("target").cast("long"))
    plan = plan.where("target > 0").select(
        *levels_, F.expr("target div tokens").alias("_whole"), F.expr("target % tokens").alias("_rest")
    )

    def place(block: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("_whole"), F.col(block))

    ordered = Window.partitionBy(*levels_).orderBy("_place")
    ends = _joined(blocks, plan, levels_).withColumn("_place", place("_block"))
    ends = ends.withColumn("_before", F.sum("held").over(ordered.rangeBetween(Window.unboundedPreceding, 0)) - F.col("held"))
    last = ends.where("_before <= _rest").groupBy(*levels_).agg(
        F.max("_place").alias("_last"), F.max_by("_before", "_place").alias("_before")
    )
    plan = cut(_joined(plan, last, levels_))
    if plan.count() <= SENT_LEAVES:
        plan = F.broadcast(plan)
    used = _joined(counted, plan, levels_).withColumn("_place", place("_block"))

    clear = used.where("_place <> _last").withColumn("_fits", F.expr("int(_place < _last and _rest > 0)")).where("_whole + _fits > 0")
    edge = Window.partitionBy(*levels_).orderBy(F.xxhash64(F.lit(seed), "_whole", F.col(doc_id), F.lit(1)), doc_id)
    fits = F.col("_before") + F.sum("_tokens").over(edge.rowsBetween(Window.unboundedPreceding, 0)) <= F.col("_rest")
    fits &= F.col("_rest") > 0
    split = used.where("_place = _last").withColumn("_fits", fits.cast("int")).where("_whole + _fits > 0")
    uses = F.sequence(F.lit(1), (F.col("_whole") + F.col("_fits")).cast("int"))
    return clear.unionByName(split).select(*columns, F.explode(uses).alias("epoch"))

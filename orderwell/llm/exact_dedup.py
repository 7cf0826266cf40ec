"""Exact deduplication by a tree merge of digest runs.

Documents are dealt into ``RUNS`` runs. Within a run, rows with equal digests
shrink to one entry: the identifier that stays and the number of rows. In each
following round, ``FAN`` neighbouring runs are merged into one the same way,
until a single, distributed run is left; the entries that it holds then travel
back down the same tree to the documents. However many copies a text has, no
key of any round has more than ``FAN`` entries, so no task grows with the
largest group of copies.

Two texts are equal when both SHA-256 and length in bytes agree; NULL counts as
empty. An identifier that is NULL stays only where no copy has another. Rows
that repeat both text and identifier are told apart by nothing, so
``copies_of_texts`` marks all of them alike and ``drop_copies`` keeps one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.lineage import cut

FAN = 8
RUNS = FAN * FAN

_TEXT = ["_digest", "_bytes"]


def _with_digests(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {
            "_digest": F.unhex(F.sha2(whole, 256)),
            "_bytes": F.octet_length(whole),
            "_run": F.pmod(F.xxhash64(F.col(doc_id)), F.lit(RUNS)).cast("int"),
        }
    )


def _merged(entries: DataFrame, keep: str, *runs: Column) -> DataFrame:
    """Entries of equal text in each group of runs, merged into the one whose identifier stays."""
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    return entries.groupBy(*_TEXT, *runs).agg(
        F.coalesce(pick("_keep", F.col("_keep.id")), F.first("_keep")).alias("_keep"), F.sum("_rows").alias("_rows")
    )


def _classes(digests: DataFrame, doc_id: str, keep: str) -> DataFrame:
    """For each text and run that holds it: the identifier that stays, its rows, and the rows of the text."""
    by_id = digests.groupBy(*_TEXT, "_run", F.col(doc_id).alias("_id")).agg(F.count("*").alias("_rows"))
    entries = by_id.withColumn("_keep", F.struct(F.col("_id").alias("id"), F.col("_rows").alias("same_id")))
    levels = [cut(_merged(entries, keep, F.col("_run")))]
    width = RUNS
    while width > 1:
        width //= FAN
        levels.append(_merged(levels[-1], keep, F.floor(F.col("_run") / FAN).cast("int").alias("_run")))
    found = levels.pop()
    while levels:
        below = levels.pop().select(*_TEXT, F.col("_run").alias("_below"), F.floor(F.col("_run") / FAN).cast("int").alias("_run"))
        found = below.join(found, [*_TEXT, "_run"]).drop("_run").withColumnRenamed("_below", "_run")
    return found


def copies_of_texts(docs: DataFrame, keep: str = "smallest", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` is ``smallest`` or ``largest``: which identifier of equal texts stays.
    """
    digests = _with_digests(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", "doc_id").drop("text")
    return digests.join(_classes(digests, "doc_id", keep), [*_TEXT, "_run"]).select(
        "doc_id",
        F.col("_keep.id").alias("keep_id"),
        F.col("_rows").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("_keep.id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, keep: str = "smallest", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that stay, one per distinct text, with their own columns only."""
    digests = _with_digests(docs, text, doc_id)
    staying = (
        digests.join(_classes(digests, doc_id, keep), [*_TEXT, "_run"])
        .where(F.col(doc_id).eqNullSafe(F.col("_keep.id")))
    )
    alone = staying.where("_keep.same_id = 1").select(*docs.columns)
    repeated = staying.where("_keep.same_id > 1").dropDuplicates(_TEXT).select(*docs.columns)
    return alone.unionByName(repeated)

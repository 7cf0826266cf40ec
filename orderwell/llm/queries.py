"""Named corpus queries: each takes a session and a folder of Parquet tables and returns a DataFrame.

Every query reads its whole table: ``documents`` (``doc_id``, ``text``,
``lang``, ``source``), ``labels``, ``embeddings`` or ``pages``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm import bpe, exact_dedup, language_model, languages, mixing, neighbours, passages, secrets, simhash, warc, whitening
from orderwell.llm import toxicity as tox
from orderwell.llm.lineage import shared_folder
from orderwell.sources.tables import read_table

TOXIC_FROM = 0.7
VOCABULARY_FILE = "word_bpe_49k.json"
# Shares of the text kinds, and of the languages within each; sources share by their size.
TARGET_SHARES = {("note",): 0.06, ("article",): 0.6, ("long read",): 0.34} | {
    (kind, lang): share
    for kind in ("note", "article", "long read")
    for lang, share in (("en", 0.55), ("de", 0.17), ("fr", 0.16), ("es", 0.12))
}


def text_kind(text: str = "text") -> Column:
    """The corpus's domains: notes under 1,000 characters, long reads from 10,000 on, articles between."""
    size = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("long read")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is set aside for tests, by a checksum of its ``doc_id``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def learnable(docs: DataFrame, parts: int, part: int) -> DataFrame:
    """The documents that a model may learn from."""
    return docs.where(~held_out(parts, part))


def mixed_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each use of a document in the corpus mixed to ``TARGET_SHARES``, with its epoch and words."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", text_kind().alias("domain"), "lang", "source", mixing.count_words("text").alias("n_tokens")
    )
    return mixing.mix(docs, TARGET_SHARES, tokens=F.col("n_tokens"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = tox.fit(learnable(docs, 3, 1), read_table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), tox.toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text that they decode to."""
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = read_table(spark, sf_dir, "documents").select("doc_id", bpe.encode(vocabulary, "text").alias("ids"))
    both = encoded.select("doc_id", "ids", bpe.decode(vocabulary, "ids").alias("decoded"))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays (the one with the largest ``doc_id``)."""
    return exact_dedup.copies_of_texts(read_table(spark, sf_dir, "documents"), keep="largest")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from the ``lang`` of three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = languages.fit(learnable(docs, 4, 2))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), languages.language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets: known patterns, and spans whose format looks like one."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", secrets.secrets(secrets.fit(docs), "text").alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, secrets.PATTERNS),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != secrets.LEARNED)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def text_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probability of every document, by a model of six sevenths of them."""
    docs = read_table(spark, sf_dir, "documents")
    return language_model.score_texts(docs, ~held_out(7, 2)).withColumn("held_out", held_out(7, 2))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 13 words or more that earlier ones hold."""
    left = passages.remove_repeats(read_table(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whitening.whiten(read_table(spark, sf_dir, "embeddings"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from web archives written of all of them, repeated payloads as revisits."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    return warc.read_archives(spark, folder).where("damage is null").select(
        warc.page_of("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_of("refers_to").cast("long").alias("refers_to"),
    )

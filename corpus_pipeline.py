"""The corpus pipeline: from raw documents to token ids, in stages that each leave a Parquet table.

A stage takes the session, the documents that the one before it kept, and the
folder of the other tables. All but the last return the columns of
``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm import bpe, exact_dedup, mixing, simhash, toxicity
from orderwell.llm.lineage import shared_folder
from orderwell.llm.queries import TARGET_SHARES, TOXIC_FROM, VOCABULARY_FILE, text_kind
from orderwell.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on ``labels`` finds clean."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(model, "text") < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated until the corpus has its target shares; each is used at least once if epochs allow."""
    return mixing.mix(docs.withColumn("domain", text_kind()), TARGET_SHARES).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, four bytes each, ready to be joined into training files."""
    vocabulary = bpe.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(vocabulary, "text").alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``. Their tables go to a new folder in the cluster's shared one."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

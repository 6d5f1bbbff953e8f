"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last one returns where their pieces lie in sequences.
Between stages the documents are stored under the shared work folder, so a lost
executor never sets the run back by more than a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm import language, packing, secret_scan, simhash, toxicity
from dockpulse.llm.batches import column, stored
from dockpulse.llm.queries import TOXIC_FROM, held_out
from dockpulse.sources.tables import read_table

#: A text whose most frequent language holds less than this share of its words is in no language.
LEAST_SHARE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that are in no known language."""
    model = language.fit_language(docs.where(~held_out()))
    found = language.identify_language(docs, model, keep=docs.columns)
    return found.where((F.col("result.lang") != language.UNKNOWN) & (F.col("result.score") >= LEAST_SHARE)).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages, as learned from the labelled ones."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    return toxicity.score_toxicity(docs, model, keep=docs.columns).where(F.col("result.score") < TOXIC_FROM).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; those without an id come last and are told apart by their texts."""
    unnamed = F.col("doc_id").isNull()
    key = F.struct(unnamed.alias("unnamed"), F.when(unnamed, F.xxhash64("text")).otherwise(F.col("doc_id")).alias("id"))
    # Packed, so that no column of the documents clashes with the key.
    keyed = docs.select(F.struct(*map(column, docs.columns)).alias("row"), key.alias("key"))
    first = simhash.near_duplicates(keyed.select("key", "row.text"), key="key").where("key = component_id").select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by the names of their kinds."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language ID", keep_known_languages),
    ("toxicity", drop_toxic),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)

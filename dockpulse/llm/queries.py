"""The named jobs of this package: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockpulse.llm import (
    byte_bpe,
    centroids,
    language,
    mixing,
    packing,
    page_text,
    phrases,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    vector_dedup,
    vector_search,
)
from dockpulse.sources.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id"):
    """True for the third of all documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


#: From this score on a text counts as toxic.
TOXIC_FROM = 0.7


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones outside the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs.where(~held_out()), labels.where(~held_out()))
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"]).select("row.doc_id", "result.score", "result.passages")
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "passages")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language(docs.where(~held_out()))
    found = language.identify_language(docs, model, keep=["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), F.col("result.lang").alias("lang_pred"), "result.score", "result.shares")


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the byte-level ranks."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and list them as read back from there."""
    return token_files.token_file_index(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of each kind and the place of each span."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth id, against all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of all vectors after three rounds, with each vector's distance to its centroid."""
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"))


#: Weights of the sources in their order; they repeat.
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix half as large again as the corpus.

    Sources weigh by their place in code-point order, and none is taken more than twice.
    """
    measured = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), place % len(SOURCE_WEIGHTS))
    weights = measured.select("source").distinct().select("source", weight.alias("weight"))
    plan = mixing.plan_mixture(measured, weights, share=1.5, most=2.0)
    each = measured.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
    times = mixing.copies(F.col("rate"), F.col("seed"), F.col("key"))
    return each.select(F.col("key").alias("doc_id"), "size", "source_size", "target", (times * F.col("size")).alias("taken"), "rate")

"""The whole corpus pipeline on a small data folder built here; its texts and credentials are made up."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from dockpulse.llm.queries import document_languages, toxic_documents
from tests.llm.rows import documents
from tests.llm.test_text_models import ENGLISH, sentences

SECRET = "password=hunter2hunter2"


def test_stages(spark, tmp_path):
    rng = np.random.default_rng(4)
    vocabulary = [f"{a}{b}" for a in ENGLISH for b in ("", *ENGLISH)]
    texts = sentences(vocabulary, 200, 1, 60)
    bad = [" ".join(rng.permutation([*t.split(), "snotwit", "blarghead", "grubface"])) for t in sentences(vocabulary, 60, 2, 60)]
    texts += [*bad, texts[0], texts[1] + f" {SECRET}", None, "", "123 456"]
    docs = documents(spark, texts).selectExpr("doc_id", "text", "'en' AS lang", "source", "CAST(length(text) AS long) AS n_chars", "doc_id + 1 AS key", "'x' AS id", "7 AS component_id", "'r' AS row", "1.5 AS result")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(200 <= i < 260)) for i in range(260)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        following = stage(spark, current, str(tmp_path))
        assert following.schema.simpleString() == current.schema.simpleString()
        current = following.cache()
        ids.append({r["doc_id"] for r in current.select("doc_id").collect()})
    assert ids[0] == set(range(262))
    assert ids[1] == set(range(200)) | {260, 261}
    assert 260 not in ids[2] and set(range(200)) <= ids[2] | {1}
    assert current.where(f"text LIKE '%{SECRET}%'").count() == 0
    assert current.where("key <> doc_id + 1 OR id <> 'x' OR component_id <> 7 OR row <> 'r' OR result <> 1.5").count() == 0
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == ids[2]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert toxic_documents(spark, str(tmp_path)).count() == 0 and document_languages(spark, str(tmp_path)).count() == 0


def test_documents_without_an_id_stay(spark):
    one, two, three = sentences(ENGLISH, 3, 9, 60)
    rows = [(5, one), (None, one), (None, two), (None, two), (3, three), (4, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(5, one), (None, two), (3, three)], key=str)

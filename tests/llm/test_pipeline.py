"""The corpus pipeline on the smallest tables."""

import os

import pytest

import corpus_pipeline
from cinesift.llm import queries


def test_every_stage_keeps_the_documents_it_should(spark, data_root):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = f"{data_root}/sf0.001"
    docs = queries.read(spark, folder, "documents")
    toxic = {r["doc_id"] for r in queries.toxic_documents(spark, folder).where("predicted = 1").collect()}
    left = {r["doc_id"] for r in docs.collect()} - toxic
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.schema == docs.schema
    copies = queries.equal_documents(spark, folder).where("kept").select("doc_id")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed <= left
    assert len(packed) >= 0.8 * copies.count() - len(toxic)

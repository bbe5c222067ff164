"""The whole corpus pipeline on a small and on an odd table."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pipeline_returns_tokens_of_kept_documents(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = corpus_pipeline.run(spark, data_dir).collect()
    known = {r.doc_id for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id").collect()}
    assert rows and {r.doc_id for r in rows} <= known
    assert all(r.token_ids and len(r.token_ids) % 4 == 0 for r in rows)

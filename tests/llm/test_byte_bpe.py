"""Byte-level BPE against tiktoken, and back to the same bytes."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from eventsieve.llm import byte_bpe
from eventsieve.llm.corpus_jobs import vocabulary

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary()


@pytest.mark.parametrize("cached", [3, 65_536])
def test_ids_match_tiktoken_and_decode_to_the_text(texts, ranks, cached, monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHED_PIECES", cached)
    rand = random.Random(1)
    noise = ["".join(rand.choices("aeg xyzÄß語🙂\n\t '12.,<|> \u0085", k=rand.randrange(80))) for _ in range(600)]
    odd = [None, "", " ", "\n\n  x", "<|endoftext|>", "aaaa" * 3000, "it's we'll", "same words", "same words"]
    rows = list(enumerate(odd + noise))
    coded = texts(rows).select("doc_id", byte_bpe.encode("text", ranks).alias("ids"))
    found = {r.doc_id: r for r in coded.select("*", byte_bpe.decode("ids", ranks).alias("back")).collect()}
    known = tiktoken.Encoding("known", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert len(found) == len(rows)
    for key, text in rows:
        assert np.frombuffer(found[key].ids, "<u4").tolist() == known.encode_ordinary(text or ""), text
        assert bytes(found[key].back) == (text or "").encode()


def test_no_rows(texts, ranks):
    assert texts([]).select(byte_bpe.encode("text", ranks)).count() == 0

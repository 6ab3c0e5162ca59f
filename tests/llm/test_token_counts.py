from __future__ import annotations

import os
import random

import pytest
import tokenizers

from fraudmart.llm import token_counts
from tests.llm.odd_rows import no_documents, odd_documents
from tests.llm.test_bpe import ODD


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize("chunk", [5, 1 << 16])
def test_counts_equal_the_library(path, chunk):
    with open(path, "rb") as f:
        own = token_counts.counter(f.read())
    own.chunk, library, draw = chunk, tokenizers.Tokenizer.from_file(path), random.Random(1)
    letters = [*" \t\n  ab'sétd1²!\x1c\x85日_-", "The", "<|endoftext|>"]
    for text in ODD + ["".join(draw.choices(letters, k=draw.randrange(1, 60))) for _ in range(3000)]:
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_counts_stay_right_when_known_words_are_dropped(path):
    with open(path, "rb") as f:
        own = token_counts.counter.__wrapped__(f.read())
    text, library = "one two three " * 50, tokenizers.Tokenizer.from_file(path)
    own.units.most = 600
    assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert len(own.units) < 3


def test_odd_rows_and_empty_table(spark, path):
    docs, library = odd_documents(spark, ["word " * 513]), tokenizers.Tokenizer.from_file(path)
    n = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    got = token_counts.count_tokens(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in got} == n and all(r.over_limit == (r.n_tokens > 512) for r in got)
    assert {r.doc_id: r.n_bytes for r in got} == {r.doc_id: len((r.text or "").encode()) for r in docs.collect()}
    assert token_counts.count_tokens(no_documents(spark), path).isEmpty()

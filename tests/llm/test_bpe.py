from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from fraudmart.llm import bpe
from tests.llm.odd_rows import no_documents, odd_documents

ODD = ["", " ", "  ", "a  b", "foo \n bar", "x   z ", "\x1c \x1d a\x85 b", "don't we'll", "日本語 é́ 🎉", "a" * 3000, "<|endoftext|> a"]


@pytest.fixture(scope="module")
def ranks():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def own(ranks):
    with open(ranks, "rb") as f:
        return bpe.encoder(f.read())


def test_ids_equal_the_library(own):
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=own.vocabulary.rank, special_tokens={})
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices(" \t\n  ab'sétd1²!\x1c\x85日_-The", k=draw.randrange(1, 60))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode_ordinary(text), repr(text)


def test_appends_and_edits_equal_a_new_encoding(own):
    draw, letters = random.Random(4), b"theinaro \xc3\xa9"
    for _ in range(60):
        piece = bytes(draw.choices(letters, k=300))
        table = bpe.PrefixTokens(own.vocabulary, piece[:100])
        table.append(piece[100:])
        assert table.last == bpe.PrefixTokens(own.vocabulary, piece).last
        start = draw.randrange(100)
        end, new = start + draw.randrange(5), bytes(draw.choices(letters, k=draw.randrange(6)))
        assert table.replace(start, end, new) < 200
        fresh = bpe.PrefixTokens(own.vocabulary, piece[:start] + new + piece[end:])
        assert table.last == fresh.last and table.tokens() == fresh.tokens()


def test_round_trip_of_odd_rows(spark, ranks):
    docs = odd_documents(spark, ODD)
    texts = sorted((r.doc_id, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in docs.collect())
    assert sorted((r.doc_id, r.decoded_sha256) for r in bpe.round_trip(docs, ranks).collect()) == texts
    assert bpe.round_trip(no_documents(spark), ranks).isEmpty()

from __future__ import annotations

import random

import pytest
import xxhash

from fraudmart.llm import simhash
from tests.llm.odd_rows import no_documents, odd_documents
from tests.test_components import union_find


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents_equal_brute_force(spark):
    docs = odd_documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    first = {x: g[0] for g in union_find(links) for x in g}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copy_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", first[i]) for i, p in prints.items()}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(first.values())


@pytest.mark.parametrize("full_cell", [1, 8, 1000])
def test_links_connect_what_brute_force_connects(spark, full_cell):
    draw, signed = random.Random(2), lambda x: x - (x >> 63 << 64)
    prints = {draw.getrandbits(64) for _ in range(200)} | {0, (1 << 64) - 1, 1 << 63}
    for centre in list(prints)[:20]:
        prints |= {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(15)}
    prints = sorted(map(signed, prints))
    close = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    expected = union_find([(a, b) for a in prints for b in prints if a < b and close(a, b)])
    links = [tuple(r) for r in simhash.links_within_two_bits(spark.createDataFrame([(x,) for x in prints], "fp long"), full_cell).collect()]
    assert all(close(a, b) for a, b in links) and union_find(links) == expected


def test_empty_table(spark):
    assert simhash.near_copy_groups(no_documents(spark)).isEmpty()

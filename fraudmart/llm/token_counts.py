"""Token counts by a finite-state transducer compiled from the merges.

A state holds what the rest of a piece depends on: which tokens have begun and
may still end, the token before each, and the tokens counted since.  Each arc
reads a byte and says by how much the count changes.  States and arcs are
compiled when a text first needs them.

A long text is cut into chunks.  What a chunk does to the count is a small map
(the text before its first certain border, the tokens between its first and
last border, the text after that).  Neighbouring maps compose to one of the
same form, in any grouping, so chunks are counted apart and composed in pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm.bpe import PATTERN, SAFE_SPACE, Units, Vocabulary, read_file, split_units
from fraudmart.llm.documents import documents, read_texts


class Transducer:
    """Counts the tokens of a piece byte by byte; state 0 is the start."""

    def __init__(self, vocabulary: Vocabulary, most: int = 1_000_000):
        self.vocabulary, self.most = vocabulary, most
        self.children: list[dict[int, int]] = [{}]
        self.token: list[int | None] = [None]
        for rank, token in enumerate(vocabulary.tokens):
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token.append(None)
                node = self.children[node][byte]
            self.token[node] = rank
        self._restart()

    def _restart(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.number, self.arcs = [start], {start: 0}, {}

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        begun, last, change = [], None, 0
        for node, before, since in self.states[state]:
            if (child := self.children[node].get(byte)) is not None:
                begun.append((child, before, since))
                token = self.token[child]
                if last is None and token is not None and (before < 0 or self.vocabulary.fit(before, token)):
                    last, change = token, 1 - since
        target = (*((node, before, since + change) for node, before, since in begun), (0, last, 0))
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
        self.arcs[state << 8 | byte] = arc = self.number[target], change
        return arc

    def count(self, piece: bytes) -> int:
        if len(self.arcs) > self.most:
            self._restart()
        state = total = 0
        for byte in piece:
            state, change = self.arcs.get(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds to a text: ``count`` is None if it has no certain border."""

    head: str
    count: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts the tokens of texts, with the special token's string read as that token."""

    def __init__(self, vocabulary: Vocabulary, special: tuple[str, ...] = (), chunk: int = 1 << 16):
        import regex

        self.transducer, self.pieces, self.chunk = Transducer(vocabulary), regex.compile(PATTERN), chunk
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.units = Units(lambda unit: self._count(f" {unit}"), 100 << 20)

    def _count(self, text: str) -> int:
        if text[:1] == " " and text[1:].isalpha():
            return self.transducer.count(text.encode())
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(self.units[piece[1:]] if piece[0] == " " and piece[1:].isalpha() else self.transducer.count(piece.encode())
                                    for part in parts for piece in self.pieces.findall(part))

    def count_part(self, text: str) -> int:
        first, *rest = split_units(text)
        return self._count(first) + sum(map(self.units.__getitem__, rest))

    def map_of(self, chunk: str) -> ChunkMap:
        first = SAFE_SPACE.search(chunk)
        if not first:
            return ChunkMap(chunk)
        last = chunk.rindex(" ", first.start())
        while chunk[last - 1].isspace():
            last = chunk.rindex(" ", first.start(), last)
        return ChunkMap(chunk[: first.start()], self.count_part(chunk[first.start(): last]), chunk[last:])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self.count_part(a.tail + b.head) + b.count, b.tail)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return self.count_part(text)
        maps = [self.map_of(text[i: i + self.chunk]) for i in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            maps = [self.compose(*pair) if len(pair) == 2 else pair[0] for pair in (maps[i: i + 2] for i in range(0, len(maps), 2))]
        head, middle, tail = maps[0]
        return self.count_part(head) + (middle or 0) + self.count_part(tail)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a tokenizer file: its own if printable, else the next from 256 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(1)
def counter(content: bytes) -> TokenCounter:
    """The counter of a byte-level BPE tokenizer file; one for each Python worker."""
    file, letters = json.loads(content), byte_letters()
    special = {x["id"]: x["content"] for x in file["added_tokens"]}
    ranks = {i: bytes(map(letters.__getitem__, token)) for token, i in file["model"]["vocab"].items() if i not in special}
    return TokenCounter(Vocabulary([ranks[i] for i in range(len(ranks))]), tuple(special.values()))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each text.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file.  NULL and
    empty texts have none; repeated rows give a row each.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_file(spark, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(content.value)
        for batch in batches:
            texts = read_texts(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                                              pa.array([own.count(x.decode()) for x in texts], pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``tokenizers``: the folder of the tokenizer file, by default that in ``TOKENIZER_DIR``."""
    import os

    return count_tokens(documents(spark, folder), f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")

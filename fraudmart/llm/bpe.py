"""Byte-level BPE by prefix dynamic programming.

The encoding of every prefix of a piece of text ends in one token that depends
on the prefix alone.  So one last token per prefix describes all encodings: a
longer text only adds entries, and after an edit only the entries near it are
found anew.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudmart.llm.documents import documents, read_texts

#: The split pattern of the rank files; the tokens of each match are found separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space before a space; where there is none, a piece starts at every space.
UNSAFE = [chr(c) + " " for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
SAFE_SPACE = re.compile(r"(?<=\S) ")


class Vocabulary:
    """Tokens by rank, the two parts of which each was merged, and which tokens may be neighbours."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {t: i for i, t in enumerate(tokens)}
        self.longest = max(map(len, tokens))
        self.parts: list[tuple[int, int] | None] = []
        self.merged: dict[tuple[int, int], int] = {}
        self.known: dict[int, bool] = {}
        for rank, token in enumerate(tokens):
            self.parts.append(next((p for p in self._cuts(token) if max(p) < rank and self._fit(*p)), None))
            if self.parts[-1]:
                self.merged[self.parts[-1]] = rank

    def _cuts(self, token: bytes) -> Iterator[tuple[int, int]]:
        for i in range(1, len(token)):
            if (a := self.rank.get(token[:i])) is not None and (b := self.rank.get(token[i:])) is not None:
                yield a, b

    def _fit(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together.

        Goes back in time through the parts that met at the border.  They are
        merged across it if that merge comes before those that took them up.
        """
        left_until = right_until = len(self.tokens)
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < left_until and across <= right_until:
                return False
            if left >= right and self.parts[left]:
                left_until, left = left, self.parts[left][1]
            elif self.parts[right]:
                right_until, right = right, self.parts[right][0]
            elif self.parts[left]:
                left_until, left = left, self.parts[left][1]
            else:
                return True

    def fit(self, left: int, right: int) -> bool:
        found = self.known.get(left << 32 | right)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.known[left << 32 | right] = self._fit(left, right)
        return found


def read_ranks(content: bytes) -> list[bytes]:
    """The tokens of a rank file, by rank: on each line a token in base64 and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks[i] for i in range(len(ranks))]


def decode(ids: bytes, tokens: list[bytes]) -> bytes:
    """What the ids, as little-endian 32-bit numbers, stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class PrefixTokens:
    """The encoding of one piece of text and of all its prefixes.

    ``begun`` is the encoding of a prefix, if there is one; it stays as it is.
    """

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b"", begun: PrefixTokens | None = None):
        self.vocabulary, self.piece, self.last = vocabulary, begun.piece if begun else b"", begun.last.copy() if begun else [-1]
        self.append(piece[len(self.piece):])

    def _extend(self, end: int) -> None:
        """Find the last token of each prefix of up to ``end`` bytes."""
        piece, last, rank, longest = self.piece, self.last, self.vocabulary.rank.get, self.vocabulary.longest
        fit, known = self.vocabulary.fit, self.vocabulary.known.get
        for at in range(len(last), end + 1):
            for start in range(at - 1, max(-1, at - longest - 1), -1):
                token = rank(piece[start:at])
                if token is None:
                    continue
                apart = start == 0 or known(last[start] << 32 | token)
                if apart is None:
                    apart = fit(last[start], token)
                if apart:
                    last.append(token)
                    break

    def append(self, more: bytes) -> None:
        """Lengthen the piece; what is known of its prefixes stays."""
        self.piece += more
        self._extend(len(self.piece))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Exchange the bytes from start to end; returns how many prefixes were encoded anew.

        An entry depends on as many entries before it as the longest token has
        bytes.  After so many unchanged ones the old entries hold again.
        """
        old, shift = self.last, len(new) - (end - start)
        self.piece = self.piece[:start] + new + self.piece[end:]
        self.last, same = old[: start + 1], 0
        for at in range(start + 1, len(self.piece) + 1):
            self._extend(at)
            same = same + 1 if at > start + len(new) and old[at - shift] == self.last[at] else 0
            if same >= self.vocabulary.longest:
                self.last += old[at - shift + 1:]
                return at - start
        return len(self.piece) - start

    def tokens(self) -> list[int]:
        found, end = [], len(self.piece)
        while end:
            found.append(self.last[end])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class Units(dict):
    """What is known of each short stretch of text, worked out once; emptied beyond about ``most`` bytes."""

    def __init__(self, find: Callable[[str | bytes], bytes | PrefixTokens], most: int):
        super().__init__()
        self.find, self.most, self.size = find, most, 0

    def __missing__(self, unit: str | bytes) -> bytes | PrefixTokens:
        found = self.find(unit)
        if len(unit) < 64:
            self.size += 200 + 2 * len(unit) + (len(found) if isinstance(found, bytes) else 300)
            if self.size > self.most:
                self.clear()
                self.size = 0
            self[unit] = found
        return found


def split_units(text: str) -> list[str]:
    """Cut at the spaces before which a piece always ends; all but the first unit lack their leading space."""
    return SAFE_SPACE.split(text) if any(map(text.__contains__, UNSAFE)) else text.split(" ")


class Encoder:
    """Encodes texts to token ids as little-endian 32-bit numbers, and back."""

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.vocabulary, self.pieces = vocabulary, regex.compile(PATTERN)
        self.units = Units(lambda unit: self._encode(f" {unit}"), 100 << 20)
        self.others = Units(self._piece, 15 << 20)
        self.starts = Units(lambda start: PrefixTokens(vocabulary, start), 35 << 20)

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.vocabulary.rank.get(raw)
        return np.array(PrefixTokens(self.vocabulary, raw, self.starts[raw[:6]]).tokens() if whole is None else [whole], "<u4").tobytes()

    def _encode(self, text: str) -> bytes:
        if text[1:].isalpha():
            return b"".join(map(self._piece, [text] if text[0] == " " else self.pieces.findall(text)))
        pieces = self.pieces.findall(text)
        return b"".join(self.units[x[1:]] if x[0] == " " and x[1:].isalpha() else self.others[x] for x in pieces)

    def encode(self, text: str) -> bytes:
        first, *rest = split_units(text)
        return self._encode(first) + b"".join(map(self.units.__getitem__, rest))

    def decode(self, ids: bytes) -> bytes:
        return decode(ids, self.vocabulary.tokens)


@lru_cache(1)
def encoder(content: bytes) -> Encoder:
    """One for each Python worker, kept from task to task."""
    return Encoder(Vocabulary(read_ranks(content)))


def read_file(spark: SparkSession, path: str) -> bytes:
    """A small file from wherever Spark can read it."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of the text as little-endian 32-bit numbers.

    ``ranks`` is the path of a rank file.  NULL and empty texts have no
    tokens; repeated rows give a row each.  Strings of special tokens are
    ordinary text.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_file(spark, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(content.value)
        for batch in batches:
            ids = pa.array([own.encode(x.decode()) for x in read_texts(batch)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the tokens stand for; NULL ids give none."""
    spark = encoded.sparkSession
    tokens = spark.sparkContext.broadcast(read_ranks(read_file(spark, ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, pa.array([decode(x or b"", tokens.value) for x in ids.to_pylist()], pa.binary())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def round_trip(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode and decode each text in one pass.

    Columns: ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit numbers), ``ids_sha256``, ``decoded_sha256``.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(read_file(spark, ranks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(content.value)
        for batch in batches:
            rows = []
            for text in read_texts(batch):
                ids = own.encode(text.decode())
                rows.append((len(ids) // 4, ids, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            columns = zip(*rows, strict=True) if rows else ((),) * 4
            types = pa.int64(), pa.binary(), pa.string(), pa.string()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                                             ["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string")


def document_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``tokenizers``: the folder of the rank file, by default that in ``TOKENIZER_DIR``."""
    import os

    return round_trip(documents(spark, folder), f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken").drop("ids")

"""Byte-level BPE: texts to token ids and back, for any vocabulary given as ranked byte strings.

The vocabulary is written out as a sentencepiece BPE model. Each byte b stands as the character
U+0100 + b, so every token is a plain string, and a token's score is its negative rank, so the
library merges in order of rank. Normalisation is off. Texts are split by a pattern first and each
match is encoded by itself. Decoding maps ids back to strings and these back to bytes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinelift.llm.blocks import blocks
from cinelift.sources.tables import read_table

#: How texts are split: contractions, words, numbers and other signs, each with a space before it,
#: and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_AS_CHARACTER = {b: 0x100 + b for b in range(256)}
_AS_BYTE = {c: b for b, c in _AS_CHARACTER.items()}
#: White space as PATTERN means it; the faster module `re` counts four control characters as well.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches that no match of the pattern crosses: words with a space before them, and white space.
WORDS = f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
#: Different words whose ids a Python worker remembers before it starts anew.
REMEMBERED = 500_000
#: Stands between matches that are encoded in one go. Texts hold no lone surrogates, and its byte no UTF-8.
_BETWEEN = "\udcff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token and rank from a file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _mapped(data: bytes) -> str:
    return data.decode("latin-1").translate(_AS_CHARACTER)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message, the format of sentencepiece models."""

    def varint(n: int) -> bytes:
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def serialised_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks, which must run from 0 without gaps. One
    further id, for unknown characters, never occurs if all single bytes are tokens."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"bytes without a token: {missing[:5]}")
    piece = lambda text, score, kind: _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))
    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(_mapped(t), -float(rank), normal) for rank, t in enumerate(tokens)] + [piece("<unk>", 0.0, unknown)]
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    no_dummy_prefix, keep_spaces, plain_spaces = _field(3, 0), _field(4, 0), _field(5, 0)
    normalizer = _field(1, b"identity") + no_dummy_prefix + keep_spaces + plain_spaces
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Encoder:
    """Encodes texts with a serialised model, remembering the ids of words, as these repeat."""

    def __init__(self, model: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model)
        self._words = re.compile(WORDS).findall
        self._matches = regex.compile(PATTERN).findall
        self._known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        split = [self._matches(w) for w in words]
        data = _BETWEEN.join([m for matches in split for m in matches]).encode("utf-8", "surrogateescape")
        characters = np.frombuffer(data, np.uint8).astype("<u2") + 0x100
        characters[characters == 0x1FF] = ord("\n")  # no token has it, so nothing merges across it
        ids = np.array(self._model.encode(characters.tobytes().decode("utf-16-le")), np.int32)
        between = ids == self._model.unk_id()
        ends = np.r_[np.flatnonzero(between), len(ids)] - np.arange(np.count_nonzero(between) + 1)  # of matches
        joined, start = ids[~between].tobytes(), 0
        for word, end in zip(words, (4 * ends[np.cumsum([*map(len, split)]) - 1]).tolist()):
            self._known[word] = joined[start:end]
            start = end

    def encode(self, text: str) -> bytes:
        """The ids of text as 32-bit integers."""
        words = self._words(text)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        if new := set(words).difference(self._known):
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return Encoder(model)


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) for each row of docs, ids an array<int>.

    Null and empty texts have no ids. Repeated rows stay repeated, an empty table gives an empty
    result, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for block in blocks(batches, 1):
            found = [encoder.encode(t or "") for t in block.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
            yield pa.RecordBatch.from_arrays([block.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, bytes) for a table of doc_id and ids: the bytes that the ids stand for.

    Null and empty ids give no bytes. The bytes of a whole text are valid UTF-8, those of a part
    of its ids need not be.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = SentencePieceProcessor(model_proto=model)
        table = pa.array([pieces.id_to_piece(i).translate(_AS_BYTE).encode("latin-1") for i in range(len(pieces) - 1)], pa.binary())
        for block in blocks(batches, 1):
            ids = block.column(1)
            _, starts, data = table.take(ids.flatten()).buffers()
            # The bytes of a row's tokens lie side by side: its value runs from its first token to the next row's.
            rows = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
            starts = np.frombuffer(starts, np.int32)[rows] if rows[-1] else np.zeros(len(rows), np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(starts), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([*block.columns, text], ["doc_id", "ids", "bytes"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, bytes binary")


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text.

    vocabulary: the file of ranks; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    model = serialised_model(read_ranks(path))
    return decode(encode(read_table(spark, tables, "documents"), model), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
